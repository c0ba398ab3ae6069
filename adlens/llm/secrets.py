"""Credentials in texts, weighed by who else has them.

Patterns find candidates: assignments to names such as ``password``, access key
ids, long hexadecimal strings, and long mixed strings.  Each value is then
counted over the corpus by distinct repositories and owners.  A value that many
owners hold is an example that was copied around; one that a single owner
holds may be live.  Mixed strings are no secret by their looks alone, so those
that were widely copied are left out of the spans.  Copies of one text count as
one holder there: a copied document doesn't make its credentials examples.

Everything runs as Spark column expressions.  Null and empty texts have no
candidates, every row has a result row, and a null owner is an owner like any
other.  Positions count code points, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.scratch import checkpointed

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, pattern, group that holds the value, least length of that group
KINDS = [
    ("assign", ASSIGNED, 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
    ("mixed", "[A-Za-z0-9+/_-]{32,}", 0, 32),
]
MIXED = 3
FEW_HOLDERS = 5  # a mixed string with more is a widely copied example
_SPAN = "array<struct<start:int,kind:int,end:int,value:long>>"


def _candidates(text: Column, kind: int) -> Column:
    """The spans of one pattern: what splitting leaves out, laid end to end."""
    _, pattern, group, least = KINDS[kind]
    found, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"), F.transform(found, F.char_length).alias("size"), values.alias("value"))

    def place(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["gap"]
        fits = F.char_length(part["value"]) >= least
        if kind == MIXED:
            fits &= part["value"].rlike("[A-Z]") & part["value"].rlike("[a-z]") & part["value"].rlike("[0-9]")
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + part["size"]).alias("end"), F.xxhash64(part["value"]).alias("value"))
        spans = F.when(fits, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(F.coalesce(start + part["size"], start).alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPAN)
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _named(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*(F.lit(name) for name, *_ in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def value_owners(candidates: DataFrame) -> DataFrame:
    """Per value the number of distinct repositories and owners that hold it, and
    of holders: owners again, but all copies of a text belong to its least owner."""
    held = candidates.groupBy("value", "owner", "repository").agg(F.count("*").alias("times"))
    owners = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    owners = owners.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    texts = candidates.groupBy("value", "text_id").agg(F.min("owner").alias("owner"))
    holders = texts.groupBy("value", "owner").agg(F.count("*").alias("texts")).groupBy("value").agg(F.count("*").alias("holders"))
    return owners.join(holders, "value")


def find_secrets(docs: DataFrame, owner: Column, repository: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_assign, n_access, n_hex, base_sha256 (hash
    of their spans), spans (those and mixed strings that few hold), n_live
    (candidates of one owner) and n_shared (of several), mixed strings included."""
    text = F.col(f"`{text_col}`")
    base = F.array_sort(F.concat(*(_candidates(text, kind) for kind in range(MIXED))))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("text_id"), owner.alias("owner"), repository.alias("repository"), base.alias("base"), _candidates(text, MIXED).alias("mixed"))
    apart = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    rows = checkpointed(rows.withColumns({"mixed": F.filter("mixed", apart), "row": F.monotonically_increasing_id()}))
    some = rows.filter("size(base) + size(mixed) > 0").select("row", "text_id", "owner", "repository", F.explode(F.concat("base", "mixed")).alias("span"))
    some = some.select("*", F.col("span.value").alias("value"))
    owned = some.join(value_owners(some), "value").groupBy("row").agg(
        F.collect_list(F.when((F.col("span.kind") == MIXED) & (F.col("holders") <= FEW_HOLDERS), F.col("span"))).alias("more"),
        F.count_if(F.col("owners") == 1).alias("n_live"),
        F.count_if(F.col("owners") > 1).alias("n_shared"),
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    everything = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(_SPAN))))
    return rows.join(owned, "row", "left").select(
        "doc_id", *(count(k).alias(f"n_{KINDS[k][0]}") for k in range(MIXED)), F.sha2(_named(F.col("base")), 256).alias("base_sha256"),
        _named(everything).alias("spans"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_shared")),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document; a source is an owner, its languages are repositories."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
