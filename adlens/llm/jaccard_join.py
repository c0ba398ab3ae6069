"""Exact similarity join of documents on their five-word shingles.

Two documents link when the Jaccard similarity of their shingle sets is 0.8 or
more; linked documents form components.  The join never lists all pairs of a
group of similar documents.  It uses relations between sets instead:

* Equal sets are one set.
* Shingles are ordered from rare to frequent.  Linked sets share one of their
  first shingles, so only those are indexed, and the position of a shared one
  bounds the overlap: entries of a list beyond that position are skipped.
* A set similar to one whose answers are known inherits them: each list first
  compares its members with one pivot, the set that shares most of its shingles
  with others, as an original does with its copies.  Members linked to it join
  its component, the pivot leaves the list, and only members of different
  components are compared further.
* Each set has a parity sketch, about a bit for each shingle.  Two sketches
  never differ in more bits than their sets do in shingles, so most pairs are
  ruled out before any set is fetched.

Words are lower-cased (A to Z).  A document of fewer than five words is one
shingle; null texts and texts without words have no shingle and no link.
Rows with the same id are separate texts, each with its own result row; a
component is named by its smallest id.  Sets and shingles are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.scratch import Scratch, checkpointed
from adlens.llm.wordhash import Words, lists, map_texts, mix, slot_table, word_chunks

SHINGLE_WORDS = 5
LINK_PERCENT = 80
ORDER_BITS = 16  # the frequency table has 2**16 counters at any corpus size
PIVOT_ROUNDS = 2
LIST_ROWS = 10_000  # lists that may be much longer are counted in parts
FILTER_BITS = 23  # the filter of wanted documents has 2**23 bits at any corpus size


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of each text, sorted by both."""
    first, value = words.windows(SHINGLE_WORDS)
    rows, values = [words.row[first]], [value]
    length, offset = words.per_text(), words.offsets()
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(length == size)
        if len(short):
            first, value = words.windows(size)
            at = np.searchsorted(first, offset[short])
            rows.append(short)
            values.append(mix(value[at] + np.uint64(size)))
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def set_ids(row: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """One 64-bit hash per text for its whole set (0 for an empty one)."""
    total = np.zeros(count, dtype=np.uint64)
    np.add.at(total, row, mix(value + np.uint64(0x5BD1E995)))
    return total.view(np.int64)


def parity_sketches(row: np.ndarray, value: np.ndarray, count: int) -> pa.Array:
    """Per text a list of 64-bit words: bit i is the parity of the number of its
    shingles whose hash ends in i.  The width is a power of two, at least the
    set's size and 64."""
    size = np.bincount(row, minlength=count)
    width = np.left_shift(1, np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64))
    start = np.cumsum(width) - width
    bits = np.bincount(start[row] + (value & (width[row] - 1).astype(np.uint64)).astype(np.int64), minlength=int(width.sum())) & 1
    packed = np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)
    return lists(np.repeat(np.arange(count), width // 64), packed, count)


def shingle_frequencies(docs: DataFrame, text_col: str) -> np.ndarray:
    """How many texts have a shingle, summed by the first bits of its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, dtype=np.int64)
        for batch in batches:
            for words in word_chunks(batch.column(0), lower=True):
                value = shingle_sets(words)[1]
                total += np.bincount((value >> np.uint64(64 - ORDER_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << ORDER_BITS, dtype=np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def indexed_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text its set's id and size, and its rarest shingles to be indexed."""
    frequencies = shingle_frequencies(docs, text_col)
    usual = int(frequencies.mean())
    table = docs.sparkSession.sparkContext.broadcast(frequencies)

    def compute(words: Words) -> dict:
        row, value = shingle_sets(words)
        size = np.bincount(row, minlength=words.count)
        frequency = table.value[(value >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]
        parts = 1 + np.maximum(frequency - 2 * usual, 0) // LIST_ROWS
        order = np.lexsort((value, frequency, row))
        place = np.arange(len(row)) - np.searchsorted(row, np.arange(words.count))[row]
        needed = -(-size * LINK_PERCENT // 100)
        early = place <= (size - needed)[row]
        return {
            "node": set_ids(row, value, words.count),
            "n": size,
            "sketch": parity_sketches(row, value, words.count),
            "prefix": lists(row[early], value[order][early], words.count),
            "parts": lists(row[early], parts[order][early], words.count),
        }

    added = "node long, n long, sketch array<long>, prefix array<long>, parts array<long>"
    return map_texts(docs, [id_col], text_col, added, compute, lower=True)


def sets_of(docs: DataFrame, text_col: str, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the ``wanted`` (node, rep), each once.

    A bit filter of fixed size drops most other documents before they are
    hashed and shuffled; the join drops the rest.
    """
    slot = F.pmod(F.xxhash64("rep"), F.lit(1 << FILTER_BITS))
    table = docs.sparkSession.sparkContext.broadcast(slot_table(wanted, slot, FILTER_BITS))

    def compute(words: Words) -> dict:
        row, value = shingle_sets(words)
        return {"node": set_ids(row, value, words.count), "shingles": lists(row, value, words.count)}

    slots = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)).alias("slot"), text_col)
    added = "node long, shingles array<long>"
    sets = map_texts(slots, ["slot"], text_col, added, compute, lower=True, wanted=lambda slot: table.value[slot.to_numpy()])
    return sets.join(wanted, "node", "left_semi").select("node", "shingles").dropDuplicates(["node"])


def _folded(sketch: Column, words: Column) -> Column:
    """``sketch`` at the width of ``words``, which is its own or half of it."""
    half = F.zip_with(F.slice(sketch, 1, words), F.slice(sketch, words + 1, words), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > words, half).otherwise(sketch)


def _sketches_allow(a: str, b: str) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` allow a link; true for every
    linked pair.  Linked sizes differ by a quarter at most, widths by one step."""
    words = F.least(F.size(f"{a}.sketch"), F.size(f"{b}.sketch"))
    unequal = F.zip_with(_folded(F.col(f"{a}.sketch"), words), _folded(F.col(f"{b}.sketch"), words), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(unequal, F.lit(0), lambda total, bits: total + bits)
    return (100 + LINK_PERCENT) * differ <= (100 - LINK_PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def alike(pairs: DataFrame, reps: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose sketches allow a link."""
    both = pairs.join(reps.alias("x"), F.expr("a = x.node")).join(reps.alias("y"), F.expr("b = y.node"))
    return both.filter(_sketches_allow("x", "y")).select("a", "b")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose sets are similar enough, by exact overlap."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(a, "a").join(b, "b")
        .select("a", "b", both.alias("both"), (F.size("sa") + F.size("sb")).alias("sizes"))
        .filter(100 * F.col("both") >= LINK_PERCENT * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, comp) for the nodes of ``edges`` (a, b): comp is the least node
    reachable.  Rounds of large-star and small-star until nothing changes."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges, before = checkpointed(edges), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_least(both, F.col("b") > F.col("a"))
        edges = _to_least(edges, F.lit(True))
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("comp"))
        before = now


def _to_least(edges: DataFrame, moved: Column) -> DataFrame:
    """Tie the neighbours b of each a, where ``moved``, and a itself to the least of all."""
    edges = checkpointed(edges)
    least = checkpointed(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    tied = edges.join(least, "a").filter(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    tied = tied.union(least.select("a", F.col("least").alias("b")))
    return checkpointed(tied.filter("a != b").distinct())


def _open_lists(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Entries of the lists that still hold members of different components."""
    spread = entries.groupBy("token").agg(F.min("comp").alias("low"), F.max("comp").alias("high"))
    spread = scratch.store(spread.filter("low != high").select("token"))
    return scratch.store(entries.join(spread, "token"))


def _could_link(a: str, b: str) -> Column:
    """Whether sizes, and the places of the shared shingle, allow a link."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    return (100 + LINK_PERCENT) * most >= LINK_PERCENT * (n + m)


def index_entries(docs: DataFrame, text_col: str, scratch: Scratch) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The size and set of each text, one document and the sketch of each set,
    and the lists of the index that more than one set is in."""
    with Scratch(docs.sparkSession, "jaccard-index") as early:
        indexed = early.store(indexed_sets(docs, "doc_id", text_col))
        sizes = scratch.store(indexed.select("doc_id", "n", "node"))
        nodes = indexed.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in ("n", "sketch", "prefix", "parts")))
        nodes = early.store(nodes)
        reps = scratch.store(nodes.select("node", "rep", "n", "sketch"))
        entries = nodes.select("node", "n", F.posexplode(F.arrays_zip("prefix", "parts")).alias("pos", "t"))
        entries = entries.select("node", "n", "pos", F.col("t.prefix").alias("token"), F.col("t.parts").alias("parts"))
        length = F.count("*").over(Window.partitionBy("token", F.pmod("node", "parts")))
        entries = entries.withColumn("length", length).filter("length > 1 or parts > 1")
        shared = F.count("*").over(Window.partitionBy("node"))
        return sizes, reps, scratch.store(entries.select("token", "node", "n", "pos", F.col("node").alias("comp"), shared.alias("shared")))


def link_components(docs: DataFrame, reps: DataFrame, entries: DataFrame, text_col: str, scratch: Scratch) -> DataFrame:
    """(node, comp) of all sets that are linked with another."""
    links = None
    for turn in range(PIVOT_ROUNDS + 1):
        rank = F.struct((-F.col("shared")).alias("rank"), F.xxhash64("node").alias("tie"), "node", "n", "pos", "comp")
        pivots = scratch.store(entries.groupBy("token").agg(F.min(rank).alias("p")).select("token", "p.*"))
        pair = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
        if turn < PIVOT_ROUNDS:
            apart = entries.alias("x").join(pivots.alias("y"), "token").filter(F.expr("x.comp != y.comp") & _could_link("x", "y"))
            pairs = scratch.store(alike(scratch.store(apart.select(*pair).distinct()), reps))
        else:  # members outside the pivot's component meet all others but those of their own
            known = scratch.store(entries.join(reps.select("node", "sketch"), "node"))
            apart = known.join(pivots.select("token", F.col("comp").alias("main")), "token").filter("comp != main")
            differ = F.expr("x.token = y.token AND x.comp != y.comp AND (y.comp = x.main OR x.comp < y.comp)")
            pairs = apart.alias("x").join(known.alias("y"), differ & _could_link("x", "y") & _sketches_allow("x", "y"))
            pairs = scratch.store(pairs.select(*pair).distinct())
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = scratch.store(reps.select("node", "rep").join(wanted, "node", "left_semi"))
        with Scratch(docs.sparkSession, "jaccard-sets") as own:
            found = scratch.store(linked(pairs, own.store(sets_of(docs, text_col, wanted))))
        links = found if links is None else links.union(found)
        if turn < PIVOT_ROUNDS:
            comp = components(links)
            met = pivots.select("token", F.col("node").alias("pivot"))  # compared with its whole list
            entries = entries.join(met, "token").filter("node != pivot").drop("pivot", "comp").join(comp, "node", "left")
            entries = _open_lists(scratch.store(entries.withColumn("comp", F.coalesce("comp", "node"))), scratch)
    return components(links)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id."""
    return row_components(docs, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def row_components(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """As ``similar_documents``, with node (the text's set) and chosen: whether id
    and set are the least of the component.  Texts without words are all chosen."""
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        sizes, reps, entries = index_entries(docs, "text", scratch)
        comp = link_components(docs, reps, entries, "text", scratch)
        least = sizes.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
        least = least.join(comp, "node", "left").withColumn("comp", F.coalesce("comp", "node"))
        least = scratch.store(least)
        first = F.min(F.struct(F.isnull("least").alias("unnamed"), "least", "node")).alias("first")
        names = scratch.store(least.groupBy("comp").agg(first).select("comp", F.col("first.least").alias("component_id"), F.col("first.node").alias("first")))
        names = scratch.store(least.select("node", "comp").join(names, "comp").select("node", "component_id", "first"))
        named = sizes.join(names, "node", "left")
        own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        chosen = F.expr("n = 0 or (doc_id <=> component_id and node = first)").alias("chosen")
        return checkpointed(named.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"), "node", chosen))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` (``doc_id``, ``text``) per component: its least id.

    Different texts that share an id are judged one by one; only for them are
    the sets of the texts computed again, to tell their rows apart.
    """
    found = row_components(docs, "doc_id", "text")
    drop = checkpointed(found.filter("not chosen").select(F.col("doc_id").alias("other")).distinct())
    again = checkpointed(found.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("again")))
    own, again, drop = docs.alias("own"), again.alias("a"), drop.alias("d")
    once = own.join(again, F.expr("own.doc_id <=> a.again"), "left_anti").join(drop, F.expr("own.doc_id = d.other"), "left_anti")

    def compute(words: Words) -> dict:
        return {"node": set_ids(*shingle_sets(words), words.count)}

    rows = own.join(again, F.expr("own.doc_id <=> a.again"), "left_semi").select(F.struct(*(F.col(f"own.`{c}`") for c in docs.columns)).alias("row"), "own.text")
    rows = map_texts(rows, ["row"], "text", "node long", compute, lower=True)
    chosen = found.filter("chosen").select(F.col("doc_id").alias("id"), F.col("node").alias("set")).distinct()
    rows = rows.join(chosen, F.expr("row.doc_id <=> id and node = set"), "left_semi")
    rows = rows.withColumns({"id": F.col("row.doc_id"), "bare": F.expr("if(node = 0, row.text, null)")})
    return once.union(rows.dropDuplicates(["id", "node", "bare"]).select("row.*"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and component of every document."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
