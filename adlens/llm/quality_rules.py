"""Quality rules per document, tempered by how often a host breaks them.

A document fails outright when it is too short or mostly repeats itself.  Two
softer signs, many symbols and repeated lines, are weighed with the host: a sign
that is rare there is a slip, a common one marks junk.  Each sign has its own
rate per host, among the documents that don't fail outright, shrunk towards the
rate over all hosts by a beta prior fitted to the hosts (method of moments).
Documents without a sign are always kept, whatever their host.

Null and empty texts have no words and fail.  Every row gets a row of its own,
repeated ids too; a null host is a host like any other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.scratch import checkpointed
from adlens.llm.wordhash import Words, code_points, map_texts, per_row, repeats

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS_PER_100_WORDS = 10  # more count as one sign
REPEATED_LINES_PERCENT = 30  # of the lines with words; more count as one sign
TRUSTED_HOST_RATE = 0.05  # a sign that a host shows at most so often is let pass

SIGNS = {
    "symbols": f"100 * n_symbols > {SYMBOLS_PER_100_WORDS} * n_words",
    "lines": f"100 * n_dup_lines > {REPEATED_LINES_PERCENT} * n_lines",
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _counts(words: Words) -> dict:
    points = code_points(words.data)
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[words.data])])[words.bounds]
    cuts = np.union1d(np.flatnonzero(words.data == 10) + 1, words.bounds)
    starts, ends = cuts[:-1], cuts[1:]
    ends = ends - (words.data[ends - 1] == 10)
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    line_row = np.searchsorted(words.bounds, starts, side="right") - 1
    later, _ = repeats(per_row(line_row, words.ranges.of(starts, ends)))
    first, window = words.windows(3)
    _, found = repeats(per_row(words.row[first], window))
    covered = np.zeros(len(words.hash) + 2, dtype=bool)
    for k in range(3):
        covered[first[found] + k] = True
    return {
        "n_words": words.per_text(),
        "word_chars": words.per_text(points[words.end] - points[words.start]),
        "n_symbols": np.diff(symbols),
        "n_lines": np.bincount(line_row, minlength=words.count),
        "n_dup_lines": np.bincount(line_row[later], minlength=words.count),
        "n_repeat_words": words.per_text(covered[: len(words.hash)]),
    }


def text_counts(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with the counts of words, symbols and repeats."""
    return map_texts(docs, keep, text_col, _COUNTS, _counts)


def host_rates(flagged: DataFrame) -> DataFrame:
    """Per host and sign the share of documents with it, shrunk by a beta prior.

    Documents that fail outright don't count.  The prior's mean is the share over
    all documents and its weight follows from the spread of the hosts' shares
    beyond what chance gives.  One host, or hosts without such spread, all get
    the overall share.
    """
    counts = (F.count_if(F.expr(sign)).alias(name) for name, sign in SIGNS.items())
    hosts = checkpointed(flagged.filter("not base_failed").groupBy("host").agg(F.count("*").alias("n"), *counts))
    per_sign = F.create_map(*(c for name in SIGNS for c in (F.lit(name), F.col(name))))
    hosts = hosts.select("host", "n", F.explode(per_sign).alias("sign", "bad"))
    share = F.col("bad") / F.col("n")
    prior = hosts.groupBy("sign").agg(
        (F.sum("bad") / F.sum("n")).alias("mean"), F.count("*").alias("hosts"), F.sum("n").alias("total"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("bad") * share).alias("raw"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.try_divide(
        F.col("raw") - F.col("total") * F.col("mean") ** 2 - (F.col("hosts") - 1) * chance,
        F.col("total") - F.col("squares") / F.col("total"),
    )
    weight = F.when(between > 0, F.greatest(chance / between - 1, F.lit(0.0))).otherwise(F.lit(float("inf")))
    prior = prior.select("sign", "mean", weight.alias("weight"))
    rate = F.when(F.col("weight") == float("inf"), F.col("mean")).otherwise(
        (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    )
    return hosts.join(F.broadcast(prior), "sign").select("host", "sign", rate.alias("host_rate"))


def _flagged(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the counts, base_failed, signs (how many show) and the only sign, if one."""
    signs = sum(F.expr(sign).cast("int") for sign in SIGNS.values())
    only = F.when(signs == 1, F.coalesce(*(F.when(F.expr(sign), name) for name, sign in SIGNS.items())))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return text_counts(docs, keep).withColumns({"base_failed": failed, "signs": signs, "sign": only})


def _judged(flagged: DataFrame, rates: DataFrame) -> DataFrame:
    """``flagged`` with host_rate and kept."""
    verdict = ~F.col("base_failed") & ((F.col("signs") == 0) | ((F.col("signs") == 1) & (F.col("host_rate") <= TRUSTED_HOST_RATE)))
    rates = checkpointed(rates).select(F.col("host").alias("rated"), F.col("sign").alias("rated_sign"), "host_rate")
    joined = flagged.join(rates, F.expr("host <=> rated and sign = rated_sign"), "left")
    return joined.withColumn("kept", verdict)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts, signs and verdict (``kept``) for every row of ``docs``.

    A document with both signs is dropped; one with a single sign stays only if
    its host's shrunk rate of that sign (``host_rate``, null for other documents)
    is at most ``TRUSTED_HOST_RATE``.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{host_col}`").alias("host"), F.col(f"`{text_col}`").alias("text"))
    flagged = checkpointed(_flagged(docs, ["doc_id", "host"]))
    return _judged(flagged, host_rates(flagged)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "signs", "host_rate",
    )


def good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Texts are read twice, for the hosts' rates and for the verdicts, so that
    they are neither stored nor shuffled.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{host_col}`").alias("host"), F.col(f"`{text_col}`").alias("text"))
    rates = host_rates(_flagged(rows, ["host"]))
    return _judged(_flagged(rows, ["row", "host"]), rates).filter("kept").select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, hosts taken from ``source``."""
    return quality_rules(spark.read.parquet(f"{base_dir}/documents.parquet"))
