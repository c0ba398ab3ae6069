"""Find documents that hold passages of a benchmark, in any order.

Greedy string tiling: documents and benchmark items that share five words in a
row are compared; the longest run of words that both hold is marked as a tile,
then the longest among the rest, until no run of five words is left.  Karp-Rabin
hashes find the longest run.  An item leaks into a document when tiles cover at
least ``MIN_COVERAGE`` of its words, so moved sentences and small edits don't
hide it, while a shared phrase does not count.

Words are compared in lower case and without ASCII punctuation.  Null
and empty texts, and items of fewer than five words, match nothing.  Repeated
rows give one result row; texts that share an id are compared one by one.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.scratch import checkpointed
from adlens.llm.wordhash import BASE, Words, lists, map_texts, mix, slot_table

SEED_WORDS = 5
MIN_COVERAGE = 0.6
FILTER_BITS = 23  # the filter of seeds has 2**23 entries for any benchmark


def _window_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every ``size`` tokens, doubling the window as it goes."""
    total = len(tokens) - size + 1
    value, done, width, block = np.zeros(total, np.uint64), 0, 1, tokens
    while size:
        shift = np.uint64(pow(BASE, width, 1 << 64))
        if size & 1:
            value = value * shift + block[done : done + total]
            done += width
        size >>= 1
        if size:
            block = block[:-width] * shift + block[width:]
            width *= 2
    return mix(value)


def _longest_run(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Length of the longest run of tokens in both, from SEED_WORDS to ``most``, or 0."""
    low, high = SEED_WORDS - 1, min(len(a), len(b), most)
    while low < high:
        size = (low + high + 1) // 2
        if np.isin(_window_hashes(a, size), _window_hashes(b, size)).any():
            low = size
        else:
            high = size - 1
    return low if low >= SEED_WORDS else 0


def tiled_words(item: np.ndarray, doc: np.ndarray) -> int:
    """How many tokens of ``item`` greedy string tiling covers with runs of ``doc``."""
    item, doc = item.astype(np.uint64), doc.astype(np.uint64)
    marks, covered, size = np.arange(len(item) + len(doc), dtype=np.uint64), 0, len(item)
    while size := _longest_run(item, doc, size):
        places = defaultdict(list)
        ours, theirs = _window_hashes(item, size), _window_hashes(doc, size)
        for at in np.flatnonzero(np.isin(theirs, ours))[::-1]:
            places[theirs[at]].append(at)
        free, taken = 0, np.zeros(len(doc), bool)
        for at in np.flatnonzero(np.isin(ours, theirs)):
            while at >= free and places[ours[at]]:
                other = places[ours[at]].pop()
                if not taken[other] and not taken[other + size - 1]:
                    taken[other : other + size] = True
                    free = at + size
                    item[at:free] = mix(marks[at:free] + np.uint64(1 << 40))
                    covered += size
        doc[taken] = mix(marks[len(item) :][taken] + np.uint64(1 << 41))
    return covered


def _shared_runs(slots: np.ndarray | None):
    """Words in seeds that ``slots`` lets pass (all without it), and those seeds."""

    def compute(words: Words) -> dict:
        first, seed = words.windows(SEED_WORDS)
        if slots is not None:
            hit = slots.value[(seed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
            first, seed = first[hit], seed[hit]
        inside = np.zeros(len(words.hash) + 1, dtype=bool)
        for k in range(SEED_WORDS):
            inside[first + k] = True
        gap = inside[1:] & ~inside[:-1]  # a hash that nothing else has parts two runs
        at = np.flatnonzero(inside[:-1] | gap)
        token = np.where(inside[at], words.hash[at], mix(words.hash[at] + np.uint64(1)))
        return {
            "tokens": lists(words.row[at], token, words.count),
            "seeds": lists(words.row[first], seed, words.count),
        }

    return compute


def _keyed(frame: DataFrame, id_col: str, text_col: str, slots=None) -> DataFrame:
    """Rows with a seed: id, text_key, tokens and seeds; repeated rows once."""
    frame = frame.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    frame = frame.select("id", F.xxhash64("text").alias("text_key"), F.lower("text").alias("text"))
    found = map_texts(frame, ["id", "text_key"], "text", "tokens array<long>, seeds array<long>", _shared_runs(slots), plain=True)
    return checkpointed(found.filter("size(seeds) > 0")).dropDuplicates(["id", "text_key"])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Documents and the benchmark items they hold: doc_id, text_key (a hash of
    the text), item_id, item_words, tiled_words and coverage."""
    items = _keyed(benchmark, item_col, item_text_col).withColumnsRenamed({"id": "item_id", "text_key": "item_key", "tokens": "item_tokens"})
    seeds = items.select("item_id", "item_key", F.size("item_tokens").alias("words"), F.explode("seeds").alias("seed"))
    seeds = seeds.groupBy("item_id", "item_key", "words", "seed").agg(F.count("*").alias("times"))
    slots = slot_table(seeds, F.shiftrightunsigned("seed", 64 - FILTER_BITS), FILTER_BITS)
    runs = _keyed(docs, id_col, text_col, docs.sparkSession.sparkContext.broadcast(slots)).withColumnRenamed("id", "doc_id")
    shared = runs.select("doc_id", "text_key", F.explode(F.array_distinct("seeds")).alias("seed")).join(seeds, "seed")
    pairs = shared.groupBy("doc_id", "text_key", "item_id", "item_key").agg(F.sum("times").alias("shared"), F.first("words").alias("words"))
    pairs = pairs.filter(F.col("shared") * SEED_WORDS >= min_coverage * F.col("words"))  # a tile has a seed at least

    @F.pandas_udf("long")
    def tiled(item: pd.Series, doc: pd.Series) -> pd.Series:
        return pd.Series([tiled_words(a, b) for a, b in zip(item, doc)], dtype="int64")

    same_doc = F.expr("d.doc_id <=> p.doc_id and d.text_key = p.text_key")
    same_item = F.expr("i.item_id <=> p.item_id and i.item_key = p.item_key")
    both = pairs.alias("p").join(runs.alias("d"), same_doc).join(items.alias("i"), same_item)
    both = both.select("p.doc_id", "p.text_key", "p.item_id", F.size("item_tokens").alias("item_words"), tiled("item_tokens", "tokens").alias("tiled_words"))
    both = both.withColumn("coverage", F.col("tiled_words") / F.col("item_words"))
    return both.filter(F.col("coverage") >= min_coverage)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) whose text holds no benchmark item."""
    leaks = checkpointed(benchmark_matches(docs, benchmark).select("doc_id", "text_key").distinct())
    same = F.expr("own.doc_id <=> leak.doc_id AND xxhash64(own.text) = leak.text_key")
    return docs.alias("own").join(leaks.alias("leak"), same, "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds an item of ``benchmark``, with how much of it."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark).drop("text_key")
