"""Spelling variants: words one letter apart, each led to its usual form.

Words that differ by one inserted, deleted or replaced letter have nearly the
same letter counts: seen as vectors, their squared distance is at most two.  So
words are laid out in blocks of equal length and equal numbers of letters of
three classes, where such a pair lies in the same or in adjacent blocks.  The
distances between two blocks come from one matrix product, and only the pairs it
leaves are compared letter by letter.  Large blocks are cut into slices that meet
slice by slice, so no task ever holds more than two of them.

A word is a run of letters (A to Z and U+00C0 to U+00FF) with A to Z in lower
case; null and empty texts have none.  Equal texts count each time.  Words are
compared whole, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import Scratch, checkpointed

MIN_LETTERS = 6
MIN_COUNT = 5
USUAL_TIMES = 5  # a usual form occurs at least so many times as often

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = UPPER.lower() + "".join(map(chr, range(0xC0, 0x100)))
CLASSES = ["".join(c for c in LETTERS if ord(c) % 3 == k) for k in range(3)]
# From a block to those that an edit can reach, each pair of blocks in one direction only:
# a letter more, or one replaced by a letter of the same or another class.
STEPS = [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (1, -1, 0), (1, 0, -1), (0, 1, -1)]
SLICE_LETTERS = 32_768  # letters of a slice's words together
_ROWS = 256  # words of one slice multiplied at a time

_BLOCK = ["c0", "c1", "c2"]
_FOUND = "word string, near string, near_n long, n_near long"


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often (``n``) each word occurs, of those long and frequent enough."""
    low = F.translate(F.col(f"`{text_col}`"), UPPER, UPPER.lower())
    words = docs.select(F.explode(F.split(low, "[^a-zÀ-ÿ]+")).alias("word")).filter(F.char_length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _sliced(words: DataFrame) -> DataFrame:
    """``words`` with their block and slice."""
    letters = F.char_length("word")
    placed = words.select("word", "n", *((letters - F.char_length(F.translate("word", c, ""))).alias(name) for c, name in zip(CLASSES, _BLOCK)))
    size = F.ceil(F.count("*") * F.expr("c0 + c1 + c2") / SLICE_LETTERS).cast("int")
    return placed.join(placed.groupBy(*_BLOCK).agg(size.alias("slices")), _BLOCK).withColumn("slice", F.pmod(F.xxhash64("word"), "slices").cast("int"))


def _meetings(words: DataFrame) -> DataFrame:
    """Which slices meet: a row per meeting and slice, ``side`` 0 or 1; a slice that
    meets itself has one row."""
    blocks = words.select(*_BLOCK, "slices").distinct()
    step = F.explode(F.array(*(F.struct(*(F.lit(d).alias(c) for d, c in zip(s, _BLOCK))) for s in STEPS))).alias("step")
    left = blocks.select(*(F.col(c).alias(f"own_{c}") for c in _BLOCK), F.col("slices").alias("own_slices"), step)
    left = left.select("*", *((F.col(f"own_{c}") + F.col(f"step.{c}")).alias(c) for c in _BLOCK))
    pairs = left.join(blocks, _BLOCK).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("own_slices") - 1))).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    same = F.forall(F.array(*(f"step.{c}" for c in _BLOCK)), lambda d: d == 0)
    pairs = pairs.filter(~same | (F.col("i") <= F.col("j")))
    own = F.struct(F.lit(0).alias("side"), *(F.col(f"own_{c}").alias(c) for c in _BLOCK), F.col("i").alias("slice"))
    other = F.struct(F.lit(1).alias("side"), *_BLOCK, F.col("j").alias("slice"))
    sides = F.when(same & (F.col("i") == F.col("j")), F.array(own)).otherwise(F.array(own, other))
    return pairs.select(F.concat_ws(" ", *(f"own_{c}" for c in _BLOCK), *_BLOCK, "i", "j").alias("meeting"), F.explode(sides).alias("at")).select("meeting", "at.*")


def _points(words: np.ndarray) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return words.view(np.uint32).reshape(len(words), -1)


def _letter_counts(points: np.ndarray) -> np.ndarray:
    places = np.where(points < 0xC0, points - ord("a"), points - 0xC0 + 26).astype(np.int64)
    cells = places + len(LETTERS) * np.arange(len(points))[:, None]
    counts = np.bincount(cells.ravel(), minlength=len(points) * len(LETTERS)).reshape(len(points), -1)
    return counts.astype(np.float32 if points.shape[1] < 2000 else np.float64)  # squares stay exact


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one letter; ``long`` has as many or one more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    width = short.shape[1]
    until = lambda differs: np.where(differs.any(1), differs.argmax(1), width)
    return until(short != long[:, :width]) + until((short != long[:, 1:])[:, ::-1]) >= width


def near_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``left`` and ``right`` (words of one length each) of words one
    edit apart."""
    a, b = _points(left), _points(right)
    x, y = _letter_counts(a), _letter_counts(b)
    used = x.any(0) | y.any(0)
    x, y = x[:, used], y[:, used]
    square = lambda m: (m * m).sum(1, keepdims=True)
    # |x - y|^2 as one product: the squares of both sides are further columns.
    x = np.hstack([-2 * x, square(x), np.ones_like(x[:, :1])])
    y = np.hstack([y, np.ones_like(y[:, :1]), square(y)]).T.copy()
    for at in range(0, len(x), _ROWS):
        i, j = np.nonzero(x[at : at + _ROWS] @ y <= 2)
        i += at
        edited = one_edit(a[i], b[j])
        yield i[edited], j[edited]


def _met(words: pa.Array, n: np.ndarray, side: np.ndarray) -> pa.RecordBatch:
    """For each word of a meeting how many words it found, and the most frequent."""
    cut = np.searchsorted(side, 1)
    text = np.array(words.to_pylist())
    parts = [part.astype(f"U{len(part[0])}") for part in (text[:cut], text[cut:] if cut < len(text) else text)]
    alone = cut == len(text)
    if len(parts[0][0]) > len(parts[1][0]):
        raise ValueError("the longer words must come second")
    order = np.lexsort((text, -n))
    rank = np.empty(len(text), dtype=np.int64)
    rank[order] = np.arange(len(text))
    best, found = np.full(len(text), len(text)), np.zeros(len(text), dtype=np.int64)
    for i, j in near_pairs(*parts):
        if alone:
            i, j = i[i < j], j[i < j]
        else:
            j = j + cut
        for one, other in ((i, j), (j, i)):
            np.minimum.at(best, one, rank[other])
            found += np.bincount(one, minlength=len(text))
    some = np.flatnonzero(found)
    near = order[best[some]]
    return pa.RecordBatch.from_arrays([words.take(pa.array(some)), words.take(pa.array(near)), pa.array(n[near]), pa.array(found[some])], names=["word", "near", "near_n", "n_near"])


def _all_met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`_met` for each run of rows of one meeting."""
    held: list[pa.RecordBatch] = []

    def done() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        return _met(table["word"].combine_chunks(), table["n"].to_numpy(), table["side"].to_numpy())

    for batch in batches:
        ends = pc.run_end_encode(batch["meeting"]).run_ends.to_pylist() if batch.num_rows else []
        for start, end in zip([0, *ends], ends):
            if held and held[-1]["meeting"][0] != batch["meeting"][start]:
                yield done()
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield done()


def near_words(words: DataFrame) -> DataFrame:
    """Of each of ``words`` (word, n) that has near words: their number ``n_near``
    and ``best``, the most frequent (near_n, near), ties to the first by code points."""
    sliced = _sliced(words)
    gathered = _meetings(sliced).join(sliced.select("word", "n", "slice", *_BLOCK), [*_BLOCK, "slice"]).select("meeting", "side", "word", "n")
    found = gathered.repartition("meeting").sortWithinPartitions("meeting", "side").mapInArrow(_all_met, _FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.struct((-F.col("best.order")).alias("n"), F.col("best.near").alias("word")).alias("best"))


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Where following ``forms`` (word, form) from each word ends (``root``).

    Every pass doubles the steps taken, and each step leads to a word several
    times as frequent, so a few passes reach the end."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = scratch.store(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if reached.filter("moved").isEmpty():
            return reached.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, usual_times: int = USUAL_TIMES) -> DataFrame:
    """Per word of ``docs``: ``n`` (occurrences), ``n_near`` (words one edit away),
    ``form`` and ``form_n`` (the most frequent of those, if it occurs at least
    ``usual_times`` as often, else null) and ``root`` (the end of following forms)."""
    with Scratch(docs.sparkSession, "spelling") as scratch:
        words = scratch.store(word_counts(docs, text_col, min_letters, min_count))
        usual = F.when(F.col("best.n") >= usual_times * F.col("n"), F.col("best"))
        judged = words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual.alias("usual"))
        judged = scratch.store(judged.select("word", "n", "n_near", F.col("usual.word").alias("form"), F.col("usual.n").alias("form_n")))
        roots = last_forms(judged.filter("form IS NOT NULL"), scratch)
        rooted = judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
        return checkpointed(rooted)
