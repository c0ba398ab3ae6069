"""Texts to vocabulary ids and back, by a weighted finite-state transducer.

The pieces of a SentencePiece model file and the spelling of other characters byte
by byte are compiled into one automaton.  Run over a word in normal form (a space
mark for every space, one in front of the text), it finds every piece at every
place: the arcs of a lattice of segmentations.  The cheapest path through it in
the tropical semiring (costs add up along a path, the least path wins) gives the
ids.

* Files with log probabilities: a piece costs its negative score.
* Files with merge ranks: pieces are free, and two pieces may follow each other
  only if merging by rank leaves the border between them.  One path remains,
  the one that merging would produce.

No piece holds a space after another character, so the lattice is cut before
each run of spaces and equal words are composed once.  Decoding gives back
every text exactly.  Null texts get null ids; empty texts get none.  The space
mark itself is spelled in bytes, so that it isn't mistaken for a space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.pieces import SPACE, Vocabulary, default_model, read_vocabulary

CACHED = 1 << 17  # words, and pairs of pieces, whose answers a process remembers
TEXTS = 500  # texts whose ids a process holds before it hands them on
UNKNOWN_COST = 10.0  # of a character without a piece, above that of the rarest piece
INFINITE = float("inf")
_SEGMENTS = re.compile(rf" *[^ \n{SPACE}]+| +|\n|{SPACE}")


class PieceTransducer:
    """The compiled transducer of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._v = vocabulary
        self._costs = {p: -s for p, s in vocabulary.scores.items()}
        self._borders: dict[str, tuple] = {}
        self._apart: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._former: dict[str, tuple[int, ...]] = {}
        letters = {c for p in self._costs for c in p}
        self._strange = re.compile(f"([^{re.escape(''.join(sorted(letters)))}]+)")  # characters in no piece
        self._arcs = [*self._costs, *sorted(letters.difference(self._costs))]
        self._ids = [(vocabulary.ids[p],) if p in vocabulary.ids else self._spelled(p) for p in self._arcs]
        self._lengths = [len(p) for p in self._arcs]
        spelled = max(self._costs.values(), default=0.0) + UNKNOWN_COST
        self._arc_costs = [self._costs.get(p, spelled) for p in self._arcs]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, piece in enumerate(self._arcs):
            self._automaton.add_word(piece, number)
        self._automaton.make_automaton()
        self._path = self._free_path if vocabulary.merges else self._cheapest_path

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        if not text:
            return []
        words, found = self._words, _SEGMENTS.findall(" " + text)
        if len(words) > CACHED:  # usual words come back from the former ones
            self._former, self._words = words, {}
            words = self._words
        for word in set(found).difference(words):
            words[word] = self._former.get(word) or self._composed(word)
        return list(chain.from_iterable(map(words.__getitem__, found)))

    def _composed(self, word: str) -> tuple[int, ...]:
        """Ids along the cheapest path through the lattice of ``word``."""
        if word == SPACE:
            return self._spelled(word)
        ids: list[int] = []
        for number, part in enumerate(self._strange.split(word.replace(" ", SPACE))):
            if number % 2:
                ids += self._spelled(part)
            elif part:
                for arc in self._path(part):
                    ids += self._ids[arc]
        return tuple(ids)

    def _free_path(self, word: str) -> list[int]:
        """The one path whose neighbours may all follow each other.

        Each beginning of ``word`` has one such path too, so one arc ends at each
        place: the one that may follow the arc that ends where it starts.
        """
        lengths, known, follows = self._lengths, self._apart.get, self._follows
        arcs, found = [-1] * (len(word) + 1), -1
        for last, arc in self._automaton.iter(word):
            if last == found:
                continue
            before = arcs[last + 1 - lengths[arc]]
            fits = True if before < 0 else known(before << 32 | arc)
            if fits or fits is None and follows(before, arc):
                arcs[last + 1], found = arc, last
        path, place = [], len(word)
        while place:
            path.append(arcs[place])
            place -= lengths[arcs[place]]
        return path[::-1]

    def _follows(self, before: int, arc: int) -> bool:
        """Whether merging leaves the border between two arcs; remembered."""
        pair = before << 32 | arc
        fits = self._apart.get(pair)
        if fits is None:
            if len(self._apart) > CACHED:
                self._apart.clear()
            fits = self._apart[pair] = self._stay_apart(self._arcs[before], self._arcs[arc])
        return fits

    def _cheapest_path(self, word: str) -> list[int]:
        """The path of least cost; of equal ones that with the longest last piece."""
        best, last = [0.0] + [INFINITE] * len(word), [(0, 0)] * (len(word) + 1)
        for end, arc in self._automaton.iter(word):
            length = self._lengths[arc]
            cost = self._arc_costs[arc] + best[end + 1 - length]
            if cost < best[end + 1]:
                best[end + 1], last[end + 1] = cost, (arc, length)
        path, end = [], len(word)
        while end:
            path.append(last[end][0])
            end -= last[end][1]
        return path[::-1]

    def _spelled(self, text: str) -> tuple[int, ...]:
        return tuple(self._v.byte_ids[b] for b in text.encode())

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging by rank never joins characters of both pieces.

        While ``left`` and ``right`` grow, the parts at their common border
        change; a merge across it happens if it ranks before the next change.
        """
        ends, starts = self._border_parts(left)[1], self._border_parts(right)[0]
        i = j = 0
        while True:
            (a, a_grows), (b, b_grows) = ends[i], starts[j]
            across = self._costs.get(a + b, INFINITE)
            if across < a_grows and across <= b_grows and across < INFINITE:
                return False
            if a_grows == b_grows == INFINITE:
                return True
            if a_grows <= b_grows:
                i += 1
            else:
                j += 1

    def _border_parts(self, piece: str) -> tuple[list, list]:
        """The parts at the start and at the end of ``piece`` while it is merged
        from characters, each with the rank of the merge that ends it."""
        if piece not in self._borders:
            parts = list(piece)
            first, last = [], []
            while len(parts) > 1:
                ranks = [self._costs.get(a + b, INFINITE) for a, b in zip(parts, parts[1:])]
                rank = min(ranks)
                if rank == INFINITE:
                    break
                at = ranks.index(rank)
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._borders[piece] = [*first, (parts[0], INFINITE)], [*last, (parts[-1], INFINITE)]
        return self._borders[piece]


@lru_cache(maxsize=1)
def compiled(vocabulary: Vocabulary) -> PieceTransducer:
    """The transducer of ``vocabulary``, which the tasks of a process share."""
    return PieceTransducer(vocabulary)


def decode_ids(surface: list[bytes], ids: np.ndarray) -> str:
    """The text of a list of ids."""
    return b"".join(map(surface.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encoded(transducer: PieceTransducer, texts: pa.Array) -> pa.ListArray:
    """The ids of each text in one buffer; null texts get null."""
    ids, offsets = array("i"), []
    for text in texts.to_pylist():
        offsets.append(None if text is None else len(ids))
        ids.extend(transducer.encode(text or ""))
    return pa.ListArray.from_arrays(pa.array([*offsets, len(ids)], pa.int32()), pa.array(np.array(ids, np.int32)))


def some_at_a_time(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The texts of all batches, ``TEXTS`` or fewer at once."""
    for texts in batches:
        for first in range(0, len(texts), TEXTS):
            yield texts.slice(first, TEXTS)


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "piece_ids", model: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_col`` (replaced if present)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model or default_model()))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = compiled(vocabulary.value)
        for texts in some_at_a_time(batches):
            yield encoded(transducer, texts)

    return docs.withColumn(ids_col, encode(F.col(f"`{text_col}`").cast("string")))


def decoded(spark: SparkSession, ids: Column, model: str | None = None) -> Column:
    """The texts of a column of ids; null stays null."""
    surface = spark.sparkContext.broadcast(read_vocabulary(model or default_model()).surface)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield pd.Series([None if x is None else decode_ids(surface.value, x) for x in lists], dtype=object)

    return decode(ids)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of every document, their number, and whether they give the text back."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(default_model()))

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:  # both ways in one process
        transducer, surface = compiled(vocabulary.value), vocabulary.value.surface
        for texts in some_at_a_time(batches):
            ids = encoded(transducer, texts)
            restored = [x.values is None or decode_ids(surface, x.values.to_numpy()) == t.as_py() for x, t in zip(ids, texts)]
            yield pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], names=["piece_ids", "restored"])

    coded = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", checked("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "piece_ids", "restored")
