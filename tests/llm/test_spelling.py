"""Near words, usual forms and their ends against brute force.

The misspelt words are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from adlens.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)) if len(b) == len(a) + 1)


def brute(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def made_up_words(seed: int) -> Counter:
    draw, words = random.Random(seed), Counter()
    for _ in range(60):
        word = "".join(draw.choice("aeiénsdt") for _ in range(draw.randrange(6, 10)))
        words[word] += draw.choice([5, 30, 200])
        for _ in range(draw.randrange(6)):  # edits of edits
            k, c = draw.randrange(len(word)), draw.choice("aeßx")
            word = draw.choice([word[:k] + word[k + 1 :], word[:k] + c + word[k:], word[:k] + c + word[k + 1 :]])
            words[word] += draw.randrange(1, 40)
    return words + Counter(zzuvwx=5, zzuvwxy=26, zzuvwxyz=140)  # a chain of forms


@pytest.mark.parametrize("slice_letters", [40, spelling.SLICE_LETTERS])
def test_equals_brute_force(spark, monkeypatch, slice_letters):
    monkeypatch.setattr(spelling, "SLICE_LETTERS", slice_letters)
    counts = made_up_words(3)
    texts = [" ".join([w] * n) for w, n in counts.items()]
    found = spelling.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    want = brute({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want
    assert len({r.root for r in found}) < len(found) and any(r.form not in (None, r.root) for r in found)


def test_words_end_at_other_characters(spark):
    texts = ["Éclairs-ÉCLAIRS,éclairs_Éclairs1Éclairs"] * 2 + [None, "", " ", "x" * 5, "é" * 30_000] + ["ÉclairS"] * 3
    found = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"), min_count=1).collect()}
    assert found == {"Éclairs": 11, "éclairs": 2, "é" * 30_000: 1}  # only A to Z lose their case


def test_long_words_and_empty_tables(spark):
    long = "ab" * 4000
    texts = [f"{long} {long}x {long[1:]}"] * 5
    found = {len(r.word): r.n_near for r in spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found == {8000: 2, 8001: 1, 7999: 1}
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_single_edits():
    points = lambda words: np.array(words).view(np.uint32).reshape(len(words), -1)
    assert spelling.one_edit(points(["abcd", "abcd", "aabb"]), points(["abcde", "zabcd", "aabcb"])).tolist() == [True] * 3
    assert spelling.one_edit(points(["abcd", "abcd"]), points(["badce", "abdce"])).tolist() == [False] * 2
    assert spelling.one_edit(points(["abcd", "abcd", "abcd"]), points(["abcd", "abce", "bacd"])).tolist() == [False, True, False]
