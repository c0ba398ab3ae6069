"""Formatted chats give back every turn and mark exactly the learned texts.

All chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from adlens.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows, schema=SCHEMA):
    found = chats.format_chats(spark.createDataFrame(rows, schema)).withColumns({
        "turns": chats.read_turns(F.col("text")), "learned": chats.learned_texts(F.col("text"), F.col("loss"))})
    return {r.conv_id: r for r in found.collect()}


def test_turns_of_one_role_are_merged(spark):
    rows = [(1, 3, "assistant", "Yes."), (1, 1, "user", "Hello"), (1, 2, "user", "Are you there?")]
    chat = formatted(spark, rows)[1]
    assert chat.text == "<|turn|>user<|text|>Hello<|text|>Are you there?<|end|>\n<|turn|>assistant<|text|>Yes.<|end|>"
    assert [chat.text[s.start:s.end] for s in chat.loss] == ["Yes."]


def test_any_text_comes_back(spark):
    draw, rows = random.Random(5), []
    bits = ["<|", "|>", "\\", "<", "|", "turn", "text", "end", "\n", "é", "\U0001f600", "<|end|>", "<|turn|>assistant<|text|>", ""]
    for chat in range(60):
        for turn in range(draw.randrange(1, 8)):
            text = "".join(draw.choice(bits) for _ in range(draw.randrange(7)))
            rows.append((chat, turn, draw.choice(["user", "assistant", "<|end|>", "\\"]), text))
    found = formatted(spark, rows)
    for chat in range(60):
        said = [(role, text) for conv, _, role, text in rows if conv == chat]
        assert [tuple(t) for t in found[chat].turns] == said
        assert found[chat].learned == [text for role, text in said if role == "assistant"]
        assert found[chat].text.count("<|turn|>") == 1 + sum(a[0] != b[0] for a, b in zip(said, said[1:]))


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, "user", "first"), (1, 1, None, None), (1, 1, None, None), (None, 1, "assistant", "x" * 50_000), (2, 1, "assistant", "")]
    found = formatted(spark, [(*r, "own", 7) for r in rows], SCHEMA + ", pieces string, loss int")
    assert [tuple(t) for t in found[1].turns] == [("user", "first"), ("", ""), ("", "")]
    assert found[None].learned == ["x" * 50_000] and found[2].learned == [""]
    assert chats.chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_equal_those_of_the_stored_turns(spark):
    rows = [(4, 1, "user", "a<|end|>"), (4, 2, "assistant", "é\\"), (4, 3, "assistant", "b")]
    found = chats.chat_digests(spark.createDataFrame(rows[::-1], SCHEMA)).first()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found.n_turns == 3 and found.loss_chars == 3
    assert found.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, _, role, text in rows))
    assert found.loss_sha256 == digest("é\\b")
