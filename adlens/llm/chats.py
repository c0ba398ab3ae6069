r"""Chats as training texts, with a loss mask and a way back.

A chat's turns are collected as structs and sorted.  Turns of one role in a row
are merged under one heading::

    <|turn|>user<|text|>Hello<|text|>Are you there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

A text can't forge a mark: ``\`` becomes ``\\`` and ``<|`` becomes ``<\|``, so
``<|`` stands only where the template put it, and `read_turns` gets every turn
back as it was.  The loss mask lists the spans of the texts to learn.

Everything runs as Spark column expressions.  A null role or text is read as
empty.  Turns are ordered by number, then role and text; nulls come first and
repeated rows are turns of their own.  A chat is one row, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without anything that looks like a mark."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def restored(text: Column) -> Column:
    """What `escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _spans(pieces: Column) -> Column:
    """Where the learned texts lie, counted in code points, the end exclusive."""

    def place(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.char_length(piece["heading"])
        end = start + F.char_length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])


def format_chats(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Per ``conv_id`` of ``turns`` (conv_id, turn, role, text): ``text``, the
    formatted chat, and ``loss``, the spans in it that are to be learned."""
    said = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def piece(turn: Column, number: Column) -> Column:
        goes_on = (number > 0) & (F.get("turns", number - 1)["role"] == turn["role"])
        heading = F.concat(F.when(number > 0, END + "\n").otherwise(""), F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))
        return F.struct(
            F.when(goes_on, TEXT).otherwise(heading).alias("heading"), escaped(turn["text"]).alias("text"),
            (turn["role"] == learned_role).alias("learned"),
        )

    pieces = chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["heading"], p["text"])), "")
    return pieces.select("conv_id", F.concat(whole, F.lit(END)).alias("text"), _spans(F.col("pieces")).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted chat, as they were before merging."""

    def turns(block: Column) -> Column:
        fields = F.split(block, r"<\|(?:text|end)\|>")  # role, texts, what follows the end
        role = restored(fields[0])
        return F.transform(F.slice(fields, 2, F.size(fields) - 2), lambda t: F.struct(role.alias("role"), restored(t).alias("text")))

    blocks = F.split(text, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def learned_texts(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda span: restored(F.substr(text, span["start"] + 1, span["end"] - span["start"])))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted chats hold, read back from them: the number of turns, a
    hash of all roles and texts, size and hash of the learned texts, and the
    length of the chat.  Equal digests before and after a change of the template
    show that it loses nothing."""
    chats = format_chats(turns).select("conv_id", "text", read_turns(F.col("text")).alias("turns"), F.array_join(learned_texts(F.col("text"), F.col("loss")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
