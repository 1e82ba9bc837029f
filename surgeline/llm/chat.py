"""Chat conversations as training examples, one for each assistant turn.

An example's context is everything said before its reply, and only the reply is trained on.
Every example is written with its whole context, so a trainer reads it as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.rows import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Strings that a chat tokenizer may take for control tokens. Texts hold them with a backslash
#: behind the first character; each backslash that stands there already becomes one more.
CONTROL_STRINGS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_TAILS = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)
ESCAPE = rf"([<\[])(\\*)(?={_TAILS})"
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")


def escaped(text: Column) -> Column:
    """``text`` without any control string; :func:`unescaped` restores it."""
    return F.regexp_replace(text, ESCAPE, r"$1\\$2")


def unescaped(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Transcripts and examples: ``conv_id``, ``position``, ``example``, ``text``, ``start``, ``loss_start``, ``loss_end``.

    One row per row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ordered by turn, null turns last; rows
    that share a turn follow role and text. ``text`` is the formatted turn and ``start`` its place
    in the transcript. An assistant turn ends the example with number ``example``, whose text is
    the transcript up to there; the characters from ``loss_start`` to ``loss_end`` of the
    transcript are its reply. For other turns these three are null. Null roles and texts count
    as empty, and rows without a conversation id form one conversation. Line breaks in roles
    become spaces.
    """
    role = F.regexp_replace(F.coalesce(F.col("role"), F.lit("")), r"[\r\n]+", " ")
    turns = turns.select("conv_id", "turn", role.alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("said"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "said")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    head = F.concat(F.lit(TURN_START), escaped(F.col("role")), F.lit("\n"))
    reply = F.col("role") == "assistant"
    rows = (
        turns.withColumn("head", head)
        .withColumn("text", F.concat("head", escaped(F.col("said")), F.lit(TURN_END)))
        .withColumn("position", F.row_number().over(order))
        .withColumn("start", F.sum(F.length("text").cast("long")).over(upto) - F.length("text"))
        .withColumn("example", F.when(reply, F.count_if(reply).over(upto)))
    )
    return rows.select(
        "conv_id", "position", "example", "text", "start",
        F.when(reply, F.col("start") + F.length("head")).alias("loss_start"),
        F.when(reply, F.col("start") + F.length("text") - len(TURN_END)).alias("loss_end"),
    )


def spelled_out(formatted: DataFrame) -> DataFrame:
    """Every example with its whole context: ``conv_id``, ``example``, ``text``, ``loss_start`` and ``loss_end`` in it.

    Turns after a conversation's last reply belong to no example. They form one more row, whose
    ``example``, ``loss_start`` and ``loss_end`` are null.
    """
    turn = F.struct("position", "text", "example", "loss_start", "loss_end")
    whole = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    replies = F.filter("turns", lambda t: t["example"].isNotNull())
    last = F.coalesce(F.array_max(F.transform(replies, lambda t: t["position"])), F.lit(0))
    ends = F.filter("turns", lambda t: t["example"].isNotNull() | (t["position"] == F.size("turns")))
    rows = whole.select("conv_id", "turns", last.alias("last"), F.explode(ends).alias("end"))
    first = F.when(F.col("end.example").isNull(), F.col("last") + 1).otherwise(1)
    said = F.slice("turns", first, F.col("end.position") - first + 1)
    return rows.select(
        "conv_id", "end.example", F.array_join(F.transform(said, lambda t: t["text"]), "").alias("text"), "end.loss_start", "end.loss_end"
    )


def example_texts(formatted: DataFrame) -> DataFrame:
    """The examples of :func:`spelled_out` alone."""
    return spelled_out(formatted).where("example is not null")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    done = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv, examples in groupby(rows, itemgetter("conv_id")):
        said, lost, chars, spelled, longest, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, "", ""
        for row in examples:
            spelled += len(row["text"])
            if row["example"] is None:
                rest = row["text"]
                continue
            longest = row["text"]
            reply = unescaped(longest[row["loss_start"] : row["loss_end"]])
            lost.update(reply.encode())
            chars += len(reply)
        turns = (longest + rest).split(TURN_END)[:-1]
        for turn in turns:
            role, _, text = turn.removeprefix(TURN_START).partition("\n")
            said.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
        done.append((conv, len(turns), said.hexdigest(), chars, lost.hexdigest(), spelled))
        if len(done) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)


def digests(examples: DataFrame) -> DataFrame:
    """What the rows of :func:`spelled_out` say, one row for each conversation: counts and digests of turns and replies.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_chars`` and
    ``loss_sha256`` all text that is trained on; ``formatted_chars`` is the length of all
    examples, and of turns after the last reply.
    """
    return examples.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("example")).mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Writes every example of formatted conversations, and returns the :func:`digests` of what was written."""
    return digests(stored(spelled_out(formatted), "chat_examples"))
