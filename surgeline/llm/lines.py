"""Lines that stand in several documents, such as menus, footers and notices, kept in one document only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.frequent_keys import join_groups
from surgeline.llm.rows import ROW_KEY, stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITE_SPACE = " \t\n\x0b\f\r"


def normalized(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; lines equal in this count as equal."""
    return F.translate(F.btrim(line, F.lit(_WHITE_SPACE)), _UPPER, _UPPER.lower())


def _split(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias("lines"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the ``text`` that stays, for every row of ``docs`` (``doc_id``, ``text``).

    A line goes if it has ``min_chars`` characters or more once :func:`normalized`, stands in at
    least ``min_docs`` documents, and its document doesn't have the smallest id among them. Repeats of a
    line within that document stay. Null and empty texts are one empty line. Rows with the same id
    are one document; rows without an id are one document too, which comes after all others.

    Lines are compared by 128 bits of hash, counted first per document and then overall, so a line
    that is in every document is never gathered. Texts are shuffled once.
    """
    line = F.posexplode("lines").alias("position", "line")
    key = F.col("key")
    found = stored(
        _split(docs).select(*ROW_KEY, line).select(*ROW_KEY, "position", normalized(F.col("line")).alias("key"))
        .where(F.char_length(key) >= min_chars)
        .select(*ROW_KEY, "position", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check")),
        "long_lines",
    )
    in_docs = found.groupBy("hash", "check", "doc_id").agg(F.count("*").alias("n_rows"))
    shared = stored(
        in_docs.groupBy("hash", "check")
        .agg(F.count("*").alias("n_docs"), F.sum("n_rows").alias("n_rows"), F.min("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs),
        "shared_lines",
    )
    surplus = join_groups(found, shared, ["hash", "check"], size="n_rows").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = surplus.groupBy(*ROW_KEY).agg(F.collect_set("position").alias("dropped")).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"), "dropped"
    )
    rows = _split(docs).join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text_key")), "left")
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_except(positions, F.coalesce("dropped", F.array().cast("array<int>")))
    return rows.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(kept)).cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("text"),
    )
