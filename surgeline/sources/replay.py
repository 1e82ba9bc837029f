"""Recorded replay CSV files, parsed leniently from their raw lines.

Each file holds one instrument; the coin follows a leading ``replay_`` or ``replay `` in the
file name. Line 1 is the header ``timestamp,side,price,amount``. Comment lines (``#``), empty
lines and lines whose timestamp is not a run of digits are skipped and counted; ``inf`` reads
as infinity and ``NaN`` or unparsable numbers as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.functions.scalars import nan_to_null

# The last millisecond that a timestamp can hold.
LAST_MS = 253_402_300_799_999
REPLAY_SYMBOL = r"^replay[_ ]([^_ ]+)"


def read_replay_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of replay CSV files as ``file_name, line_no, line`` (1-based line numbers)."""
    text = spark.read.text(path).select(
        F.url_decode(F.col("_metadata.file_name")).alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    # a large file is read in blocks, which need not come in order
    numbered = text.withColumn("_id", F.monotonically_increasing_id())
    w = Window.partitionBy("file_name").orderBy("_block", "_id")
    return numbered.select("file_name", F.row_number().over(w).cast("long").alias("line_no"), "line")


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` from 1, null if the line is too short."""
    return F.trim(F.get(parts, i - 1))


def _number(text: Column) -> Column:
    return nan_to_null(text.try_cast("double"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``skip_reason`` (``header``, ``comment``, ``empty``, ``bad_timestamp`` or NULL) and the
    parsed fields of each raw line."""
    body = F.regexp_replace(F.col("line"), "\r$", "")
    parts = F.split(body, ",")
    ts = _field(parts, 1)
    ms = ts.try_cast("bigint")
    reason = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(body.startswith("#"), F.lit("comment"))
        .when(body == "", F.lit("empty"))
        .when(~F.coalesce(ts.rlike("^[0-9]+$"), F.lit(False)) | F.coalesce(ms > LAST_MS, F.lit(True)), F.lit("bad_timestamp"))
    )
    return lines.withColumns(
        {
            "skip_reason": reason,
            "_ts": F.when(ms <= LAST_MS, ms),
            "_side": _field(parts, 2),
            "_price": _number(_field(parts, 3)),
            "_amount": _number(_field(parts, 4)),
        }
    )


def parse_replay(lines: DataFrame) -> DataFrame:
    """Kept lines as replay trades: file_name, line_no, symbol, ms, time, side, price, amount,
    quote_volume."""
    kept = classify_lines(lines).where(F.col("skip_reason").isNull())
    sym = F.regexp_extract("file_name", REPLAY_SYMBOL, 1)
    return kept.select(
        "file_name",
        "line_no",
        F.when(sym != "", sym).alias("symbol"),
        F.col("_ts").alias("ms"),
        F.timestamp_millis("_ts").alias("time"),
        F.col("_side").alias("side"),
        F.col("_price").alias("price"),
        F.col("_amount").alias("amount"),
        (F.col("_price") * F.col("_amount")).alias("quote_volume"),
    )


def skipped_line_counts(lines: DataFrame) -> DataFrame:
    """Lines skipped per file and reason."""
    return (
        classify_lines(lines)
        .where(F.col("skip_reason").isNotNull())
        .groupBy("file_name", "skip_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
