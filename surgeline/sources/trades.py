"""Raw trade rows to typed, deduplicated trades keyed by episode, with unusable rows set aside.

A raw row is *usable* when its timestamp, price and amount are present and its side is exactly
``buy`` or ``sell`` (case-sensitive). Each landing file covers one announced event (an
*episode*); its name carries the coin and the event minute. Copies of a row within a file are
one trade, and the same exchange trade stored under two overlapping files is one trade per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.functions.names import parse_episode_name
from surgeline.functions.scalars import nan_to_null
from surgeline.schemas import STORED_TRADES, TRADE_CSV

SIDES = ("buy", "sell")
STORED_COLUMNS = [f.name for f in STORED_TRADES.fields]


def read_trade_csv(spark: SparkSession, path: str) -> DataFrame:
    """Per-event trade CSV files (plain or gzip) with the file name of each row.

    The schema is declared. Files come with and without a ``trade_id`` column in front; lines of
    the latter are one field shorter and get a null id.
    """
    names = TRADE_CSV.fieldNames()
    headers = [",".join(names), ",".join(names[1:])]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRADE_CSV.fields)
    line = F.col("value")
    full = F.when(F.size(F.split(line, ",")) < len(names), F.concat(F.lit(","), line)).otherwise(line)
    # the file name is URL-encoded, so spaces need decoding
    row = F.from_csv(full, fields, {"positiveInf": "inf", "negativeInf": "-inf"})
    # exploded, as each use of a plain column would parse the line anew
    rows = spark.read.text(path).where(~line.isin(*headers) & (line != "")).select(
        F.url_decode(F.col("_metadata.file_name")).alias("file_name"), F.explode(F.array(row)).alias("row")
    )
    return rows.select("row.trade_id", "file_name", *[f"row.{c}" for c in names[1:]])


def usable(df: DataFrame | None = None) -> Column:
    """The usable-row test: timestamp, price and amount present, side exactly buy or sell."""
    return (
        F.col("timestamp").isNotNull()
        & F.col("price").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("side").isNotNull()
        & F.col("side").isin(*SIDES)
    )


def unusable_reason() -> Column:
    """The first failing check of a row with the ``event_time`` of its file name, or NULL for a usable row."""
    return (
        F.when(F.col("event_time").isNull(), F.lit("bad_file_name"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("side").isNull(), F.lit("null_side"))
        .when(~F.col("side").isin(*SIDES), F.lit("bad_side"))
    )


def clean_numbers(raw: DataFrame) -> DataFrame:
    """NaN prices and amounts are missing values."""
    return raw.withColumns({"price": nan_to_null(F.col("price")), "amount": nan_to_null(F.col("amount"))})


def typed(df: DataFrame) -> DataFrame:
    """Adds ``ms`` (epoch ms), ``time`` and ``quote_volume`` to raw trade columns."""
    return df.withColumns(
        {
            "ms": F.col("timestamp"),
            "time": F.timestamp_millis(F.col("timestamp")),
            "quote_volume": F.col("price") * F.col("amount"),
        }
    )


def usable_trades(raw: DataFrame, side: str | None = None) -> DataFrame:
    """Usable rows with ``ms``, ``time`` and ``quote_volume``; copies are not yet removed."""
    df = clean_numbers(raw).where(usable())
    if side is not None:
        df = df.where(F.col("side") == side)
    return typed(df)


def unique_trades(raw: DataFrame, per: Sequence[str] = ("symbol",), side: str | None = None) -> DataFrame:
    """Usable trades, one per ``(*per, trade_id)``.

    ``per=("symbol",)`` counts a trade stored in two files once; ``per=("file_name",)`` keeps
    one row per file. Usable copies of a trade are identical, so any copy may survive.
    """
    return usable_trades(raw, side).dropDuplicates([*per, "trade_id"])


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed trades (one per file and trade id) and the quarantined rows with their reason.

    Rows without a trade id are trades of their own, since equal ones can be separate fills.
    """
    episode = parse_episode_name(F.col("file_name"))
    # exploded, as each use of a plain column would parse the name anew
    named = clean_numbers(raw).select("*", F.explode(F.array(episode["event_time"])).alias("event_time"))
    df = named.withColumn("reason", unusable_reason())
    quarantine = df.where(F.col("reason").isNotNull()).select("file_name", "trade_id", "reason")
    good = df.where(F.col("reason").isNull())
    unidentified = F.when(F.col("trade_id").isNull(), F.monotonically_increasing_id())
    stored = (
        good.withColumn("_row", unidentified)
        .dropDuplicates(["file_name", "trade_id", "_row"])
        .withColumn("coin", episode["coin"])
        .select(
            "file_name",
            "coin",
            "event_time",
            "trade_id",
            "symbol",
            F.timestamp_millis("timestamp").alias("time"),
            "side",
            "price",
            "amount",
            (F.col("price") * F.col("amount")).alias("quote_volume"),
        )
    )
    return stored, quarantine


def write_trades(stored: DataFrame, path: str) -> None:
    """Store trades partitioned by episode and file; a rewrite replaces only the files it holds.

    Rebalancing gives small files one task and splits a large one over several.
    """
    (
        stored.hint("rebalance", "coin", "event_time", "file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("coin", "event_time", "file_name")
        .parquet(path)
    )


def store(raw: DataFrame, out: str) -> DataFrame:
    """Stores the trades of ``raw`` and, apart from them, its unusable rows below ``out``; returns the stored table.

    A rerun replaces what it stored of the same episodes and files.
    """
    trades, quarantine = ingest(raw)
    (
        quarantine.repartition("file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(f"{out}/quarantine")
    )
    write_trades(trades, f"{out}/trades")
    return read_stored_trades(raw.sparkSession, f"{out}/trades")


def read_stored_trades(spark: SparkSession, path: str) -> DataFrame:
    """The stored trade table, columns in their declared order."""
    return spark.read.schema(STORED_TRADES).parquet(path).select(*STORED_COLUMNS)
