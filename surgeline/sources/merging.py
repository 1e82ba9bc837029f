"""One trade history from stored files and the live feed, each of which has holes that the other can fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.sources import trades as TR

_SAID = ("timestamp", "side", "price", "amount")


def merge_trades(stored: DataFrame, polled: DataFrame) -> DataFrame:
    """One row for each trade (``symbol`` and ``trade_id``) that either table has.

    Its values are those of the first stored file, or, for a trade that no file has, of the earliest poll.
    ``conflict`` marks trades that rows disagree on. NaN is a value like any other here.
    """
    none = F.lit(None)
    files = stored.where(TR.usable()).select(
        "symbol", "trade_id", *_SAID, F.struct(F.lit(0).alias("feed"), F.col("file_name"), none.cast("timestamp").alias("at"), none.cast("long").alias("row")).alias("order")
    )
    polls = polled.where(TR.usable()).select(
        "symbol", "trade_id", *_SAID, F.struct(F.lit(1).alias("feed"), none.cast("string").alias("file_name"), F.col("received_at").alias("at"), F.col("row_id").alias("row")).alias("order")
    )
    said = F.struct(*_SAID)
    merged = files.unionByName(polls).groupBy("symbol", "trade_id").agg(
        F.min(F.struct("order", *_SAID)).alias("first"), F.max("order.feed").alias("last_feed"), (F.min(said) != F.max(said)).alias("conflict")
    )
    source = F.when(F.col("last_feed") == 0, "stored").when(F.col("first.order.feed") == 1, "live").otherwise("both")
    return merged.select(
        "symbol", "trade_id", F.timestamp_millis("first.timestamp").alias("time"), "first.side", "first.price", "first.amount",
        (F.col("first.price") * F.col("first.amount")).alias("quote_volume"), source.alias("source"), "conflict",
    )


def store_history(history: DataFrame, path: str) -> DataFrame:
    """Stores trades by day, sorted by symbol and time within each file, and returns the stored table.

    A busy day is spread over several files, and quiet ones cost one each.
    """
    days = history.withColumn("day", F.to_date("time"))
    days.hint("rebalance", "day").sortWithinPartitions("day", "symbol", "time").write.mode("overwrite").partitionBy("day").parquet(path)
    return history.sparkSession.read.schema(days.schema).parquet(path).select(*history.columns)
