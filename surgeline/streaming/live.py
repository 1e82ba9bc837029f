"""Streaming operators over raw trade rows.

* :func:`ingest_batch` -- a ``foreachBatch`` step that stores typed trades exactly once per
  (file, trade id); the stored table itself is the memory of what was seen, read back only
  for the episodes a batch touches.
* :func:`live_dedupe` -- drops rows seen again under the live key (symbol, time, price,
  amount) with Spark's state store.
* :func:`touched_windows`, :func:`live_features` -- what a micro-batch changes: whole windows, computed
  from all of their trades so far. A late trade so gives a corrected version of rows that were
  emitted before, and :func:`newest` and :func:`newest_features` keep the last version of each.
* :func:`recent_trades` -- the buffer that the live detector looks at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import LongType, StructField, StructType

from surgeline.operators.bars import buy_bars, ohlcv
from surgeline.operators.profiles import FeatureProfile
from surgeline.schemas import MARKET_FEATURES
from surgeline.sources import trades as TR
from surgeline.streaming.io import _fs, adaptive, ensure_folder
from surgeline.streaming.state import HOUR_MS, LiveFeatures, RecentTrades, WindowTrades


def usable_stream(raw: DataFrame) -> DataFrame:
    """Usable trades with ``ms``, ``time`` and ``quote_volume`` (no copies removed yet)."""
    return TR.usable_trades(raw)


def ingest_batch(table: str):
    """``foreachBatch`` step: typed trades of a micro-batch not already stored, appended under
    ``table/batch_id=<id>``; quarantined rows under ``table_quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with adaptive(batch.sparkSession):
            store(batch, batch_id)

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{table}/batch_id={batch_id}"
        done, fs = _fs(spark, f"{target}/_SUCCESS")
        if fs.exists(done):
            return
        stored, quarantine = TR.ingest(batch)
        stored = stored.persist()
        files = stored.select("file_name").distinct()
        ensure_folder(spark, table)
        seen = (
            spark.read.schema(StructType(TR.STORED_TRADES.fields + [StructField("batch_id", LongType())]))
            .parquet(table)
            .where(F.col("batch_id") != batch_id)
            .join(F.broadcast(files), "file_name", "left_semi")
            .select("file_name", "trade_id")
        )
        fresh = stored.join(seen, ["file_name", "trade_id"], "left_anti")
        # the trades go last: they mark the batch as done
        quarantine.write.mode("overwrite").parquet(f"{table}_quarantine/batch_id={batch_id}")
        fresh.write.mode("overwrite").parquet(target)
        stored.unpersist()

    return write


def live_dedupe(raw: DataFrame, delay: str | None = None) -> DataFrame:
    """Usable rows, one per (symbol, time, price, amount), as the live poller keys them.

    Without ``delay`` every key ever seen stays in the state store, so a copy arriving at any
    time is dropped; with ``delay`` the state is bounded by an event-time watermark.
    """
    df = usable_stream(raw)
    if delay:
        df = df.withWatermark("time", delay)
    return df.dropDuplicates(["symbol", "time", "price", "amount"]).select(
        "symbol", "time", "price", "amount", "side", "trade_id"
    )


#: Windows end where blocks of trades do, so one block holds a window's trades.
TRADES_OUT = "symbol string, trade_id long, ms long, side string, price double, amount double"


def _with_state(raw: DataFrame, processor: StatefulProcessor, schema: str) -> DataFrame:
    """``processor`` run on the usable trades of each symbol. A copy of a trade changes nothing."""
    trades = usable_stream(raw).where("symbol is not null").select("symbol", "trade_id", "ms", "side", "price", "amount")
    return trades.groupBy("symbol").transformWithStateInPandas(processor, schema, "Append", "None")


def touched_windows(raw: DataFrame, seconds: int) -> DataFrame:
    """All trades so far of the windows that a micro-batch adds to, however late its trades come."""
    return _with_state(raw, WindowTrades(seconds), TRADES_OUT)


def _valued(batch: DataFrame) -> DataFrame:
    return batch.withColumns({"time": F.timestamp_millis("ms"), "quote_volume": F.col("price") * F.col("amount")})


def window_bars(trades: DataFrame, batch_id: int) -> DataFrame:
    """Buy bars with rush counts of the :func:`touched_windows` of a batch, in their newest version."""
    return buy_bars(_valued(trades).where(F.col("side") == "buy"), ["symbol"], 5)


def window_candles(trades: DataFrame, batch_id: int) -> DataFrame:
    """One-minute candles of the :func:`touched_windows` of a batch, in their newest version."""
    return ohlcv(_valued(trades), ["symbol"], 60, fill_gaps=False)


def newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The version of each row that the last batch wrote."""
    order = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return versions.withColumn("_version", F.row_number().over(order)).where(F.col("_version") == 1).drop("_version")


def live_features(raw: DataFrame, profile: FeatureProfile) -> DataFrame:
    """Live-profile features of every dense bucket that a micro-batch adds or changes, per symbol.

    In order, a batch only adds rows. A late trade gives corrected rows from its bucket on, until nothing
    differs from what was sent before. Each row stands for a run of ``buckets``, see :func:`newest_features`.
    """
    features = ", ".join(f"{f} double" for f in MARKET_FEATURES)
    return _with_state(raw, LiveFeatures(profile, runs=True), f"symbol string, date timestamp, {features}, buckets long")


def newest_features(runs: DataFrame, seconds: int) -> DataFrame:
    """One row for each bucket, in the version that the last batch wrote, from the runs of :func:`live_features`.

    All features are 0 after the first bucket of a run. Within an hour, a batch rewrites everything from its first
    run on, so earlier batches count up to there only.
    """
    width = seconds * 1000
    runs = runs.withColumn("_from_ms", F.unix_millis("date")).withColumn("_hour", F.floor(F.col("_from_ms") / HOUR_MS))
    later = Window.partitionBy("symbol", "_hour").orderBy(F.desc("batch_id")).rangeBetween(Window.unboundedPreceding, -1)
    upto = F.least(F.col("_from_ms") + F.col("buckets") * width, F.min("_from_ms").over(later)) - width
    runs = runs.withColumn("_upto_ms", upto).where(F.col("_from_ms") <= F.col("_upto_ms"))
    rows = runs.withColumn("_ms", F.explode(F.sequence("_from_ms", "_upto_ms", F.lit(width))))
    own = F.col("_ms") == F.col("_from_ms")
    return rows.select("symbol", F.timestamp_millis("_ms").alias("date"), *[F.when(own, F.col(f)).otherwise(0.0).alias(f) for f in MARKET_FEATURES])


def recent_trades(raw: DataFrame, minutes: float) -> DataFrame:
    """The trades of the last ``minutes`` of every symbol that a micro-batch brings trades of."""
    return _with_state(raw, RecentTrades(minutes), TRADES_OUT)


def alerts_step(models: dict, detect):
    """Statuses from ``detect(trades, models)`` over the :func:`recent_trades` of a batch."""

    def alerts(trades: DataFrame, batch_id: int) -> DataFrame:
        return detect(_valued(trades), models)

    return alerts
