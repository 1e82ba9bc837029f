"""Streaming jobs run over the trade table as a bounded replay.

Each job reads the trade table as a file stream, runs to the end of what is there
(``availableNow``) and returns the committed sink, corrected rows in their last version. Checkpoints and sinks live in a run folder under
the shared root, so a rerun with the same folder resumes instead of repeating work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from surgeline.operators.profiles import LIVE
from surgeline.plans import model_jobs
from surgeline.schemas import MARKET_FEATURES, STORED_TRADES
from surgeline.session import run_folder, size_shuffles, use_utc
from surgeline.sources.tables import table_path
from surgeline.streaming import io as SIO
from surgeline.streaming import live as L


def trade_source(spark: SparkSession, root: str) -> str:
    """The trade table as a file-stream path; also has the session split its shuffles by the table's size."""
    size_shuffles(spark, table_path(root, "trades"))
    return SIO.file_glob(table_path(root, "trades"))


def _versions(spark: SparkSession, source: str, out: str, keep, step, schema: StructType,
              max_files_per_trigger: int | None, reads: int = 1) -> DataFrame:
    """Takes in what is new at ``source``; all rows ever written, with the ``batch_id`` of each.

    ``keep`` turns the stream of trades into what its state says of them, and ``step`` each micro-batch of that into rows.
    """
    use_utc(spark)
    SIO.ensure_folder(spark, f"{out}/sink")
    kept = keep(SIO.trade_stream(spark, source, max_files_per_trigger))
    SIO.run_until_drained(kept.writeStream.foreachBatch(SIO.batch_sink(f"{out}/sink", step, reads)), f"{out}/checkpoint")
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(f"{out}/sink")


def _corrected(spark: SparkSession, source: str, out: str, keep, step, schema: StructType, keys: list[str],
               max_files_per_trigger: int | None, reads: int = 1) -> DataFrame:
    """Takes in what is new at ``source``; the newest version of each row ever written."""
    versions = _versions(spark, source, out, keep, step, schema, max_files_per_trigger, reads)
    return L.newest(versions, keys).select(*schema.fieldNames())


def ingest_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous ingest into ``out/trades``: each trade once per file, across batches and restarts."""
    use_utc(spark)
    raw = SIO.trade_stream(spark, source, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(L.ingest_batch(f"{out}/trades"))
    SIO.run_until_drained(writer, f"{out}/checkpoint")
    return SIO.read_batches(spark, f"{out}/trades", STORED_TRADES)


def stream_trade_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Continuous ingest of the trade table into the stored trade table."""
    return ingest_stream(spark, trade_source(spark, root), out or run_folder(spark, "stream_trade_ingest"))


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


DEDUPE_SCHEMA = _schema(
    ("symbol", StringType()), ("time", TimestampType()), ("price", DoubleType()), ("amount", DoubleType()),
    ("side", StringType()), ("trade_id", LongType()),
)


def dedupe_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    stream = L.live_dedupe(SIO.trade_stream(spark, source, max_files_per_trigger))
    SIO.run_until_drained(stream.writeStream.foreachBatch(SIO.batch_sink(f"{out}/sink")), f"{out}/checkpoint")
    return SIO.read_batches(spark, f"{out}/sink", DEDUPE_SCHEMA)


def stream_dedupe(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trades seen again in later polls dropped, keyed by (symbol, time, price, amount)."""
    return dedupe_stream(spark, trade_source(spark, root), out or run_folder(spark, "stream_dedupe"))


BARS_SCHEMA = _schema(
    ("symbol", StringType()), ("date", TimestampType()), ("buys", LongType()), ("rush", LongType()),
    ("quote_volume", DoubleType()), ("amount", DoubleType()), ("mean_price", DoubleType()), ("max_price", DoubleType()),
)
CANDLE_SCHEMA = _schema(
    ("symbol", StringType()), ("minute", TimestampType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("volume", DoubleType()), ("trades", LongType()),
)


def bars_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _corrected(spark, source, out, lambda raw: L.touched_windows(raw, 5), L.window_bars, BARS_SCHEMA, ["symbol", "date"], max_files_per_trigger)


def stream_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tumbling 5 s buy bars with rush counts for every symbol, from the trade stream."""
    return bars_stream(spark, trade_source(spark, root), out or run_folder(spark, "stream_bars"))


def candles_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _corrected(spark, source, out, lambda raw: L.touched_windows(raw, 60), L.window_candles, CANDLE_SCHEMA, ["symbol", "minute"], max_files_per_trigger)


def stream_candles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live one-minute candles for every symbol, from the trade stream."""
    return candles_stream(spark, trade_source(spark, root), out or run_folder(spark, "stream_candles"))


FEATURE_RUNS_SCHEMA = _schema(
    ("symbol", StringType()), ("date", TimestampType()), *[(f, DoubleType()) for f in MARKET_FEATURES], ("buckets", LongType())
)


def features_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    runs = _versions(spark, source, out, lambda raw: L.live_features(raw, LIVE), None, FEATURE_RUNS_SCHEMA, max_files_per_trigger)
    return L.newest_features(runs, LIVE.seconds)


def stream_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live-profile features per symbol and closed 5 s bucket, from per-symbol state."""
    return features_stream(spark, trade_source(spark, root), out or run_folder(spark, "stream_features"))


ALERT_SCHEMA = _schema(("symbol", StringType()), ("resolution", StringType()), ("status", StringType()), ("prob", DoubleType()))


def alerts_stream(spark: SparkSession, source: str, model_root: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the detectors saved at ``model_root`` over the trade stream; returns every symbol's latest status.

    The buffer reaches back as far as the longest frame of a detector does.
    """
    step = L.alerts_step(model_jobs.saved_detectors(spark, model_root), model_jobs.detection_statuses)
    minutes = max(seconds * (n + 1) for _, seconds, n in model_jobs.SCORED_RESOLUTIONS) / 60
    return _corrected(
        spark, source, out, lambda raw: L.recent_trades(raw, minutes), step, ALERT_SCHEMA, ["symbol", "resolution"], max_files_per_trigger,
        reads=2,
    )


def live_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gate, featurize and score every symbol's live trades at 5 and 25 s; latest status per symbol."""
    out = out or run_folder(spark, "live_alerts")
    model_jobs.fit_detectors(spark, root, f"{out}/detectors")
    return alerts_stream(spark, trade_source(spark, root), f"{out}/detectors", out)
