"""Declared schemas of every table the jobs read. Nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight market features, in table order.
MARKET_FEATURES = [
    "std_rush_order",
    "avg_rush_order",
    "std_trades",
    "std_volume",
    "avg_volume",
    "std_price",
    "avg_price",
    "avg_price_max",
]
# The four clock features, in table order.
CLOCK_FEATURES = ["hour_sin", "hour_cos", "minute_sin", "minute_cos"]
# The twelve model features: market then clock.
FEATURES = MARKET_FEATURES + CLOCK_FEATURES

RESOLUTIONS = ("5s", "15s", "25s")


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRADES = _struct(
    ("trade_id", LongType()),
    ("file_name", StringType()),
    ("symbol", StringType()),
    ("timestamp", LongType()),
    ("datetime", StringType()),
    ("side", StringType()),
    ("price", DoubleType()),
    ("amount", DoubleType()),
    ("btc_volume", DoubleType()),
)

PUMP_EVENTS = _struct(
    ("symbol", StringType()),
    ("group", StringType()),
    ("date", StringType()),
    ("hour", StringType()),
    ("exchange", StringType()),
)

FEATURE_HISTORY = _struct(
    ("date", TimestampType()),
    ("pump_index", IntegerType()),
    *[(name, DoubleType()) for name in FEATURES],
    ("symbol", StringType()),
    ("gt", IntegerType()),
    ("resolution", StringType()),
)

SCORED_BUCKETS = _struct(
    ("symbol", StringType()),
    ("resolution", StringType()),
    ("bucket_start", TimestampType()),
    ("model", StringType()),
    ("prediction_prob", DoubleType()),
    ("gt", IntegerType()),
)

ANNOTATIONS = _struct(
    ("note_id", LongType()),
    ("symbol", StringType()),
    ("epoch_seconds", LongType()),
    ("time", StringType()),
    ("text", StringType()),
)

VIEW_CURSORS = _struct(
    ("cursor_id", LongType()),
    ("symbol", StringType()),
    ("resolution", StringType()),
    ("cursor_time", TimestampType()),
    ("width_minutes", IntegerType()),
)

REPLAY_LINES = _struct(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Trades as the live poller received them; the rows of one poll share ``received_at``.
LIVE_POLLS = _struct(
    ("row_id", LongType()),
    ("received_at", TimestampType()),
    ("symbol", StringType()),
    ("trade_id", LongType()),
    ("timestamp", LongType()),
    ("side", StringType()),
    ("price", DoubleType()),
    ("amount", DoubleType()),
)

# 25 s feature tables of coins with several registered events.
REPEAT_EPISODES = _struct(
    ("symbol", StringType()),
    ("event_time", TimestampType()),
    ("date", TimestampType()),
    *[(name, DoubleType()) for name in MARKET_FEATURES],
)

# Raw per-event trade CSV files, as the exchange export writes them.
TRADE_CSV = _struct(
    ("trade_id", LongType()),
    ("symbol", StringType()),
    ("timestamp", LongType()),
    ("datetime", StringType()),
    ("side", StringType()),
    ("price", DoubleType()),
    ("amount", DoubleType()),
    ("btc_volume", DoubleType()),
)

# Typed trades as the ingest job stores them, keyed by (file_name, trade_id).
STORED_TRADES = _struct(
    ("file_name", StringType()),
    ("coin", StringType()),
    ("event_time", TimestampType()),
    ("trade_id", LongType()),
    ("symbol", StringType()),
    ("time", TimestampType()),
    ("side", StringType()),
    ("price", DoubleType()),
    ("amount", DoubleType()),
    ("quote_volume", DoubleType()),
)

QUARANTINE = _struct(
    ("file_name", StringType()),
    ("trade_id", LongType()),
    ("reason", StringType()),
)

TABLES = {
    "trades": TRADES,
    "pump_events": PUMP_EVENTS,
    "feature_history": FEATURE_HISTORY,
    "scored_buckets": SCORED_BUCKETS,
    "annotations": ANNOTATIONS,
    "view_cursors": VIEW_CURSORS,
    "replay_lines": REPLAY_LINES,
    "live_polls": LIVE_POLLS,
    "repeat_episodes": REPEAT_EPISODES,
}

__all__ = [
    "ANNOTATIONS",
    "BooleanType",
    "CLOCK_FEATURES",
    "FEATURES",
    "FEATURE_HISTORY",
    "LIVE_POLLS",
    "MARKET_FEATURES",
    "PUMP_EVENTS",
    "QUARANTINE",
    "REPLAY_LINES",
    "REPEAT_EPISODES",
    "RESOLUTIONS",
    "SCORED_BUCKETS",
    "STORED_TRADES",
    "TABLES",
    "TRADES",
    "TRADE_CSV",
    "VIEW_CURSORS",
]
