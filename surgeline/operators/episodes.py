"""Episodes: stored trade files matched to registered events, numbered, windowed and labelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions.names import parse_episode_name
from surgeline.sources.registry import EXCHANGE

SPAN_HOURS = 24


def stored_episodes(trades: DataFrame) -> DataFrame:
    """Distinct stored file names with the coin, event time and date/hour text their names carry."""
    names = trades.select("file_name").distinct()
    parsed = parse_episode_name(F.col("file_name"))
    return names.select(
        "file_name",
        parsed["coin"].alias("coin"),
        parsed["event_time"].alias("event_time"),
        parsed["event_date_text"].alias("date_text"),
        parsed["event_hour_text"].alias("hour_text"),
    ).where(F.col("event_time").isNotNull())


def registered_episodes(episodes: DataFrame, registry: DataFrame, exchange: str = EXCHANGE) -> DataFrame:
    """Episodes whose coin, date text and hour text equal a registry row for ``exchange``."""
    reg = registry.where(F.col("exchange") == exchange).select(
        F.col("symbol").alias("coin"), F.col("date").alias("date_text"), F.col("hour").alias("hour_text")
    )
    return episodes.join(reg, ["coin", "date_text", "hour_text"], "left_semi")


def index_episodes(episodes: DataFrame) -> DataFrame:
    """``pump_index`` 0, 1, ... in (event_time, coin) order.

    The episode table holds one row per stored file, so this single ordered window runs over
    a table the size of the file catalogue, never over trades or bars.
    """
    w = Window.orderBy("event_time", "coin", "file_name")
    return episodes.withColumn("pump_index", (F.row_number().over(w) - 1).cast("int"))


def event_window(features: DataFrame, episodes: DataFrame, hours: int = SPAN_HOURS) -> DataFrame:
    """Feature rows of each episode's file with ``date`` within ``event_time +- hours``, inclusive."""
    span = F.expr(f"INTERVAL {hours} HOURS")
    joined = features.join(episodes, "file_name", "inner")
    return joined.where(
        (F.col("date") >= F.col("event_time") - span) & (F.col("date") <= F.col("event_time") + span)
    )


def label_events(features: DataFrame, seconds: int, span: int = 0) -> DataFrame:
    """``gt = 1`` on rows whose bucket ``[date, date + seconds)`` holds the event time or a part of
    the ``span`` seconds after it."""
    start = F.unix_millis("date")
    at = F.unix_millis("event_time")
    return features.withColumn("gt", ((start < at + max(span * 1000, 1)) & (at < start + seconds * 1000)).cast("int"))
