"""How registered pumps run their course, and how long the live app's market gate would have kept detection from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.operators import episodes as E
from surgeline.operators import event_study as ES
from surgeline.session import use_utc
from surgeline.sources import trades as TR
from surgeline.sources.tables import read_table, read_trades


def _registered(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The registered episodes, and their files' usable trades; both with the event's ``at_ms``."""
    use_utc(spark)
    trades = read_trades(spark, root)
    episodes = E.registered_episodes(E.stored_episodes(trades), read_table(spark, root, "pump_events"))
    episodes = episodes.select("file_name", "coin", "event_time", F.unix_millis("event_time").alias("at_ms"))
    return episodes, TR.usable_trades(trades).join(episodes.select("file_name", "at_ms"), "file_name")


def typical_pump_curve(spark: SparkSession, root: str) -> DataFrame:
    """The typical pump minute by minute, from half an hour before its announced time to half an hour after.

    Per minute: mean and median rise over the last price before the event, the minute's share of the hour's
    volume, and milliseconds with rush orders. Shows how early a detector must fire to be of use.
    """
    episodes, trades = _registered(spark, root)
    return ES.typical_course(ES.minute_course(trades, episodes))


def pump_gate_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per registered pump, the polls up to its price peak by the state that the market gate was in, and the first open one.

    Polls with a closed gate are time in which the live app would not have looked for the pump at all.
    """
    episodes, trades = _registered(spark, root)
    rising = F.coalesce(F.col("poll_ms") <= F.col("peak_ms"), F.lit(False))
    states = [F.count_if(rising & (F.col("state") == s)).alias(s) for s in ("no_trades", "bearish", "low_buy_pressure", "open")]
    delays = ES.gate_polls(trades, episodes).groupBy("file_name").agg(
        F.timestamp_millis(F.max("peak_ms")).alias("peak_time"),
        F.count_if(rising).alias("rising_polls"),
        *states,
        F.timestamp_millis(F.min(F.when(F.col("state") == "open", F.col("poll_ms")))).alias("first_open"),
    )
    return episodes.drop("at_ms").join(delays, "file_name").drop("file_name")
