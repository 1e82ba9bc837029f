"""Checks of what the detectors learn from and live on: mislabelled episodes, and trades that a feed delivered late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from surgeline.functions.scalars import is_finite
from surgeline.operators import bars as B
from surgeline.operators import features as FE
from surgeline.operators import gaps as G
from surgeline.operators.bars import bucket_ms
from surgeline.operators.profiles import LIVE, OFFLINE, REPLAY, REPLAY_PADDED
from surgeline.operators.ranks import value_ranks
from surgeline.schemas import LIVE_POLLS, MARKET_FEATURES
from surgeline.session import run_folder, use_utc
from surgeline.sources import trades as TR
from surgeline.sources.tables import read_table, read_trades, table_path
from surgeline.streaming import io as SIO


def episode_drift(values: DataFrame) -> DataFrame:
    """For every group, episode and feature of ``values``: how far its distribution is from that of the group's other episodes.

    ``values`` has ``symbol``, ``event_time``, ``feature`` and ``value``. ``drift`` is the largest gap between the two
    empirical distributions (the two-sample Kolmogorov-Smirnov statistic). Between two of an episode's own values
    the gap can only peak at either end, so each value is looked at twice, and never against those of other
    episodes.
    """
    pooled, own = ["symbol", "feature"], ["symbol", "event_time", "feature"]
    everyone = value_ranks(values, pooled).withColumnsRenamed({"n": "n_all", "upto": "upto_all"})
    totals = values.groupBy(*own).agg(F.count("*").alias("n"))
    totals = totals.withColumn("n_others", F.sum("n").over(Window.partitionBy(*pooled)) - F.col("n"))
    ranked = value_ranks(values, own).withColumnRenamed("n", "n_here").join(everyone, [*pooled, "value"]).join(totals, own)

    def gap(mine, all_rows):
        return F.abs(mine / F.col("n") - (all_rows - mine) / F.nullif("n_others", F.lit(0)))

    at = gap(F.col("upto"), F.col("upto_all"))
    before = gap(F.col("upto") - F.col("n_here"), F.col("upto_all") - F.col("n_all"))
    return ranked.groupBy(*own, "n", "n_others").agg(F.max(F.greatest(at, before)).alias("drift"))


def episode_feature_drift(spark: SparkSession, root: str, seconds: int = 25) -> DataFrame:
    """How far each registered episode's features before the event sit from the coin's other episodes.

    A large drift hints at an event registered at a wrong time or for a wrong coin.
    """
    use_utc(spark)
    rows = read_table(spark, root, "repeat_episodes").dropDuplicates()
    features = F.explode(F.array(*[F.lit(f) for f in MARKET_FEATURES])).alias("feature")
    episodes = rows.select("symbol", "event_time").distinct().select("symbol", "event_time", features)
    before = rows.where(F.unix_micros("date") + seconds * 1_000_000 <= F.unix_micros("event_time"))
    values = before.unpivot(["symbol", "event_time"], MARKET_FEATURES, "feature", "value").where(~F.isnan("value"))
    counts = values.groupBy("symbol", "feature").agg(F.count("*").alias("n_all"))
    return episodes.join(counts, ["symbol", "feature"], "left").join(
        episode_drift(values).drop("n_others"), ["symbol", "event_time", "feature"], "left"
    ).select(
        "symbol", "event_time", "feature", F.coalesce("n", F.lit(0)).alias("n"),
        (F.coalesce("n_all", F.lit(0)) - F.coalesce("n", F.lit(0))).alias("n_others"), "drift",
    )


#: What the audit keeps of the feed: which trade came with which poll.
RECEIVED = StructType([
    StructField("received_at", TimestampType()), StructField("symbol", StringType()), StructField("trade_id", LongType()), StructField("ms", LongType())
])


def _received(batch: DataFrame, batch_id: int) -> DataFrame:
    return TR.usable_trades(batch).select(*RECEIVED.fieldNames()).distinct()


def poll_watermarks(received: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """``received_at`` and ``watermark_ms`` of every poll: the latest trade time of all earlier polls, less the delay.

    The first poll has none. Polls are worked on by day.
    """
    polls = received.groupBy("received_at").agg(F.max("ms").alias("latest")).withColumn("day", F.to_date("received_at"))
    days = polls.groupBy("day").agg(F.max("latest").alias("of_day"))
    days = days.select("day", F.max("of_day").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("past_days"))
    earlier = F.max("latest").over(Window.partitionBy("day").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1))
    polls = polls.withColumn("earlier", earlier).join(days, "day")
    return polls.select("received_at", (F.greatest("earlier", "past_days") - delay_minutes * 60_000).alias("watermark_ms"))


def late_buckets(received: DataFrame, stored: DataFrame, seconds: int = 5, delay_minutes: int = 10) -> DataFrame:
    """Buckets whose trades came behind the watermark, with how many of them the ``stored`` trades have.

    A trade is late if every poll that delivered it was past its time already.
    """
    trade = ["symbol", "trade_id", "ms"]
    late = F.coalesce(F.col("ms") < F.col("watermark_ms"), F.lit(False))
    got = received.join(poll_watermarks(received, delay_minutes), "received_at").groupBy(*trade).agg(F.every(late).alias("late"))
    got = got.withColumn("bucket_ms", bucket_ms("ms", seconds * 1000))
    touched = got.where("late").select("symbol", "bucket_ms").distinct()
    kept = TR.usable_trades(stored).withColumn("bucket_ms", bucket_ms("ms", seconds * 1000))
    kept = kept.join(touched, ["symbol", "bucket_ms"], "left_semi").select(*trade, "bucket_ms", F.lit(True).alias("stored")).distinct()
    both = got.join(touched, ["symbol", "bucket_ms"], "left_semi").join(kept, [*trade, "bucket_ms"], "full")
    return both.groupBy("symbol", F.timestamp_millis("bucket_ms").alias("date")).agg(
        F.count_if(~F.col("late")).alias("on_time"), F.count_if("late").alias("late"), F.count("stored").alias("stored"),
        F.count_if(F.col("late") & F.col("stored").isNull()).alias("unstored"),
    )


def audit_feed(spark: SparkSession, source: str, stored: DataFrame, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Takes in what is new in the feed of polls at ``source``, and reports all of its late buckets so far."""
    use_utc(spark)
    polls = SIO.file_stream(spark, source, LIVE_POLLS, max_files_per_trigger)
    SIO.ensure_folder(spark, f"{out}/received")
    SIO.run_until_drained(polls.writeStream.foreachBatch(SIO.batch_sink(f"{out}/received", _received)), f"{out}/checkpoint")
    received = SIO.read_batches(spark, f"{out}/received", RECEIVED)
    return late_buckets(received.distinct(), stored)


def stream_feature_gaps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Five-second buckets of the live feed that late trades would have changed, checked against the stored trades."""
    out = out or run_folder(spark, "stream_feature_gaps")
    return audit_feed(spark, SIO.file_glob(table_path(root, "live_polls")), read_trades(spark, root), out)


#: What the detectors meet in use: profiles by the one whose rolling statistics they share.
PROFILES_IN_USE = {LIVE: (LIVE,), REPLAY: (REPLAY, REPLAY_PADDED)}


def comparable_bars(bars: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The series of ``bars`` with more than ``n`` of them, the least that an offline row takes.

    Mean prices are cut to 13 digits: what sums of the same prices in another order differ by would count as a deviation.
    """
    digits = F.pow(F.lit(10.0), 13 - F.ceil(F.log10("mean_price")))
    mean = F.rint(F.col("mean_price") * digits) / digits
    long_enough = F.count("*").over(Window.partitionBy(*keys)) > n
    bars = bars.withColumns({"_kept": long_enough, "mean_price": F.coalesce(mean, "mean_price")})
    return bars.where("_kept").drop("_kept")


def features_in_use(bars: DataFrame, keys: list[str], seconds: int, n: int) -> DataFrame:
    """Every bar with one column for each profile in use, holding its eight market features.

    The profiles are worked out one after the other on the same partitioning, so the bars are shuffled once.
    """
    rows = G.with_gap_edges(bars, keys, LIVE.at(seconds, n))
    for shared, profiles in PROFILES_IN_USE.items():
        rows = G.statistics_through_gaps(rows, keys, shared.at(seconds, n)).withColumn("_stats", F.struct(*MARKET_FEATURES))
        for profile in profiles:
            rows = rows.withColumns({f: F.col(f"_stats.{f}") for f in MARKET_FEATURES})
            rows = FE.relative_features(rows, keys, profile.at(seconds, n)).withColumn(profile.name, F.struct(*MARKET_FEATURES))
    return rows.where("is_bar").select(*keys, "date", *[profile.name for profiles in PROFILES_IN_USE.values() for profile in profiles])


def profile_skew(bars: DataFrame, keys: list[str], seconds: int = 5, n: int = 700) -> DataFrame:
    """Per profile in use and feature: how far its values are from the offline features of the same buckets.

    Series too short for an offline row take no part.
    """
    names = [profile.name for profiles in PROFILES_IN_USE.values() for profile in profiles]
    bars = comparable_bars(bars, keys, n)
    offline = FE.offline_features(bars, keys, OFFLINE.at(seconds, n)).select(*keys, "date", F.struct(*MARKET_FEATURES).alias("offline"))
    pairs = offline.join(features_in_use(bars, keys, seconds, n), [*keys, "date"]).select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("profile"), F.lit(f).alias("feature"), F.col(f"offline.{f}").alias("trained"), F.col(f"{p}.{f}").alias("used"))
        for p in names for f in MARKET_FEATURES
    ])).alias("pair")).select("pair.*")
    gap = F.when(is_finite(F.col("trained")) & is_finite(F.col("used")), F.abs(F.col("used") - F.col("trained")))
    skew = pairs.withColumn("gap", gap).groupBy("profile", "feature").agg(
        F.count("*").alias("n"), F.count_if(F.col("gap").isNull()).alias("non_finite"),
        F.avg("gap").alias("mean_abs_diff"), F.max("gap").alias("max_abs_diff"),
    )
    listed = [F.explode(F.array(*map(F.lit, values))).alias(name) for name, values in (("profile", names), ("feature", MARKET_FEATURES))]
    every = bars.sparkSession.range(1).select(listed[0]).select("profile", listed[1])
    return every.join(skew, ["profile", "feature"], "left").fillna(0, ["n", "non_finite"])


def feature_profile_skew(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How far the features that detectors see live and in replays deviate from those that they are trained on.

    All profiles are computed from the same stored trades, so what differs is due to the profiles alone.
    """
    use_utc(spark)
    out = out or run_folder(spark, "feature_profile_skew")
    buys = TR.usable_trades(read_trades(spark, root), side="buy")
    bars = B.buy_bars(buys, ["file_name"], unique_by=["file_name"])
    bars.write.mode("overwrite").parquet(f"{out}/bars")
    return profile_skew(spark.read.schema(bars.schema).parquet(f"{out}/bars"), ["file_name"])
