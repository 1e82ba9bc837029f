"""Trades around registered events: the course of price and volume, and the market gate replayed poll by poll.

Trades are ``usable_trades`` joined to their episode, with ``at_ms``, the event's time, in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.operators.ranks import exact_quantiles
from surgeline.operators.signals import MIN_BUY_PCT, RETENTION_MINUTES, TREND_ROWS

MINUTE_MS = 60_000
#: Minutes of the course before and after the event.
COURSE_MINUTES = 30
POLL_MS = 5_000
POLLS = 60 * MINUTE_MS // POLL_MS
#: Polls that a trade stays in the live buffer for.
KEPT_POLLS = RETENTION_MINUTES * MINUTE_MS // POLL_MS


def minute_course(trades: DataFrame, episodes: DataFrame) -> DataFrame:
    """For each episode and minute around its event: ``rise`` over the last price before the event, ``volume`` and ``rush``.

    Episodes without a positive price before the event are left out. Older trades only matter for the last price,
    so each task hands on one of them per file.
    """
    minute = F.greatest(F.floor((F.col("ms") - F.col("at_ms")) / MINUTE_MS), F.lit(-COURSE_MINUTES - 1))
    inside = F.col("minute") >= -COURSE_MINUTES
    near = trades.withColumn("minute", minute).where(F.col("minute") < COURSE_MINUTES)
    # a trade can be stored several times
    near = near.groupBy("file_name", "minute", F.when(inside, F.col("trade_id")).alias("_trade")).agg(
        F.max(F.struct("ms", "trade_id", "price", "quote_volume", "side")).alias("t")
    )
    per_ms = near.groupBy("file_name", "minute", "t.ms").agg(
        F.max(F.struct("t.ms", "t.trade_id", "t.price")).alias("newest"),
        F.sum(F.when(inside, F.col("t.quote_volume"))).alias("volume"),
        F.count_if(inside & (F.col("t.side") == "buy")).alias("buys"),
    )
    minutes = per_ms.groupBy("file_name", "minute").agg(
        F.max("newest")["price"].alias("price"), F.sum("volume").alias("volume"), F.count_if(F.col("buys") >= 2).alias("rush")
    )
    grid = F.explode(F.sequence(F.lit(-COURSE_MINUTES - 1), F.lit(COURSE_MINUTES - 1))).alias("minute")
    whole = Window.partitionBy("file_name")
    so_far = whole.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    course = episodes.select("file_name", grid).join(minutes, ["file_name", "minute"], "left").fillna(0, ["volume", "rush"])
    course = course.withColumn("price", F.last("price", ignorenulls=True).over(so_far))
    course = course.withColumn("before", F.max(F.when(F.col("minute") == -1, F.col("price"))).over(whole))
    return course.where((F.col("before") > 0) & inside).select(
        "file_name", "minute", (F.col("price") / F.col("before") - 1).alias("rise"), "volume", "rush"
    )


def typical_course(course: DataFrame) -> DataFrame:
    """One row for each minute: what :func:`minute_course` shows on average over its episodes."""
    total = F.sum("volume").over(Window.partitionBy("file_name"))
    shares = course.withColumn("share", F.when(total > 0, F.col("volume") / total))
    means = shares.groupBy("minute").agg(
        F.count("rise").alias("episodes"), F.avg("rise").alias("mean_rise"), F.avg("share").alias("volume_share"), F.avg("rush").alias("rush_ms")
    )
    medians = exact_quantiles(course.where("rise IS NOT NULL"), ["minute"], {"median_rise": 0.5}, "rise")
    minutes = course.sparkSession.range(-COURSE_MINUTES, COURSE_MINUTES).withColumnRenamed("id", "minute")
    return minutes.join(means, "minute", "left").join(medians, "minute", "left").select(
        F.col("minute").cast("int").alias("minute"), F.coalesce("episodes", F.lit(0)).alias("episodes"),
        "mean_rise", "median_rise", "volume_share", "rush_ms",
    )


def poll_slots(trades: DataFrame) -> DataFrame:
    """Sums over the trades that each poll is the first to see, from the oldest that the first poll's buffer holds.

    ``recent`` is the mean price of the latest trades up to that poll, :data:`TREND_ROWS` at most, and ``top`` the highest
    price since the event with the negated time at which it was first paid. Only a slot's latest trades go on to the running mean.
    """
    since = F.col("ms") - F.col("at_ms")
    slot = ["file_name", "slot"]
    seen = trades.withColumn("slot", F.ceil(since / POLL_MS)).where(F.col("slot").between(2 - KEPT_POLLS, POLLS))
    seen = seen.repartition(*slot).dropDuplicates([*slot, "trade_id"])
    newest_first = Window.partitionBy(*slot).orderBy(F.desc("ms"), F.desc("trade_id"))
    latest = F.when(F.col("_newest") <= TREND_ROWS, F.struct("ms", "trade_id", "price"))
    slots = seen.withColumn("_newest", F.row_number().over(newest_first)).groupBy(*slot).agg(
        F.count("*").alias("n"),
        F.sum("price").alias("prices"),
        F.sum("quote_volume").alias("volume"),
        F.sum(F.when(F.col("side") == "buy", F.col("quote_volume"))).alias("bought"),
        F.max(F.when((since >= 0) & (since < POLLS * POLL_MS), F.struct("price", (-F.col("ms")).alias("minus_ms")))).alias("top"),
        F.sort_array(F.collect_list(latest)).alias("latest"),
    )
    up_to_here = Window.partitionBy("file_name").orderBy("slot", "pos").rowsBetween(1 - TREND_ROWS, 0)
    spread = slots.select("*", F.posexplode("latest").alias("pos", "trade")).withColumn("recent", F.avg("trade.price").over(up_to_here))
    return spread.where(F.col("pos") == F.size("latest") - 1).drop("latest", "pos", "trade")


def buffer_sums(polls: DataFrame, columns: list[str]) -> DataFrame:
    """Turns ``columns`` of each ``slot`` of a file into their sums over the :data:`KEPT_POLLS` slots up to it, 0 for none.

    Slots are cut into blocks of that length. Each sum is that of its block so far and of the end of the block before,
    so a slot is added up twice, not once for every poll that sees it. Files have all slots from ``2 - KEPT_POLLS`` on;
    sums hold from slot 1 on, the first with a whole buffer.
    """
    block = Window.partitionBy("file_name", F.floor(F.col("slot") / KEPT_POLLS))
    so_far, from_here = (block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0) for order in ("slot", F.desc("slot")))
    slots = Window.partitionBy("file_name").orderBy("slot")
    ends = polls.withColumns({f"_end_{c}": F.sum(c).over(from_here) for c in columns} | {c: F.sum(c).over(so_far) for c in columns})
    # the last slot of a block has all it needs in its own
    reaches_back = F.pmod("slot", F.lit(KEPT_POLLS)) < KEPT_POLLS - 1
    before = {c: F.when(reaches_back, F.lag(f"_end_{c}", KEPT_POLLS - 1).over(slots)) for c in columns}
    return ends.withColumns({c: F.coalesce(c, F.lit(0)) + F.coalesce(before[c], F.lit(0)) for c in columns}).drop(*[f"_end_{c}" for c in columns])


def gate_polls(trades: DataFrame, episodes: DataFrame) -> DataFrame:
    """State of the live app's market gate at every poll in the hour after each event, with the time of the price peak.

    ``episodes`` are those of ``trades`` with ``file_name`` and ``at_ms``. Means that differ by rounding only count as equal.
    """
    grid = F.explode(F.sequence(F.lit(2 - KEPT_POLLS), F.lit(POLLS))).alias("slot")
    whole = Window.partitionBy("file_name")
    so_far = whole.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    polls = episodes.select("file_name", "at_ms", grid).join(poll_slots(trades), ["file_name", "slot"], "left")
    polls = buffer_sums(polls, ["n", "prices", "volume", "bought"]).withColumns({
        "recent": F.last("recent", ignorenulls=True).over(so_far), "top": F.max("top").over(whole)
    }).where(F.col("slot") > 0)
    mean = F.col("prices") / F.nullif("n", F.lit(0))
    bearish = (F.col("n") >= TREND_ROWS) & (F.col("recent") < mean - 1e-9 * F.abs(mean))
    low = (F.col("volume") <= 0) | (100 * F.col("bought") < MIN_BUY_PCT * F.col("volume"))
    state = F.when(F.col("n") == 0, "no_trades").when(bearish, "bearish").when(low, "low_buy_pressure").otherwise("open")
    return polls.select(
        "file_name", (F.col("at_ms") + F.col("slot") * POLL_MS).alias("poll_ms"), state.alias("state"), (-F.col("top.minus_ms")).alias("peak_ms")
    )
