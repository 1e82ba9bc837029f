"""Rolling statistics of dense bars without filling the gaps between bars.

Quiet coins trade in few of a day's buckets, so a dense series can hold hundreds of times as many rows as there are
bars. A frame over its last ``n`` rows is a frame of time over the bars themselves: what is missing counts as zero
or, for prices, not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.operators.features import STATISTICS
from surgeline.operators.profiles import FeatureProfile
from surgeline.operators.rolling import series_window


def with_gap_edges(bars: DataFrame, keys: Sequence[str], profile: FeatureProfile) -> DataFrame:
    """``bars`` and the empty buckets on which a feature of a bar depends, with ``is_bar`` to tell them apart.

    These are the bucket before each bar and the last one in which the deviation of prices is still defined: two
    prices must stand in its frame.
    """
    width = profile.seconds * 1000
    series = series_window(keys)
    following = F.lead("bucket_ms").over(series)
    priced = F.when(F.col("mean_price").isNotNull(), F.col("bucket_ms"))
    last_but_one = F.last(priced, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    fades = last_but_one + (profile.n - 1) * width
    edges = bars.select(*keys, F.col("bucket_ms").alias("_bar"), following.alias("_next"), fades.alias("_fades"))
    edges = edges.select(*keys, "_bar", "_next", F.explode(F.array_distinct(F.array("_fades", F.col("_next") - width))).alias("bucket_ms"))
    edges = edges.where((F.col("bucket_ms") > F.col("_bar")) & (F.col("bucket_ms") < F.col("_next"))).drop("_bar", "_next")
    return bars.withColumn("is_bar", F.lit(True)).unionByName(edges.withColumn("is_bar", F.lit(False)), allowMissingColumns=True)


def statistics_through_gaps(rows: DataFrame, keys: Sequence[str], profile: FeatureProfile) -> DataFrame:
    """Adds the eight rolling statistics that the dense series of ``rows`` (see :func:`with_gap_edges`) has at them."""
    width = profile.seconds * 1000
    series = series_window(keys)
    since_first = (F.col("bucket_ms") - F.min("bucket_ms").over(Window.partitionBy(*keys))) / width + 1

    def statistic(stat: str, column: str, size: int) -> Column:
        frame = series.rangeBetween(-(size - 1) * width, 0)
        need = size if profile.full_windows else 1
        held = F.count(column).over(frame)
        if column in ("mean_price", "max_price"):
            value = F.stddev_samp(column) if stat == "std" else F.avg(column)
            return F.when(held >= need, value.over(frame))
        buckets = F.least(since_first, F.lit(size))
        mean = F.coalesce(F.avg(column).over(frame), F.lit(0.0))
        if stat == "avg":
            return F.when(buckets >= need, mean * held / buckets)
        # the bars' own deviation, and that between their mean and the zeros of the empty buckets
        squares = F.coalesce(F.var_pop(column).over(frame), F.lit(0.0)) * held + mean * mean * held * (buckets - held) / buckets
        return F.when((buckets >= need) & (buckets > 1), F.sqrt(squares / (buckets - 1)))

    return rows.withColumns({
        feature: statistic(stat, profile.volume if column == "volume" else column, profile.n if frame == "long" else profile.price_n)
        for feature, stat, column, frame in STATISTICS
    })
