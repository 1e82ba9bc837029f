"""Interval joins expressed as equi-joins on time buckets.

Spark has no native range join: a join on the series key alone with a ``between`` filter
compares every interval with every point of its key, which is quadratic on a hot key. Here
each interval is expanded into the fixed-width time buckets it touches (a handful, since
intervals are short), each point gets its one bucket, the two sides are equi-joined on
``(keys, bucket)`` and the exact bounds are applied afterwards. Only points in nearby buckets
are ever compared with an interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_buckets(lo: Column, hi: Column, width: int) -> Column:
    """The bucket numbers (``floor(t / width)``) touched by the closed interval ``[lo, hi]``."""
    return F.sequence(F.floor(lo / width).cast("long"), F.floor(hi / width).cast("long"))


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[tuple[str, str]],
    lo: str,
    hi: str,
    at: str,
    width: int,
) -> DataFrame:
    """Pairs of an interval row and a point row with equal keys and ``lo <= at <= hi``.

    ``keys`` pairs an interval column with a point column; ``lo``, ``hi`` and ``at`` are
    numeric (e.g. epoch ms) and ``width`` is the bucket width in the same unit. Column names
    of the two sides must not clash apart from the join keys.
    """
    left = intervals.withColumn("_bucket", F.explode(interval_buckets(F.col(lo), F.col(hi), width)))
    right = points.withColumn("_bucket", F.floor(F.col(at) / width).cast("long"))
    cond = [left["_bucket"] == right["_bucket"]]
    cond += [left[a] == right[b] for a, b in keys]
    joined = left.join(right, cond, "inner").where((F.col(at) >= F.col(lo)) & (F.col(at) <= F.col(hi)))
    return joined.drop(left["_bucket"]).drop(right["_bucket"])
