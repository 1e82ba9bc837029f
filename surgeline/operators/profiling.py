"""Profiles of the labelled feature history: class balance, summaries, correlations, shapes.

Per-feature statistics work on a long form ``(ids, feature, value)`` obtained with
``unpivot``; only finite values enter a statistic and the rest are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions.scalars import is_finite
from surgeline.operators.ranks import exact_quantiles

BOX_WHISKER = 1.5
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200


def long_form(df: DataFrame, ids: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per input row and feature: ``ids, feature, value, finite``."""
    long = df.unpivot(list(ids), list(features), "feature", "value")
    return long.withColumn("finite", is_finite(F.col("value")))


def class_balance(df: DataFrame) -> DataFrame:
    """Rows per (resolution, gt) with their share of the resolution, plus ``all`` per gt."""
    per = df.groupBy("resolution", "gt").agg(F.count(F.lit(1)).alias("n"))
    overall = per.groupBy("gt").agg(F.sum("n").alias("n")).withColumn("resolution", F.lit("all"))
    both = per.unionByName(overall.select("resolution", "gt", "n"))
    return both.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("resolution")))


def class_means(long: DataFrame) -> DataFrame:
    """Mean of the finite values per (resolution, gt, feature), with finite and non-finite counts."""
    return long.groupBy("resolution", "gt", "feature").agg(
        F.count_if(F.col("finite")).alias("n"),
        F.count_if(~F.col("finite")).alias("non_finite"),
        F.avg(F.when(F.col("finite"), F.col("value"))).alias("mean"),
    )


def describe(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the finite values."""
    v = F.when(F.col("finite"), F.col("value"))
    out = long.groupBy(*by, "feature").agg(
        F.count(v).alias("count"),
        F.count_if(~F.col("finite")).alias("non_finite"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quartiles = exact_quantiles(long.where("finite"), [*by, "feature"], {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return out.join(quartiles, [*by, "feature"], "left").select(
        *by, "feature", "count", "non_finite", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_quantiles(long: DataFrame, by: Sequence[str], probs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact finite counts and approximate quantiles (rank error about n / accuracy)."""
    v = F.when(F.col("finite"), F.col("value"))
    out = long.groupBy(*by, "feature").agg(
        F.count(v).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("_q")
    )
    names = [f"q{int(round(p * 100))}" for p in probs]
    return out.select(*by, "feature", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _pair_moments(features: Sequence[str]):
    """Means and centred products of every pair of features, over the rows of an Arrow batch where both are finite."""
    a, b = np.triu_indices(len(features), 1)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            there = np.isfinite(x)
            centre = np.where(there, x, 0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
            # around the batch's own means, so that large values lose no digits
            x, there = np.where(there, x - centre, 0), there.astype(float)
            n, sums, squares, products = there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
            n, sum_a, sum_b = n[a, b], sums[a, b], sums[b, a]
            some = np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (
                    np.arange(len(a)), n, centre[a] + sum_a / some, centre[b] + sum_b / some,
                    squares[a, b] - sum_a**2 / some, squares[b, a] - sum_b**2 / some, products[a, b] - sum_a * sum_b / some,
                )],
                ["pair", "n", "mean_a", "mean_b", "aa", "bb", "ab"],
            )

    return moments


def correlation_pairs(df: DataFrame, features: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """Pearson r of every unordered feature pair over rows where both values are finite.

    Each Arrow batch gives one small row per pair; these are then put together around the overall means.
    r is NULL below two rows or for a constant column.
    """
    pairs = [(i, a, b) for i, (a, b) in enumerate(combinations(features, 2))]
    parts = df.select(*features).mapInArrow(
        _pair_moments(features), "pair long, n double, mean_a double, mean_b double, aa double, bb double, ab double"
    ).where("n > 0")
    whole = Window.partitionBy("pair")
    off = {c: F.col(f"mean_{c}") - F.sum(F.col("n") * F.col(f"mean_{c}")).over(whole) / F.sum("n").over(whole) for c in "ab"}
    parts = parts.withColumns({f"off_{c}": v for c, v in off.items()})
    total = {f"{c}{d}": F.sum(F.col(f"{c}{d}") + F.col("n") * F.col(f"off_{c}") * F.col(f"off_{d}")).alias(f"{c}{d}") for c, d in ("aa", "bb", "ab")}
    sums = parts.groupBy("pair").agg(F.sum("n").cast("long").alias("n"), *total.values())
    names = df.sparkSession.createDataFrame(pairs, "pair long, feature_a string, feature_b string")
    r = F.when((F.col("n") >= 2) & (F.col("aa") > 0) & (F.col("bb") > 0), F.col("ab") / F.sqrt(F.col("aa") * F.col("bb")))
    out = names.join(sums, "pair", "left").select("feature_a", "feature_b", F.coalesce("n", F.lit(0)).alias("n"), r.alias("r"))
    return out.withColumn("high", F.coalesce(F.abs(F.col("r")) > threshold, F.lit(False)))


def box_stats(long: DataFrame, by: Sequence[str], whisker: float = BOX_WHISKER) -> DataFrame:
    """Quartiles, whiskers at the last values within ``whisker`` IQR of the box, and outlier counts."""
    finite = long.where(F.col("finite"))
    keys = [*by, "feature"]
    quart = exact_quantiles(finite, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quart = quart.withColumns(
        {
            "_lo": F.col("q1") - whisker * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + whisker * (F.col("q3") - F.col("q1")),
        }
    )
    joined = finite.join(quart.select(*keys, "_lo", "_hi"), keys, "inner")
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
        F.count("*").alias("n"),
    )
    return quart.join(whiskers, keys, "inner").select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def histogram(long: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins per feature over the whole table's finite range, counted per group."""
    finite = long.where(F.col("finite"))
    ranges = finite.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = finite.join(ranges, "feature", "inner").withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int")
        ),
    )
    counts = binned.groupBy("feature", *by, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "feature", *by, "bin",
        (F.col("_lo") + F.col("bin") * width).alias("left"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("right"),
        "count",
    )


def _kernel_sums(curves: dict[tuple, tuple[float, float, float]], keys: Sequence[str], points: int):
    """Sums of the kernels of all values at each grid point, one array for each curve and task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {key: np.zeros(points) for key in curves}
        for batch in batches:
            rows = batch.to_pandas()
            for key, part in rows.groupby(list(keys))["value"]:
                if key in curves:
                    lo, hi, width = curves[key]
                    values, times = np.unique(part.to_numpy(), return_counts=True)
                    for i in range(0, len(values), 4096):
                        u = (np.linspace(lo, hi, points)[:, None] - values[i : i + 4096]) / width
                        held[key] += np.exp(-0.5 * u * u) @ times[i : i + 4096]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(held)), pa.int32()), pa.array(list(held.values()), pa.list_(pa.float64()))], ["curve", "sums"])

    return sums


def density(long: DataFrame, by: Sequence[str], points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``s * n^(-1/5)`` on a fixed grid per feature.

    The curves, one for each feature and group, are few, so their ranges and bandwidths go to every task; a
    task then sends back one array per curve, however many values it saw.
    """
    finite = long.where(F.col("finite"))
    keys = ["feature", *by]
    groups = finite.groupBy(*keys).agg(
        F.count("*").alias("n"), F.stddev_samp("value").alias("s"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    of_feature = Window.partitionBy("feature")
    groups = groups.withColumns({"lo": F.min("lo").over(of_feature), "hi": F.max("hi").over(of_feature)}).where("n >= 2 and s > 0").collect()
    curves = {tuple(g[k] for k in keys): (g["lo"], g["hi"], g["s"] * g["n"] ** -0.2) for g in groups}
    rows = [(i, *[g[k] for k in keys], g["lo"], g["hi"], g["n"] * curves[tuple(g[k] for k in keys)][2] * math.sqrt(2 * math.pi)) for i, g in enumerate(groups)]
    kinds = ", ".join(f"`{k}` {long.schema[k].dataType.simpleString()}" for k in keys)
    named = long.sparkSession.createDataFrame(rows, f"curve int, {kinds}, lo double, hi double, whole double")
    parts = finite.select(*keys, "value").mapInArrow(_kernel_sums(curves, keys, points), "curve int, sums array<double>")
    summed = parts.select("curve", F.posexplode("sums").alias("point", "part")).groupBy("curve", "point").agg(F.sum("part").alias("total"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    return summed.join(named, "curve").select(*keys, "point", x.alias("x"), (F.col("total") / F.col("whole")).alias("density"))


def top_k(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest ``value`` (ties by key ascending), ranked 1..k."""
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


