"""Ranks and exact quantiles of a column within groups of any size.

A group's values are cut into blocks of neighbouring magnitude, so that counting how many rows lie at
or below a value never needs one sort, or one buffer, for the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def magnitude_block(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises: 16 blocks for each doubling from a millionth on."""
    size = F.floor(F.log2(1 + F.abs(value) * 1e6) * 16)
    return F.when(value < 0, -size).otherwise(size)


def value_ranks(rows: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """For every different value of a group: ``n``, the rows that have it, and ``upto``, those with it or a smaller one."""
    by = list(by)
    counts = rows.groupBy(*by, value).agg(F.count("*").alias("n")).withColumn("_block", magnitude_block(F.col(value)))
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy(*by, "_block").agg(F.sum("n").alias("_size")).withColumn("_below", F.sum("_size").over(before))
    inside = Window.partitionBy(*by, "_block").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.sum("n").over(inside)).join(blocks, [*by, "_block"])
    return ranked.select(*by, value, "n", (F.col("_upto") + F.coalesce("_below", F.lit(0))).alias("upto"))


def exact_quantiles(rows: DataFrame, by: Sequence[str], names: dict[str, float], value: str = "value") -> DataFrame:
    """One column for each of ``names``, the quantile at its share, interpolated between the two closest values."""
    by = list(by)
    sizes = rows.groupBy(*by).agg(F.count("*").alias("_total"))
    ranked = value_ranks(rows, by, value).join(sizes, by)
    picked, results = [], []
    for name, share in names.items():
        at = (F.col("_total") - 1) * F.lit(share)
        for side, rank in (("lo", F.floor(at) + 1), ("hi", F.ceil(at) + 1)):
            holds = (F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank)
            picked.append(F.max(F.when(holds, F.col(value))).alias(f"_{name}_{side}"))
        lo, hi, part = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), at - F.floor(at)
        results.append(F.when(lo == hi, lo).otherwise(lo * (1 - part) + hi * part).alias(name))
    return ranked.groupBy(*by, "_total").agg(*picked).select(*by, *results)
