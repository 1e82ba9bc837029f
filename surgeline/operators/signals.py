"""Live-buffer signals per symbol: latest price, retention slice, buy pressure, trend and gates.

The live detector keeps a retention horizon of trades before each symbol's latest trade. The
gates decide whether detection runs: a bearish market or low buy pressure pause it, and a
detector needs enough raw trades in the buffer before its long frames mean anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETENTION_MINUTES = 70
TREND_ROWS = 100
MIN_BUY_PCT = 40.0

# Detectors of the live app: (resolution, bucket seconds, long-window rows).
DETECTORS = (("5s", 5, 700), ("25s", 25, 900))


def last_price(trades: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Latest trade time and price per series (ties at one millisecond: largest trade id)."""
    order = F.struct(F.col("ms"), F.col("trade_id"))
    return trades.groupBy(*keys).agg(
        F.max("time").alias("last_time"),
        F.max_by("price", order).alias("last_price"),
        F.count(F.lit(1)).alias("trades"),
    )


def trailing_slice(
    trades: DataFrame, keys: Sequence[str] = ("symbol",), minutes: int = RETENTION_MINUTES
) -> DataFrame:
    """Each series' trades with ``as_of - minutes < time <= as_of``, ``as_of`` its latest trade.

    The per-series latest time is a grouped aggregate joined back on the key; adaptive
    execution broadcasts it once its measured size is small.
    """
    keys = list(keys)
    as_of = trades.groupBy(*keys).agg(F.max("ms").alias("_as_of_ms"))
    horizon = minutes * 60 * 1000
    return (
        trades.join(as_of, keys, "inner")
        .where((F.col("ms") > F.col("_as_of_ms") - horizon) & (F.col("ms") <= F.col("_as_of_ms")))
        .drop("_as_of_ms")
    )


def buy_pressure(slice_: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """100 x buy quote volume / total quote volume, or 0 when the total is not positive."""
    buy = F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("quote_volume"))), F.lit(0.0))
    total = F.coalesce(F.sum("quote_volume"), F.lit(0.0))
    out = slice_.groupBy(*keys).agg(buy.alias("buy_volume"), total.alias("total_volume"))
    return out.withColumn(
        "buy_pct",
        F.when(F.col("total_volume") > 0, F.lit(100.0) * F.col("buy_volume") / F.col("total_volume")).otherwise(
            F.lit(0.0)
        ),
    )


def bearish_trend(slice_: DataFrame, keys: Sequence[str] = ("symbol",), n: int = TREND_ROWS) -> DataFrame:
    """Mean of the last ``n`` prices (by time, then trade id) below the mean of all rows.

    False, with a NULL recent mean, when fewer than ``n`` rows exist.
    """
    keys = list(keys)
    newest_first = Window.partitionBy(*keys).orderBy(F.col("ms").desc(), F.col("trade_id").desc())
    ranked = slice_.withColumn("_rn", F.row_number().over(newest_first))
    out = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("price").alias("overall_mean"),
        F.avg(F.when(F.col("_rn") <= n, F.col("price"))).alias("_recent"),
    )
    enough = F.col("trades") >= n
    return out.select(
        *keys,
        "trades",
        "overall_mean",
        F.when(enough, F.col("_recent")).alias("recent_mean"),
        F.when(enough, F.col("_recent") < F.col("overall_mean")).otherwise(F.lit(False)).alias("bearish"),
    )


def market_gate(bearish: DataFrame, pressure: DataFrame, keys: Sequence[str] = ("symbol",),
                min_buy_pct: float = MIN_BUY_PCT) -> DataFrame:
    """`bearish`, else `low_buy_pressure` when buy_pct < min_buy_pct, else `open`."""
    keys = list(keys)
    joined = bearish.select(*keys, "bearish").join(pressure.select(*keys, "buy_pct"), keys, "full")
    gate = (
        F.when(F.coalesce(F.col("bearish"), F.lit(False)), F.lit("bearish"))
        .when(F.coalesce(F.col("buy_pct"), F.lit(0.0)) < min_buy_pct, F.lit("low_buy_pressure"))
        .otherwise(F.lit("open"))
    )
    return joined.select(*keys, F.coalesce(F.col("bearish"), F.lit(False)).alias("bearish"), "buy_pct",
                         gate.alias("gate"))


def warmup_progress(slice_: DataFrame, keys: Sequence[str] = ("symbol",), detectors=DETECTORS) -> DataFrame:
    """Raw trades held against the ``floor(n * seconds / 5)`` a detector needs, per resolution."""
    keys = list(keys)
    have = slice_.groupBy(*keys).agg(F.count(F.lit(1)).alias("have"))
    settings = F.array(
        *[
            F.struct(F.lit(res).alias("resolution"), F.lit((n * sec) // 5).cast("long").alias("required"))
            for res, sec, n in detectors
        ]
    )
    out = have.select(*keys, "have", F.explode(settings).alias("_d")).select(
        *keys, F.col("_d.resolution").alias("resolution"), "have", F.col("_d.required").alias("required")
    )
    ready = F.col("have") >= F.col("required")
    return out.withColumns(
        {
            "ready": ready,
            "progress": F.when(ready, F.lit(100)).otherwise(
                F.floor(F.lit(100) * F.col("have") / F.col("required")).cast("int")
            ),
        }
    )
