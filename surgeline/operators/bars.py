"""Time bars from trades: buy bars with rush-order counts, roll-ups, dense bars and candles.

Buckets are ``[t, t + width)`` aligned to the epoch and labelled ``t``. A *rush order* is a
millisecond holding two or more buys; a bar's ``rush`` is the number of such milliseconds, so
three buys in one millisecond count once.

Shuffle plan: usable trades are hash-partitioned once on ``(keys, bucket)``. Removing copies
of a trade, counting buys per millisecond and folding milliseconds into bars then all run
inside that partitioning, so raw trades cross the network once. A hot symbol spreads over its
many buckets; a bucket holds only a few seconds of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
#: Buckets of a gap that are written out at a time.
GAP_PIECE = 17_280
BAR_COLUMNS = ["buys", "rush", "quote_volume", "amount", "mean_price", "max_price"]


def bucket_ms(ms_col: str, width_ms: int):
    """Start of the epoch-aligned bucket holding ``ms_col``."""
    return F.col(ms_col) - F.pmod(F.col(ms_col), F.lit(width_ms))


def buy_bars(
    trades: DataFrame,
    keys: Sequence[str],
    seconds: int = 5,
    unique_by: Sequence[str] | None = None,
) -> DataFrame:
    """Buy bars per ``keys`` and bucket of ``seconds``.

    ``trades`` are usable buys with ``ms``, ``price``, ``amount``, ``quote_volume`` and
    ``trade_id``; the mean price is over the buys that carry a price. With ``unique_by`` (e.g. ``["symbol"]``), copies of a trade id within those
    columns are removed in the same shuffle; a trade id fixes its time, so its copies share a
    bucket. Returns ``keys, bucket_ms, date, buys, rush, quote_volume, amount, price_sum,
    mean_price, max_price``; buckets without a buy are absent.
    """
    keys = list(keys)
    width = seconds * 1000
    df = trades.withColumn("bucket_ms", bucket_ms("ms", width)).repartition(*keys, "bucket_ms")
    if unique_by is not None:
        df = df.dropDuplicates([*keys, *[c for c in unique_by if c not in keys], "bucket_ms", "trade_id"])
    per_ms = df.groupBy(*keys, "bucket_ms", "ms").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("max_price"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("amount").alias("amount"),
    )
    bars = per_ms.groupBy(*keys, "bucket_ms").agg(
        F.sum("n").alias("buys"),
        F.sum("priced").alias("priced"),
        F.count_if(F.col("n") >= 2).alias("rush"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("amount").alias("amount"),
        F.sum("price_sum").alias("price_sum"),
        F.max("max_price").alias("max_price"),
    )
    return finish_bars(bars)


def finish_bars(bars: DataFrame) -> DataFrame:
    """Adds ``date`` and ``mean_price`` (unweighted mean of buy prices) to summed bars."""
    return bars.withColumns(
        {
            "date": F.timestamp_millis("bucket_ms"),
            "mean_price": F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced")),
        }
    )


def roll_up(bars: DataFrame, keys: Sequence[str], seconds: int) -> DataFrame:
    """Coarser bars from finer ones whose width divides ``seconds``.

    Rush milliseconds of sub-buckets are disjoint, so rush counts add; the mean price is
    rebuilt from the price sum, not averaged from means.
    """
    keys = list(keys)
    coarse = (
        bars.withColumn("bucket_ms", bucket_ms("bucket_ms", seconds * 1000))
        .groupBy(*keys, "bucket_ms")
        .agg(
            F.sum("buys").alias("buys"),
            F.sum("priced").alias("priced"),
            F.sum("rush").alias("rush"),
            F.sum("quote_volume").alias("quote_volume"),
            F.sum("amount").alias("amount"),
            F.sum("price_sum").alias("price_sum"),
            F.max("max_price").alias("max_price"),
        )
    )
    return finish_bars(coarse)


def with_adjacent(rows: DataFrame, keys: Sequence[str], order: str = "bucket_ms", **columns: tuple[str, int]) -> DataFrame:
    """Adds values of the row before (step -1) or after (step 1) in each series: ``name=(column, step)``.

    A series is worked on in days. The rows at a day's ends take theirs from a table with two rows for
    each day, so a series of many years is spread over tasks.
    """
    keys = list(keys)
    rows = rows.withColumn("_day", F.floor(F.col(order) / DAY_MS))
    inside = Window.partitionBy(*keys, "_day").orderBy(order)
    by_day = Window.partitionBy(*keys).orderBy("_day")
    ends = rows.groupBy(*keys, "_day").agg(
        *[(F.min_by if step > 0 else F.max_by)(column, order).alias(f"_{name}") for name, (column, step) in columns.items()]
    )
    ends = ends.withColumns({f"_{name}": F.lead(f"_{name}", step).over(by_day) for name, (_, step) in columns.items()})
    rows = rows.withColumns({name: F.lead(column, step).over(inside) for name, (column, step) in columns.items()})
    edge = {name: F.row_number().over(inside if step < 0 else Window.partitionBy(*keys, "_day").orderBy(F.desc(order))) == 1
            for name, (_, step) in columns.items()}
    rows = rows.withColumns({f"_at_{name}": at for name, at in edge.items()}).join(ends, [*keys, "_day"])
    return rows.withColumns({name: F.when(F.col(f"_at_{name}"), F.col(f"_{name}")).otherwise(F.col(name)) for name in columns}).drop(
        "_day", *[f"_{name}" for name in columns], *[f"_at_{name}" for name in columns]
    )


def through_gaps(bars: DataFrame, keys: Sequence[str], seconds: int, **columns: tuple[str, int]) -> DataFrame:
    """Every bar once for each bucket (``dense_ms``) from its own up to the next bar of its series.

    ``columns`` are added as in :func:`with_adjacent`. A long gap is written out in pieces.
    """
    width = seconds * 1000
    bars = with_adjacent(bars, keys, _next_ms=("bucket_ms", 1), **columns)
    bars = bars.withColumn("_last_ms", F.coalesce(F.col("_next_ms") - width, F.col("bucket_ms"))).drop("_next_ms")
    piece = width * GAP_PIECE
    bars = bars.withColumn("_from_ms", F.explode(F.sequence(F.col("bucket_ms"), F.col("_last_ms"), F.lit(piece))))
    upto = F.least(F.col("_from_ms") + piece - width, F.col("_last_ms"))
    return bars.withColumn("dense_ms", F.explode(F.sequence(F.col("_from_ms"), upto, F.lit(width)))).drop("_from_ms", "_last_ms")


def densify(bars: DataFrame, keys: Sequence[str], seconds: int = 5) -> DataFrame:
    """Every bucket from each series' first bar to its last; added buckets are empty.

    Empty buckets have zero counts and volumes and NULL prices.
    """
    keys = list(keys)
    expanded = through_gaps(bars, keys, seconds)
    own = F.col("dense_ms") == F.col("bucket_ms")
    zero_long = F.lit(0).cast("bigint")
    return expanded.select(
        *keys,
        F.col("dense_ms").alias("bucket_ms"),
        F.timestamp_millis("dense_ms").alias("date"),
        F.when(own, F.col("buys")).otherwise(zero_long).alias("buys"),
        F.when(own, F.col("rush")).otherwise(zero_long).alias("rush"),
        F.when(own, F.col("quote_volume")).otherwise(F.lit(0.0)).alias("quote_volume"),
        F.when(own, F.col("amount")).otherwise(F.lit(0.0)).alias("amount"),
        F.when(own, F.col("price_sum")).otherwise(F.lit(0.0)).alias("price_sum"),
        F.when(own, F.col("priced")).otherwise(zero_long).alias("priced"),
        F.when(own, F.col("mean_price")).alias("mean_price"),
        F.when(own, F.col("max_price")).alias("max_price"),
    )


def ohlcv(trades: DataFrame, keys: Sequence[str], seconds: int = 60, fill_gaps: bool = True) -> DataFrame:
    """Candles over both sides: open, high, low, close, quote volume and trade count.

    Open is the earliest trade (ties at one millisecond: smallest trade id), close the latest
    (ties: largest trade id). With ``fill_gaps`` every bucket between a series' first and last
    trade appears; an empty one has NULL prices and zero volume and count.
    """
    keys = list(keys)
    width = seconds * 1000
    order = F.struct(F.col("ms"), F.col("trade_id"))
    candles = (
        trades.withColumn("bucket_ms", bucket_ms("ms", width))
        .groupBy(*keys, "bucket_ms")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("quote_volume").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )
    if fill_gaps:
        w = Window.partitionBy(*keys).orderBy("bucket_ms")
        candles = candles.withColumn("_next_ms", F.lead("bucket_ms").over(w)).withColumn(
            "dense_ms",
            F.explode(
                F.sequence(F.col("bucket_ms"), F.coalesce(F.col("_next_ms") - width, F.col("bucket_ms")), F.lit(width))
            ),
        )
        own = F.col("dense_ms") == F.col("bucket_ms")
        candles = candles.select(
            *keys,
            F.col("dense_ms").alias("bucket_ms"),
            *[F.when(own, F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
            F.when(own, F.col("volume")).otherwise(F.lit(0.0)).alias("volume"),
            F.when(own, F.col("trades")).otherwise(F.lit(0).cast("bigint")).alias("trades"),
        )
    return candles.withColumn("minute", F.timestamp_millis("bucket_ms"))
