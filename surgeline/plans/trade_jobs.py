"""Jobs over the trade table: bars, rush orders, candles, prices and the offline features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.functions.scalars import clock_features, relative_change
from surgeline.functions.scalars import trade_intensity as trade_intensity_of
from surgeline.operators import bars as B
from surgeline.operators import cursors as C
from surgeline.operators import features as FE
from surgeline.operators import rolling as R
from surgeline.operators import signals as S
from surgeline.operators.profiles import LIVE, OFFLINE
from surgeline.schemas import MARKET_FEATURES
from surgeline.session import use_utc
from surgeline.sources.tables import read_table, read_trades
from surgeline.sources.trades import unique_trades, usable_trades

BAR_OUTPUT = ["symbol", "date", "buys", "rush", "quote_volume", "amount", "mean_price", "max_price"]


def symbol_buy_bars(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """Buy bars per symbol; a trade stored in two files counts once."""
    use_utc(spark)
    buys = usable_trades(read_trades(spark, root), side="buy")
    return B.buy_bars(buys, ["symbol"], seconds, unique_by=["symbol"])


def file_buy_bars(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """Buy bars per stored trade file (episode), one row per file and trade id."""
    use_utc(spark)
    buys = usable_trades(read_trades(spark, root), side="buy")
    return B.buy_bars(buys, ["file_name"], seconds, unique_by=["file_name"])


def rush_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and 5 s bucket with a buy: buys and the milliseconds holding two or more buys."""
    return symbol_buy_bars(spark, root).select("symbol", "date", "buys", "rush")


def trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-second buy bars per symbol: counts, volumes, mean and max price, rush count."""
    return symbol_buy_bars(spark, root).select(*BAR_OUTPUT)


def densify_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-second buy bars with the empty buckets between each symbol's first and last bar."""
    return B.densify(symbol_buy_bars(spark, root), ["symbol"], 5).select(*BAR_OUTPUT)


def offline_features(spark: SparkSession, root: str) -> DataFrame:
    """The batch features (5 s, 700 bars) over the non-empty buy bars of every stored file."""
    bars = file_buy_bars(spark, root, OFFLINE.seconds)
    return FE.offline_features(bars, ["file_name"], OFFLINE)


def ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles per symbol over both sides, empty minutes included."""
    use_utc(spark)
    trades = unique_trades(read_trades(spark, root), per=["symbol"])
    candles = B.ohlcv(trades, ["symbol"], 60, fill_gaps=True)
    return candles.select("symbol", "minute", "open", "high", "low", "close", "volume", "trades")


def symbol_trades(spark: SparkSession, root: str) -> DataFrame:
    """Usable trades, one per symbol and trade id, both sides."""
    use_utc(spark)
    return unique_trades(read_trades(spark, root), per=["symbol"])


def horizon_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's trades in the retention horizon before its latest one.

    The horizon is cut out first: copies share their time, so only its few trades need a
    shuffle to remove them.
    """
    use_utc(spark)
    return S.trailing_slice(usable_trades(read_trades(spark, root))).dropDuplicates(["symbol", "trade_id"])


def cursor_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trades in each replay cursor's window, each once; copies are removed after the join."""
    use_utc(spark)
    pairs = C.time_slice(read_table(spark, root, "view_cursors"), usable_trades(read_trades(spark, root)))
    return pairs.dropDuplicates(["cursor_id", "trade_id"])


def last_price(spark: SparkSession, root: str) -> DataFrame:
    """Latest trade time and price of every symbol, with its trade count."""
    return S.last_price(symbol_trades(spark, root)).select("symbol", "last_time", "last_price", "trades")


def filter_side(spark: SparkSession, root: str, side: str = "buy") -> DataFrame:
    """Trades of one side, matched case-sensitively; rows are otherwise unchanged."""
    return read_trades(spark, root).where(F.col("side") == side)


def dedupe_trades(spark: SparkSession, root: str) -> DataFrame:
    """Usable trades, one per (symbol, time, price, amount): the smallest trade id survives."""
    use_utc(spark)
    trades = usable_trades(read_trades(spark, root))
    kept = trades.groupBy("symbol", "ms", "price", "amount").agg(
        F.min_by(F.struct("trade_id", "side"), "trade_id").alias("_kept")
    )
    return kept.select(
        "symbol",
        F.timestamp_millis("ms").alias("time"),
        "price",
        "amount",
        F.col("_kept.trade_id").alias("trade_id"),
        F.col("_kept.side").alias("side"),
    )


def chronological_trades(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """The first ``limit`` usable trades in (symbol, time, trade id) order, numbered from 1.

    The limit is the feature: ``orderBy().limit()`` plans a top-k that keeps ``limit`` rows per
    task instead of sorting the table.
    """
    first = symbol_trades(spark, root).orderBy("symbol", "ms", "trade_id").limit(limit)
    w = Window.orderBy("symbol", "ms", "trade_id")
    return first.select(
        F.row_number().over(w).cast("long").alias("rn"), "symbol", "trade_id", "time", "side", "price", "amount"
    )


def trade_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Chart marker size per stored trade from its amount, between 2 and 12."""
    use_utc(spark)
    trades = unique_trades(read_trades(spark, root), per=["file_name"])
    return trades.select("file_name", "trade_id", trade_intensity_of(F.col("amount")).alias("intensity"))


def trailing_slice(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's trades in the 70 minutes up to its latest usable trade."""
    return horizon_trades(spark, root).select("symbol", "trade_id", "time", "side", "price", "amount")


def buy_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Buy share of quote volume in each symbol's retention horizon."""
    return S.buy_pressure(horizon_trades(spark, root)).select(
        "symbol", "buy_volume", "total_volume", "buy_pct"
    )


def bearish_trend(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose latest 100 prices average below their retention-horizon mean."""
    return S.bearish_trend(horizon_trades(spark, root))


def market_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether detection runs per symbol, or pauses for a bearish market or low buy pressure."""
    horizon = horizon_trades(spark, root)
    return S.market_gate(S.bearish_trend(horizon), S.buy_pressure(horizon))


def warmup_progress(spark: SparkSession, root: str) -> DataFrame:
    """Raw trades in each symbol's buffer against what each detector needs."""
    horizon = horizon_trades(spark, root)
    return S.warmup_progress(horizon).select("symbol", "resolution", "have", "required", "ready", "progress")


def latest_features(spark: SparkSession, root: str, seconds: int = 5, n: int = 700) -> DataFrame:
    """Live-profile features of each symbol's newest bucket, clock from its latest trade."""
    trades = symbol_trades(spark, root)
    buys = trades.where(F.col("side") == "buy")
    bars = B.buy_bars(buys, ["symbol"], seconds)
    feats = FE.latest_features(bars, ["symbol"], LIVE.at(seconds, n))
    clock = trades.groupBy("symbol").agg(F.max("time").alias("_latest"))
    return feats.join(clock, "symbol", "left").select(
        "symbol", "date", *MARKET_FEATURES, *[v.alias(k) for k, v in clock_features(F.col("_latest")).items()]
    )


def rolling_bar_stats(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Rolling mean and sample std of bar quote volume over the last ``n`` bars per symbol."""
    bars = symbol_buy_bars(spark, root)
    w = R.series_window(["symbol"])
    return bars.select(
        "symbol",
        "date",
        R.rolling_mean("quote_volume", w, n).alias("vol_mean"),
        R.rolling_std("quote_volume", w, n).alias("vol_std"),
    )


def bar_relative_change(spark: SparkSession, root: str) -> DataFrame:
    """Bar-to-bar relative change of the forward-filled mean price over dense bars.

    An empty bucket repeats the price of the bar before the gap, so only bars need the one before them.
    """
    dense = B.through_gaps(symbol_buy_bars(spark, root), ["symbol"], 5, before=("mean_price", -1))
    before = F.when(F.col("dense_ms") == F.col("bucket_ms"), F.col("before")).otherwise(F.col("mean_price"))
    return dense.select("symbol", F.timestamp_millis("dense_ms").alias("date"), relative_change(F.col("mean_price"), before).alias("price_change"))


def daily_symbol_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: trades, buys, rush milliseconds, volume, buy share and price range."""
    trades = symbol_trades(spark, root).withColumn("day", F.to_date("time"))
    day_ms = 86_400_000
    by_ms = (
        trades.withColumn("_d", F.floor(F.col("ms") / day_ms))
        .repartition("symbol", "_d")
        .groupBy("symbol", "day", "_d", "ms")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("side") == "buy").alias("buys"),
            F.sum("quote_volume").alias("qv"),
            F.sum(F.when(F.col("side") == "buy", F.col("quote_volume"))).alias("buy_qv"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    daily = by_ms.groupBy("symbol", "day", "_d").agg(
        F.sum("n").alias("trades"),
        F.sum("buys").alias("buys"),
        F.count_if(F.col("buys") >= 2).alias("rush_ms"),
        F.sum("qv").alias("quote_volume"),
        F.coalesce(F.sum("buy_qv"), F.lit(0.0)).alias("_buy_qv"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return daily.select(
        "symbol",
        "day",
        "trades",
        "buys",
        "rush_ms",
        "quote_volume",
        F.when(F.col("quote_volume") != 0, F.col("_buy_qv") / F.col("quote_volume")).alias("buy_share"),
        "low",
        "high",
    )


def time_slice(spark: SparkSession, root: str) -> DataFrame:
    """The trades inside every replay cursor's window."""
    return cursor_trades(spark, root)


def price_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Time range and padded price range of each replay cursor's trades."""
    return C.price_envelope(cursor_trades(spark, root))


def sharpest_rush_jumps(spark: SparkSession, root: str, n: int = 30, k: int = 20) -> DataFrame:
    """Which 5 s buckets show the sharpest jump in rush-order activity?

    The offline features with a short ``n``-bar window over every stored file, and the ``k``
    rows with the largest finite relative change in the rush-count deviation (a top-k report).
    """
    bars = file_buy_bars(spark, root, 5)
    feats = FE.offline_features(bars, ["file_name"], OFFLINE.at(5, n))
    finite = feats.where(F.abs(F.col("std_rush_order")) != float("inf"))
    return finite.orderBy(F.col("std_rush_order").desc(), "file_name", "date").limit(k)
