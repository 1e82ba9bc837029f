"""Replay cursors: the trades, notes and logged scores around each requested chart position.

A cursor shows ``width_minutes`` of one symbol centred on ``cursor_time``. All operators
handle every cursor at once, through bucketed interval joins or ordered running counts, so
no cursor is compared with all of its symbol's trades or notes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.operators.joins import range_join

RECENT_SECONDS = 300
PAD = 0.01
GLOBAL_KEY = "\u0000*"  # key of notes that apply to every coin; no ticker can equal it


def cursor_bounds_ms(cursors: DataFrame) -> DataFrame:
    """Adds the inclusive window ``cursor_time +- width/2`` in epoch ms."""
    centre = F.unix_millis("cursor_time")
    half = F.col("width_minutes").cast("long") * 30_000
    return cursors.withColumns({"_lo": centre - half, "_hi": centre + half})


def time_slice(cursors: DataFrame, trades: DataFrame, quote: str = "/BTC") -> DataFrame:
    """(cursor, trade) pairs: the trade's symbol is the cursor's coin plus ``quote`` and its time
    lies within the cursor window, both ends inclusive."""
    c = cursor_bounds_ms(cursors).select(
        "cursor_id", F.concat(F.col("symbol"), F.lit(quote)).alias("_pair"), "_lo", "_hi"
    )
    t = trades.select(F.col("symbol").alias("_tsym"), "trade_id", "ms", "side", "price", "amount")
    pairs = range_join(c, t, [("_pair", "_tsym")], "_lo", "_hi", "ms", 60_000)
    return pairs.select("cursor_id", "trade_id", F.timestamp_millis("ms").alias("time"), "side", "price", "amount")


def price_envelope(pairs: DataFrame, pad: float = PAD) -> DataFrame:
    """Time extent and padded price range of each cursor's trades."""
    return pairs.groupBy("cursor_id").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        (F.min("price") * (1.0 - pad)).alias("low"),
        (F.max("price") * (1.0 + pad)).alias("high"),
        F.count(F.lit(1)).alias("trades"),
    )


def annotations_in_window(cursors: DataFrame, notes: DataFrame) -> DataFrame:
    """(cursor, note) pairs with the note's instant inside the cursor window.

    A note applies to its own symbol, or to every symbol when its symbol is NULL; the window
    is ``cursor second +- width_minutes * 30`` s, both ends inclusive.
    """
    sec = F.unix_seconds("cursor_time")
    half = F.col("width_minutes").cast("long") * 30
    c = cursors.select("cursor_id", F.col("symbol").alias("_csym"), sec.alias("_sec"),
                       (sec - half).alias("_lo"), (sec + half).alias("_hi"))
    n = notes.select(F.col("symbol").alias("_nsym"), "note_id", "epoch_seconds", "text")
    own = range_join(c, n.where(F.col("_nsym").isNotNull()), [("_csym", "_nsym")], "_lo", "_hi", "epoch_seconds", 60)
    every = range_join(c, n.where(F.col("_nsym").isNull()), [], "_lo", "_hi", "epoch_seconds", 60)
    both = own.unionByName(every)
    return both.select(
        "cursor_id", "note_id", (F.col("epoch_seconds") - F.col("_sec")).alias("offset_seconds"), "text"
    )


def _running_note_counts(notes: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe ``(key, t, probe_id)``: notes of that key at or before ``t``, and the newest
    of them (largest instant, ties to the smallest id) as ``(epoch_seconds, note_id)``.

    Notes and probes are merged into one ordered stream partitioned by ``(key, day)``; counts
    from earlier days come from a per-``(key, day)`` summary, so a key with many notes or
    probes is split by day rather than held in one task.
    """
    day = F.floor(F.col("t") / 86_400).cast("long")
    ev_notes = notes.select(
        "key", F.col("epoch_seconds").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("probe_id"),
        F.struct(F.col("epoch_seconds"), (-F.col("note_id")).alias("neg_id")).alias("note"),
    )
    ev_probes = probes.select(
        "key", "t", F.lit(1).alias("kind"), "probe_id", F.lit(None).cast("struct<epoch_seconds:bigint,neg_id:bigint>").alias("note")
    )
    events = ev_notes.unionByName(ev_probes).withColumn("day", day)
    days = events.groupBy("key", "day").agg(
        F.count("note").alias("_day_notes"),
        F.max("note").alias("_day_last"),
    )
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "key",
        "day",
        F.coalesce(F.sum("_day_notes").over(before), F.lit(0)).alias("_prior_notes"),
        F.max("_day_last").over(before).alias("_prior_last"),
    )
    within = Window.partitionBy("key", "day").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumns(
        {"_cum": F.count("note").over(within), "_last": F.max("note").over(within)}
    ).where(F.col("kind") == 1)
    out = running.join(days, ["key", "day"], "left")
    newest = F.greatest(F.col("_last"), F.col("_prior_last"))
    return out.select(
        "probe_id",
        "key",
        "t",
        (F.col("_cum") + F.col("_prior_notes")).alias("at_or_before"),
        newest.alias("newest"),
    )


def annotation_status(cursors: DataFrame, notes: DataFrame, recent_seconds: int = RECENT_SECONDS) -> DataFrame:
    """Per cursor: applicable notes that are future, recent (0 <= age < 300 s) or past, and the
    newest recent note (largest instant, ties to the smallest id)."""
    keyed = notes.select(
        F.coalesce(F.col("symbol"), F.lit(GLOBAL_KEY)).alias("key"), "note_id", "epoch_seconds"
    )
    sec = F.unix_seconds("cursor_time")
    c = cursors.select("cursor_id", "symbol", sec.alias("sec"))
    probe_rows = c.select(
        "cursor_id",
        "sec",
        F.explode(
            F.array(
                F.struct(F.col("symbol").alias("key"), F.col("sec").alias("t"), F.lit(0).alias("which")),
                F.struct(F.col("symbol").alias("key"), (F.col("sec") - recent_seconds).alias("t"), F.lit(1).alias("which")),
                F.struct(F.lit(GLOBAL_KEY).alias("key"), F.col("sec").alias("t"), F.lit(0).alias("which")),
                F.struct(F.lit(GLOBAL_KEY).alias("key"), (F.col("sec") - recent_seconds).alias("t"), F.lit(1).alias("which")),
            )
        ).alias("p"),
    ).select("cursor_id", "sec", "p.key", "p.t", "p.which")
    probes = probe_rows.withColumn("probe_id", F.col("cursor_id") * 2 + F.col("which"))
    counted = _running_note_counts(keyed, probes.select("key", "t", "probe_id"))
    totals = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_total"))
    per_probe = (
        probes.join(counted.select("probe_id", "key", "at_or_before", "newest"), ["probe_id", "key"], "left")
        .join(totals, "key", "left")
    )
    per_cursor = per_probe.groupBy("cursor_id", "sec").agg(
        F.sum(F.when(F.col("which") == 0, F.col("at_or_before"))).alias("_le_now"),
        F.sum(F.when(F.col("which") == 1, F.col("at_or_before"))).alias("_le_old"),
        F.sum(F.when(F.col("which") == 0, F.coalesce(F.col("_total"), F.lit(0)))).alias("_total"),
        F.max(F.when(F.col("which") == 0, F.col("newest"))).alias("_newest"),
    )
    recent_newest = F.when(
        F.col("_newest.epoch_seconds") > F.col("sec") - recent_seconds, -F.col("_newest.neg_id")
    )
    return per_cursor.select(
        "cursor_id",
        (F.col("_total") - F.col("_le_now")).alias("future"),
        (F.col("_le_now") - F.col("_le_old")).alias("recent"),
        F.col("_le_old").alias("past"),
        recent_newest.alias("latest_recent"),
    )


def window_midpoint(cursors: DataFrame, scores: DataFrame, model: str = "forest") -> DataFrame:
    """The logged probability at 0-based row ``n div 2`` of each cursor's window, by bucket start.

    Exact repeats of a logged row count once; a cursor with no row gets ``n = 0`` and 0.
    """
    s = (
        scores.where(F.col("model") == model)
        .dropDuplicates(["symbol", "resolution", "bucket_start", "model"])
        .select(
            F.col("symbol").alias("_ssym"),
            F.col("resolution").alias("_sres"),
            F.unix_millis("bucket_start").alias("_at"),
            "prediction_prob",
        )
    )
    c = cursor_bounds_ms(cursors).select("cursor_id", "symbol", "resolution", "_lo", "_hi")
    pairs = range_join(c, s, [("symbol", "_ssym"), ("resolution", "_sres")], "_lo", "_hi", "_at", 60_000)
    w = Window.partitionBy("cursor_id").orderBy("_at")
    ranked = pairs.select("cursor_id", "_at", "prediction_prob").withColumns(
        {"_rn": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy("cursor_id"))}
    )
    mid = ranked.where(F.col("_rn") == F.floor(F.col("_n") / 2) + 1).select(
        "cursor_id", F.col("_n").alias("n"), F.col("prediction_prob").alias("_p")
    )
    return (
        cursors.select("cursor_id")
        .join(mid, "cursor_id", "left")
        .select(
            "cursor_id",
            F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
            F.when(F.col("n").isNull(), F.lit(0.0)).otherwise(F.col("_p")).alias("midpoint_prob"),
        )
    )
