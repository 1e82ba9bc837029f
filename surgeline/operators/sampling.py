"""Training-set preparation: date, positional and stratified splits, folds, scaling and weights.

Positional rules ("the first 80 percent", "five contiguous blocks", "exactly k test rows")
need each row's rank within a large partition. Ranks are built without a single-partition
window: rows are grouped into ordered blocks (days, or hash prefixes), a small table of block
counts gives each block its offset, and the rank inside a block is a window over
``(partition, block)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions.scalars import finite_or_zero
from surgeline.operators.neighbours import nearest_others
from surgeline.schemas import FEATURES

CUTOFF = dt.datetime(2020, 5, 29, tzinfo=dt.timezone.utc)


def cutoff_literal(cutoff: dt.datetime = CUTOFF) -> Column:
    return F.lit(cutoff.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").cast("timestamp")


def is_training(date: Column, cutoff: dt.datetime = CUTOFF) -> Column:
    """Rows strictly before the calendar cutoff train."""
    return F.unix_micros(date) < int(cutoff.timestamp() * 1_000_000)


def split_by_date(df: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return df.withColumn("split", F.when(is_training(F.col("date"), cutoff), F.lit("train")).otherwise(F.lit("test")))


def ordered_positions(
    df: DataFrame, partition: Sequence[str], block: Column, order: Sequence[Column], size: Column | None = None
) -> DataFrame:
    """Adds ``_pos`` (1-based rank by ``block`` then ``order`` within ``partition``) and ``_n``.

    ``block`` must be monotone in the order (e.g. the day of the ordering timestamp). With
    ``size``, a row counts as so many rows, and ``_pos`` is the rank of its last one.
    """
    size = F.lit(1) if size is None else size
    partition = list(partition)
    blocked = df.withColumn("_block", block)
    sizes = blocked.groupBy(*partition, "_block").agg(F.sum(size).alias("_size"))
    before = Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *partition,
        "_block",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*partition)).alias("_n"),
    )
    inner = Window.partitionBy(*partition, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = blocked.withColumn("_rn", F.sum(size).over(inner))
    return (
        ranked.join(sizes, [*partition, "_block"], "inner")
        .withColumn("_pos", F.col("_offset") + F.col("_rn"))
        .drop("_block", "_rn", "_offset")
    )


def _day(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / 86_400)


def split_by_position(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Per resolution, the first ``floor(fraction * n)`` rows by (date, pump_index) train."""
    pos = ordered_positions(df, ["resolution"], _day("date"), [F.col("date"), F.col("pump_index")])
    train = F.col("_pos") <= F.floor(F.lit(fraction) * F.col("_n"))
    return pos.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test"))).drop("_pos", "_n")


def row_hash(df: DataFrame, seed: int) -> Column:
    """A seeded 64-bit hash of the whole row, the same for the same seed and values."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     by: Sequence[str] = ("resolution", "gt")) -> DataFrame:
    """Exactly ``round_half_up(test_size * n)`` rows of each class are ``test``, drawn by a seeded hash.

    Rows are ranked by the hash, using its leading bits as blocks; exact repeats hash alike and
    are interchangeable.
    """
    h = row_hash(df, seed)
    hashed = df.withColumn("_h", h)
    block = F.shiftrightunsigned(F.col("_h"), 64 - 12)
    pos = ordered_positions(hashed, by, block, [F.col("_h")])
    n_test = F.floor(F.lit(test_size) * F.col("_n") + F.lit(0.5))
    return pos.withColumn("split", F.when(F.col("_pos") <= n_test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_pos", "_n", "_h"
    )


def stratified_folds(df: DataFrame, k: int = 5, by: Sequence[str] = ("resolution", "gt")) -> DataFrame:
    """Unshuffled stratified folds: each class, ordered by (date, pump_index), is cut into ``k``
    contiguous blocks, the first ``n mod k`` one row longer."""
    pos = ordered_positions(df, by, _day("date"), [F.col("date"), F.col("pump_index")])
    p = F.col("_pos") - 1
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / q))
    return pos.withColumn("fold", fold.cast("int")).drop("_pos", "_n")


def clean(df: DataFrame, policy: str = "finite", features: Sequence[str] = FEATURES) -> DataFrame:
    """``drop`` rows with a missing feature, ``zero`` missing features, or make every feature
    ``finite`` (missing, NaN and inf become 0)."""
    features = list(features)
    if policy == "drop":
        return df.dropna(subset=features)
    if policy == "zero":
        return df.fillna(0.0, subset=features)
    if policy == "finite":
        return df.withColumns({f: finite_or_zero(F.col(f)) for f in features})
    raise ValueError(f"unknown policy {policy!r}")


def fit_standardizer(train: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and scale (population std, or 1 for a constant column) per group and feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    stats = train.groupBy(*by).agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).alias("position"),
            F.col(f"{f}__mean").alias("mean"),
            F.when(F.col(f"{f}__std") != 0, F.col(f"{f}__std")).otherwise(F.lit(1.0)).alias("scale"),
        )
        for i, f in enumerate(features)
    ]
    return stats.select(*by, F.explode(F.array(*rows)).alias("_s")).select(*by, "_s.*")


def apply_standardizer(df: DataFrame, fitted: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds ``z``, the standardized features in order; groups without fitted scales get no rows."""
    by = list(by)
    wide = fitted.groupBy(*by).agg(
        *[F.max(F.when(F.col("feature") == f, F.struct("mean", "scale"))).alias(f"_{i}") for i, f in enumerate(features)]
    )
    joined = df.join(wide, by, "inner")
    z = F.array(*[(F.col(f) - F.col(f"_{i}.mean")) / F.col(f"_{i}.scale") for i, f in enumerate(features)])
    return joined.withColumn("z", z).drop(*[f"_{i}" for i in range(len(features))])


def class_weights(train: DataFrame, by: Sequence[str] = ("resolution",)) -> DataFrame:
    """``balanced`` = n / (2 n_c); ``ratio`` = negatives / positives for gt 1 and 1 for gt 0."""
    by = list(by)
    counts = train.groupBy(*by, "gt").agg(F.count(F.lit(1)).alias("n_c"))
    w = Window.partitionBy(*by)
    n = F.sum("n_c").over(w)
    neg = F.sum(F.when(F.col("gt") == 0, F.col("n_c"))).over(w)
    pos = F.sum(F.when(F.col("gt") == 1, F.col("n_c"))).over(w)
    return counts.select(
        *by,
        "gt",
        n.alias("n"),
        (n / (2 * F.col("n_c"))).alias("balanced"),
        F.when(F.col("gt") == 1, F.when(neg > 0, neg / pos)).otherwise(F.lit(1.0)).alias("ratio"),
    )


#: Synthetic rows that one task makes at a time.
SMOTE_BLOCK = 4096


def smote(train: DataFrame, by: Sequence[str] = ("resolution",), k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic pump rows until both classes are equally large per group.

    Each synthetic row is ``a + u (b - a)``: ``a`` a pump row, ``b`` one of its ``k`` nearest other
    pump rows (fewer when the group has fewer), ``u`` in [0, 1) (Chawla et al., 2002). Groups with fewer
    than two pump rows get none. Pump rows take equal parts of the synthetic rows; ``b`` and ``u`` are
    drawn by a seeded hash, so a task that is run again makes the same rows.
    """
    by = list(by)
    base = train.select(*by, "gt", F.lit(False).alias("synthetic"), "z")
    missing = train.groupBy(*by).agg((F.count_if(F.col("gt") == 0) - F.count_if(F.col("gt") == 1)).alias("_missing"))
    near = nearest_others(train.where(F.col("gt") == 1), by, k)
    h = F.xxhash64(F.lit(seed), F.col("z"))
    placed = ordered_positions(near.withColumn("_h", h), by, F.shiftrightunsigned(F.col("_h"), 64 - 12), [F.col("_h"), F.col("z")], F.col("copies"))
    placed = placed.join(missing.where("_missing > 0"), by)
    upto = [F.floor(pos * F.col("_missing") / F.col("_n")) for pos in (F.col("_pos") - F.col("copies"), F.col("_pos"))]
    shares = placed.select(*by, "z", "near", upto[0].alias("_from"), upto[1].alias("_to")).where("_from < _to")
    # few pump rows may have very many rows to make: blocks spread them over tasks
    blocks = shares.withColumn("_from", F.explode(F.sequence("_from", F.col("_to") - 1, F.lit(SMOTE_BLOCK)))).repartition(*by, "_from")
    last = F.least(F.col("_to"), F.col("_from") + SMOTE_BLOCK) - 1
    draws = blocks.withColumn("_i", F.explode(F.sequence("_from", last)))
    draws = draws.withColumns({
        "_b": F.get("near", F.pmod(F.xxhash64(F.lit(seed), "_i", "z"), F.size("near")).cast("int")),
        "_u": F.shiftrightunsigned(F.xxhash64("_i", F.lit(seed), "z"), 11) / F.lit(float(1 << 53)),
    })
    z = F.zip_with("z", "_b", lambda x, y: x + F.col("_u") * (y - x))
    return base.unionByName(draws.select(*by, F.lit(1).alias("gt"), F.lit(True).alias("synthetic"), z.alias("z")))
