"""Exact nearest neighbours of vectors, without comparing all pairs.

A few vectors of each group serve as pivots, and every vector belongs to the cell of its closest pivot.
By the triangle inequality, a vector within ``r`` of another has a distance to any pivot that differs by
at most ``r``. So a search visits only those rings around each pivot that its own distance allows
(iDistance; Jagadish et al., 2005), and first takes its radius from the pivots' closest members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64
RINGS = 32


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two arrays."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _with_pivots(vectors: DataFrame, by: list[str], k: int, pivots: int) -> DataFrame:
    """Adds the group's ``pivots``, the distance to each (``away``), and the vector's ``cell``, the number of the closest one.

    There is one pivot for every ``4 (k + 1)`` vectors, so that some cell always has more than ``k``.
    """
    sizes = vectors.groupBy(*by).agg(F.count("*").alias("_n"))
    wanted = F.least(F.lit(pivots), F.greatest(F.lit(1), F.floor(F.col("_n") / (4 * (k + 1)))))
    drawn = vectors.withColumn("_draw", F.row_number().over(Window.partitionBy(*by).orderBy(F.xxhash64("z"), "z")))
    chosen = drawn.where(F.col("_draw") <= pivots).join(sizes, by).where(F.col("_draw") <= wanted)
    chosen = chosen.groupBy(*by).agg(F.sort_array(F.collect_list("z")).alias("pivots"))
    placed = vectors.join(chosen, by).withColumn("away", F.transform("pivots", lambda p: distance(F.col("z"), p)))
    return placed.withColumn("cell", F.array_position("away", F.array_min("away")).cast("int")).drop("pivots")


def nearest_others(rows: DataFrame, by: Sequence[str], k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """For every different vector ``z`` of a group: ``copies``, the rows that have it, and ``near``, the vectors of a row's ``k`` nearest other rows.

    Distances are Euclidean; ties go to the smaller vector. Groups of up to ``k`` rows give fewer
    neighbours. Rows with equal vectors are searched for once, so many copies of one cost nothing.
    """
    by = list(by)
    vectors = rows.groupBy(*by, "z").agg(F.count("*").alias("copies"))
    placed = _with_pivots(vectors, by, k, pivots).withColumn("d", F.array_min("away"))
    rank = F.row_number().over(Window.partitionBy(*by, "cell").orderBy("d"))
    inner = placed.select(*by, "cell", "d").withColumn("_rank", rank).where(F.col("_rank") <= k + 1)
    inner = inner.groupBy(*by, "cell").agg(F.max("d").alias("_inner"), F.max("_rank").alias("_members"))
    cells = placed.groupBy(*by, "cell").agg(F.max("d").alias("_edge")).join(inner, [*by, "cell"])
    only = F.count("*").over(Window.partitionBy(*by)) == 1
    # a cell with k + 1 vectors within some radius puts k others within reach of every vector
    cells = cells.withColumn("_inner", F.when(only | (F.col("_members") > k), F.col("_inner")))
    rings = cells.groupBy(*by).agg(F.collect_list(F.struct("cell", F.col("_edge").alias("edge"), F.col("_inner").alias("inner"))).alias("cells"))

    placed = placed.join(rings, by)
    away = F.col("away")
    reach = F.array_min(F.transform("cells", lambda c: F.element_at(away, c["cell"]) + c["inner"]))

    def ring(d: Column, edge: Column) -> Column:
        return F.when(edge > 0, F.least(F.floor(F.greatest(d, F.lit(0.0)) / edge * RINGS), F.lit(RINGS))).otherwise(F.lit(0)).cast("int")

    # rounding must not shut out a vector at exactly this distance
    search = placed.select(*by, F.col("z").alias("_from"), "away", F.col("copies").alias("_copies"), (reach * (1 + 1e-9) + 1e-12).alias("_reach"), F.explode("cells").alias("c"))
    at = F.element_at("away", F.col("c.cell"))
    search = search.where(at - F.col("_reach") <= F.col("c.edge")).select(
        *by, "_from", "_copies", F.col("c.cell").alias("cell"),
        F.explode(F.sequence(ring(at - F.col("_reach"), F.col("c.edge")), ring(at + F.col("_reach"), F.col("c.edge")))).alias("ring"),
    )
    own_edge = F.element_at(F.filter("cells", lambda c: c["cell"] == F.col("cell")), 1)["edge"]
    members = placed.select(*by, "cell", "z", "copies", ring(F.col("d"), own_edge).alias("ring"))
    # a row's own vector counts once less
    others = F.when(F.col("z") == F.col("_from"), F.col("copies") - 1).otherwise(F.col("copies"))
    found = search.join(members, [*by, "cell", "ring"]).withColumn("_others", others).where("_others > 0")
    found = found.withColumn("_d", distance(F.col("_from"), F.col("z")))
    closest = Window.partitionBy(*by, "_from").orderBy("_d", "z")
    found = found.withColumn("_rank", F.row_number().over(closest)).where(F.col("_rank") <= k)
    near = F.sort_array(F.collect_list(F.struct("_rank", "z", F.least("_others", F.lit(k)).cast("int").alias("times"))))
    near = F.flatten(F.transform(near, lambda s: F.array_repeat(s["z"], s["times"])))
    return found.groupBy(*by, F.col("_from").alias("z")).agg(F.first("_copies").alias("copies"), F.slice(near, 1, k).alias("near"))
