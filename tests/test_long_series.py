"""Series that run over many days, and over gaps of months, on invented bars."""

import pandas as pd
from pyspark.sql import functions as F

from surgeline.operators.bars import GAP_PIECE, densify, with_adjacent
from surgeline.plans import replay_jobs
from surgeline.plans.replay_jobs import replay_feature_rows

DAY = 86_400_000


def bars(spark, starts):
    rows = [("A", ms, float(i)) for i, ms in enumerate(starts)] + [("B", 5000, 1.0)]
    table = spark.createDataFrame(rows, "symbol string, bucket_ms long, mean_price double")
    return table.withColumns({c: F.lit(1) for c in ("buys", "rush", "priced")} | {c: F.col("mean_price") for c in ("quote_volume", "amount", "price_sum", "max_price")})


def test_neighbours_across_days(spark):
    starts = [0, 5000, DAY - 5000, DAY, 9 * DAY, 9 * DAY + 5000]
    found = with_adjacent(bars(spark, starts), ["symbol"], before=("mean_price", -1), next_ms=("bucket_ms", 1)).orderBy("symbol", "bucket_ms").collect()
    assert [r["before"] for r in found] == [None, 0, 1, 2, 3, 4, None]
    assert [r["next_ms"] for r in found] == [*starts[1:], None, None]


def test_long_gaps_are_filled(spark):
    end = (2 * GAP_PIECE + 7) * 5000
    dense = densify(bars(spark, [0, end]), ["symbol"], 5).where("symbol = 'A'")
    (row,) = dense.agg(F.count("*"), F.count_distinct("bucket_ms"), F.max("bucket_ms"), F.sum("buys")).collect()
    assert tuple(row) == (2 * GAP_PIECE + 8, 2 * GAP_PIECE + 8, end, 2)


def test_dense_replay_rows_are_spread_over_tasks(spark):
    lines = [(f"replay_{i}.csv", n, f"{n * 1_000_000},buy,1,1") for i in range(20) for n in range(2, 5)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    found = replay_feature_rows(table).withColumn("task", F.spark_partition_id()).groupBy("file_name", "task").agg(F.count("*").alias("n")).collect()
    assert [r["n"] for r in found] == 20 * [401]
    assert len({r["task"] for r in found}) > 4


def test_tasks_for_dense_replay_rows_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(replay_jobs, "DENSE_ROWS_IN_TASK", 100)
    lines = [(f"replay_{i}.csv", n, f"{n * 1_000_000},buy,1,1") for i in range(60) for n in range(2, 5)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    found = replay_feature_rows(table).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in found) == 60 * 401
    assert len(found) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
