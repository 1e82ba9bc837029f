"""More trades make more tasks, not larger ones."""

from pyspark.sql import functions as F

from surgeline.plans import trade_jobs


def test_bars_of_many_trades_are_spread_over_more_tasks_than_the_session_has_partitions(spark, scratch):
    trades = spark.range(3_000_000).select(
        F.lit("ABCD_2021-01-01 00.00.csv").alias("file_name"), F.lit("ABCD/BTC").alias("symbol"), F.col("id").alias("trade_id"),
        (F.col("id") * 1700).alias("timestamp"), F.lit("").alias("datetime"), F.lit("buy").alias("side"), F.rand(1).alias("price"), F.rand(2).alias("amount"),
    )
    trades.write.parquet(f"{scratch}/trades.parquet")
    tasks = trade_jobs.trade_bars(spark, scratch).groupBy(F.spark_partition_id()).agg(F.sum("buys").alias("buys"), F.sum("amount"), F.max("max_price"), F.sum("quote_volume")).collect()
    assert sum(t["buys"] for t in tasks) == 3_000_000
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
