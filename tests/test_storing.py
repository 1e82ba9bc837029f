"""Stored trade files replace themselves only."""

from pyspark.sql import functions as F

from surgeline.sources import trades as TR


def test_plain_and_zipped_file_of_one_event_both_stay(spark, scratch):
    """Invented trades; the second file of the event comes later, then the first one again with a row more."""

    def load(name, n):
        rows = [(i, name, "ABCD/BTC", 1_600_000_000_000 + i, "buy", 1.0, 2.0) for i in range(n)]
        return TR.store(spark.createDataFrame(rows, "trade_id long, file_name string, symbol string, timestamp long, side string, price double, amount double"), scratch)

    load("ABCD_2020-09-13 12.00.csv", 3)
    load("ABCD_2020-09-13 12.00.csv.gz", 5)
    stored = load("ABCD_2020-09-13 12.00.csv", 4)
    counts = {r["file_name"]: r["n"] for r in stored.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert counts == {"ABCD_2020-09-13 12.00.csv": 4, "ABCD_2020-09-13 12.00.csv.gz": 5}
    assert stored.columns == TR.STORED_COLUMNS
