"""A hand-computed example: one symbol, 5 s buckets, long and price windows of 2 bars."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from surgeline.operators import bars as B

ROWS = [
    (1, 0, "buy", 10.0, 1.0),
    (2, 0, "buy", 10.0, 2.0),
    (3, 1000, "sell", 9.0, 5.0),
    (4, 5000, "buy", 11.0, 1.0),
    (5, 15000, "buy", 12.0, 1.0),
    (6, 15000, "buy", 14.0, 1.0),
    (7, 15000, "buy", 13.0, 2.0),
    (8, 19999, "buy", 15.0, 1.0),
    (9, 19999, "buy", 16.0, 1.0),
    (10, 20000, "buy", 20.0, 2.0),
    (11, 20000, "sell", 19.0, 1.0),
]


@pytest.fixture
def buys(spark):
    df = spark.createDataFrame(ROWS, "trade_id long, ms long, side string, price double, amount double")
    return df.where(F.col("side") == "buy").withColumns(
        {"symbol": F.lit("X"), "quote_volume": F.col("price") * F.col("amount")}
    )


def test_bars(buys):
    bars = {r.bucket_ms: r for r in B.buy_bars(buys, ["symbol"], 5).collect()}
    assert sorted(bars) == [0, 5000, 15000, 20000]
    assert (bars[0].buys, bars[0].rush, bars[0].quote_volume, bars[0].amount) == (2, 1, 30.0, 3.0)
    assert (bars[15000].buys, bars[15000].rush, bars[15000].quote_volume) == (5, 2, 83.0)
    assert (bars[15000].mean_price, bars[15000].max_price) == (14.0, 16.0)
