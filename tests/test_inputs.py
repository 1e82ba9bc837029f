"""Odd input: bursts larger than a page, broken replay lines, infinite amounts, other session zones, one-class models."""

import os
import uuid

import pandas as pd
import pytest
from surgeline.sources.backfill import page_range
from surgeline.sources import trades as TR
from surgeline.sources.replay import parse_replay, read_replay_lines, skipped_line_counts


def exchange(times, cap=10**9):
    trades = pd.DataFrame({"timestamp": sorted(times), "trade_id": range(len(times))})
    return lambda pair, since, limit: trades[trades.timestamp >= since].head(min(limit, cap))


def test_a_burst_larger_than_a_page_is_fetched_whole():
    times = [5, 7, *[9] * 11, 12, 700_000, 700_001]
    pages = list(page_range(exchange(times), "X", 6, 700_001, limit=3))
    assert sorted(pd.concat(pages).trade_id) == list(range(1, len(times) - 1))
    with pytest.raises(RuntimeError):
        list(page_range(exchange(times, cap=4), "X", 6, 700_001, limit=3))


def test_csv_lines_and_file_names_are_parsed_once(spark, scratch):
    line = "ABCD/BTC,1,2020-03-14T17:00:00.000Z,buy,1.0,2.0,2.0\n"
    with open(f"{scratch}/ABCD_2020-03-14 17.00.csv", "w") as f:
        f.write("symbol,timestamp,datetime,side,price,amount,btc_volume\n" + 2 * line)
    stored, quarantine = TR.ingest(TR.read_trade_csv(spark, scratch))
    # lines without a trade id are trades of their own, even if they are equal
    assert [(r.coin, r.trade_id, r.quote_volume) for r in stored.collect()] == 2 * [("ABCD", None, 2.0)]
    for rows in (stored, quarantine):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_csv(") == plan.count("Scan text") + plan.count("Relation [value") == 1
        assert "rlike" not in plan.lower()


def test_broken_replay_lines_are_skipped_or_null(spark):
    lines = ["timestamp,side,price,amount", "1000,buy", "9999999999999999999,buy,1,1", "1234567890123456789,buy,1,1", "2000,sell,x,inf"]
    table = spark.createDataFrame([("replay_ABCD.csv", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string")
    assert sorted((r.ms, r.side, r.price, r.amount) for r in parse_replay(table).collect()) == [
        (1000, "buy", None, None), (2000, "sell", None, float("inf"))
    ]
    assert {r.skip_reason: r.lines for r in skipped_line_counts(table).collect()} == {"header": 1, "bad_timestamp": 2}


def test_lines_of_split_files_keep_their_order(spark, scratch):
    with open(f"{scratch}/replay_ABCD.csv", "w") as f:
        f.writelines(f"{i}\n" for i in range(1, 3001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        rows = read_replay_lines(spark, scratch).where("cast(line as long) != line_no").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == 0
