"""Pumps by minute, the merged trade history, the features' skew and the backtest, on rows that the tests make up."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surgeline.operators import bars as B
from surgeline.operators import event_study as ES
from surgeline.plans import audit_jobs, backtest_jobs
from surgeline.schemas import FEATURES, LIVE_POLLS, MARKET_FEATURES, TRADES
from surgeline.sources import merging
from tests.oracle import data_root

NAN = float("nan")


def stored(spark, rows):
    return spark.createDataFrame([(i, f, "A/BTC", ms, "", side, price, amount, 0.0) for i, f, ms, side, price, amount in rows], TRADES)


def polled(spark, rows):
    return spark.createDataFrame([(r, at, "A/BTC", i, ms, side, price, amount) for r, at, i, ms, side, price, amount in rows], LIVE_POLLS)


def test_merged_history_takes_each_trade_from_its_first_row(spark, scratch):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    files = stored(spark, [
        (1, "b.csv", 1000, "buy", 2.0, 1.0), (1, "a.csv", 1000, "buy", 2.0, 1.0),
        (2, "b.csv", 2000, "buy", 3.0, 1.0), (2, "a.csv", 2000, "sell", 3.0, 1.0),
        (3, "a.csv", 3000, "buy", NAN, 1.0), (4, "a.csv", None, "buy", 1.0, 1.0), (5, "a.csv", 5000, "BUY", 1.0, 1.0),
    ])
    polls = polled(spark, [
        (9, late, 3, 3000, "buy", NAN, 1.0), (8, late, 4, 4000, "buy", 7.0, 1.0), (7, early, 4, 4000, "buy", 6.0, 1.0),
        (6, early, 6, 90_000_000, "sell", 1.0, 0.0), (5, late, 6, 90_000_000, "sell", 1.0, 0.0),
    ])
    merged = merging.store_history(merging.merge_trades(files, polls), f"{scratch}/trades")
    got = {r.trade_id: (r.side, str(r.price), r.source, r.conflict) for r in merged.collect()}
    assert got == {
        1: ("buy", "2.0", "stored", False), 2: ("sell", "3.0", "stored", True), 3: ("buy", "nan", "both", False),
        4: ("buy", "6.0", "live", True), 6: ("sell", "1.0", "live", False),
    }


def test_merged_history_of_nothing_is_empty(spark, scratch):
    merged = merging.merge_trades(stored(spark, []), polled(spark, []))
    assert merging.store_history(merged, f"{scratch}/trades").count() == 0


def at_event(spark, rows):
    """Trades of one file; ``ms`` counts from the event."""
    made = spark.createDataFrame(rows, "trade_id long, ms long, side string, price double, quote_volume double")
    return made.withColumns({"file_name": F.lit("a.csv"), "at_ms": F.lit(0).cast("long")})


@pytest.fixture
def episode(spark):
    return spark.createDataFrame([("a.csv", 0)], "file_name string, at_ms long")


def test_course_keeps_the_last_price_through_quiet_minutes(spark, episode):
    day = 86_400_000
    trades = at_event(spark, [
        (1, -day, "buy", 1.0, 5.0), (2, -day, "buy", 2.0, 5.0), (3, 0, "buy", 4.0, 1.0), (4, 0, "buy", 3.0, 1.0), (4, 0, "buy", 3.0, 1.0),
        (5, 29 * 60_000, "sell", 1.0, 2.0), (6, 30 * 60_000, "sell", 9.0, 9.0),
    ])
    got = {r.minute: r for r in ES.typical_course(ES.minute_course(trades, episode)).collect()}
    assert sorted(got) == list(range(-30, 30))
    assert [got[m].mean_rise for m in (-30, -1, 0, 28, 29)] == [0.0, 0.0, 0.5, 0.5, -0.5]
    assert [got[m].volume_share for m in (-1, 0, 29)] == [0.0, 0.5, 0.5]
    assert [got[m].rush_ms for m in (-1, 0, 29)] == [0.0, 1.0, 0.0]


def test_course_without_episodes_has_every_minute(spark, episode):
    course = ES.minute_course(at_event(spark, []), episode)
    assert [tuple(r)[1:] for r in ES.typical_course(course).collect()] == [(0, None, None, None, None)] * 60


def test_gate_follows_the_buffer(spark, episode):
    """Buys 70 minutes before leave the buffer one by one; then falling prices close the gate."""
    fall = [(100 + i, 600_000 + i, "buy", 10.0 - i / 20, 1.0) for i in range(150)]
    trades = at_event(spark, [(1, 10_000 - 70 * 60_000, "buy", 1.0, 1.0), (2, 15_000, "sell", 1.0, 1.0), *fall])
    states = {r.poll_ms: r.state for r in ES.gate_polls(trades, episode).collect()}
    assert len(states) == 720
    assert [states[ms] for ms in (5_000, 10_000, 15_000, 595_000, 600_000, 605_000, 3_600_000)] == [
        "open", "no_trades", "low_buy_pressure", "low_buy_pressure", "open", "bearish", "bearish",
    ]


def rolling_features(bars: pd.DataFrame, n: int, volume: str, full: bool, padded: list[str]) -> pd.DataFrame:
    long = bars.rolling(n, min_periods=n if full else 1)
    short = bars.rolling(10, min_periods=10 if full else 1)
    stats = pd.DataFrame({
        "std_rush_order": long.rush.std(), "avg_rush_order": long.rush.mean(), "std_trades": long.buys.std(), "std_volume": long[volume].std(),
        "avg_volume": long[volume].mean(), "std_price": long.mean_price.std(), "avg_price": short.mean_price.mean(), "avg_price_max": short.max_price.mean(),
    })
    stats[padded] = stats[padded].ffill()
    return stats / stats.shift(1) - 1


def test_buffer_sums_add_up_the_slots_that_a_poll_still_sees(spark):
    slots = range(2 - ES.KEPT_POLLS, ES.POLLS + 1)
    bought = {slot: slot * slot % 11 for slot in slots if slot % 3}
    polls = spark.createDataFrame([("A", slot, bought.get(slot)) for slot in slots], "file_name string, slot int, n long")
    sums = ES.buffer_sums(polls, ["n"])
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert f"-{ES.KEPT_POLLS - 1}, currentrow" not in plan
    assert {r.slot: r.n for r in sums.where("slot > 0").collect()} == {
        slot: sum(bought.get(s, 0) for s in range(slot - ES.KEPT_POLLS + 1, slot + 1)) for slot in range(1, ES.POLLS + 1)
    }


def test_skew_equals_that_of_features_over_whole_gaps(spark):
    """Against pandas, which fills every gap; prices and amounts vary, so that offline deviations are not zero."""
    rng, n = np.random.default_rng(3), 12
    steps = rng.choice([1, 1, 1, 1, 1, 1, 1, 2, 5, 60], 400)
    at = np.repeat(np.cumsum(steps), 3) * 5000 + rng.integers(0, 2, 1200)
    rows = pd.DataFrame({"file_name": "a.csv", "trade_id": range(1200), "ms": at, "price": rng.uniform(1, 2, 1200), "amount": rng.uniform(1, 9, 1200)})
    rows = rows[rng.random(1200) < 0.7]
    rows = rows.assign(quote_volume=rows.price * rows.amount)
    bars = B.buy_bars(spark.createDataFrame(rows), ["file_name"])
    got = audit_jobs.profile_skew(bars, ["file_name"], 5, n).toPandas().set_index(["profile", "feature"])

    own = bars.toPandas().set_index("bucket_ms").sort_index()[["buys", "rush", "quote_volume", "amount", "mean_price", "max_price"]].astype(float)
    dense = own.reindex(range(own.index[0], own.index[-1] + 1, 5000))
    dense = dense.fillna({c: 0 for c in ("buys", "rush", "quote_volume", "amount")})
    offline = rolling_features(own, n, "quote_volume", True, MARKET_FEATURES).dropna()
    means = ["avg_price", "avg_price_max"]
    used = {
        "live": rolling_features(dense, n, "quote_volume", True, MARKET_FEATURES).fillna(0),
        "replay": rolling_features(dense, n, "amount", False, []).replace([np.inf, -np.inf], 0).fillna(0),
        "replay_padded": rolling_features(dense, n, "amount", False, [f for f in MARKET_FEATURES if f not in means]).replace([np.inf, -np.inf], 0).fillna(0),
    }
    assert len(offline) > 200 and len(got) == 24 and (got.n == len(offline)).all()
    wrong = []
    for profile, values in used.items():
        for feature in MARKET_FEATURES:
            gap = (values.loc[offline.index, feature] - offline[feature]).abs()
            gap = gap[np.isfinite(gap)]
            want = (len(offline) - len(gap), gap.mean(), gap.max())
            found = tuple(got.loc[(profile, feature), ["non_finite", "mean_abs_diff", "max_abs_diff"]])
            if found != pytest.approx(want, rel=1e-6):
                wrong.append((profile, feature, found, want))
    assert not wrong


def test_backtest_never_learns_from_later_rows(spark, scratch):
    """Before the cutoff there is no pump to learn from, so only retraining finds any."""
    days = [(dt.datetime(2020, 5, 1), 0), (dt.datetime(2020, 6, 1), 1), (dt.datetime(2020, 8, 1), 1)]
    rows = [(day + dt.timedelta(minutes=i), i, *[float(i % 4 == 0 and pumps)] * len(FEATURES), "A", int(i % 4 == 0 and pumps), "5s") for day, pumps in days for i in range(60)]
    made = spark.createDataFrame(rows, ["date", "pump_index", *FEATURES, "symbol", "gt", "resolution"]).withColumn("quarter", F.trunc("date", "quarter"))
    made.write.parquet(f"{scratch}/rows")
    got = {(r.quarter.month, r.model): (r.n_fit, r.n_test, r.test_positives, r.caught) for r in backtest_jobs.backtest(spark.read.parquet(f"{scratch}/rows")).collect()}
    assert got == {(4, "static"): (60, 60, 15, 0), (4, "retrained"): (60, 60, 15, 0), (7, "static"): (60, 60, 15, 0), (7, "retrained"): (120, 60, 15, 15)}


def test_detectors_hold_up_over_the_quarters(spark):
    result = backtest_jobs.retraining_backtest(spark, data_root("sf0.1")).toPandas()
    for _, rows in result.groupby(["resolution", "model"]):
        positives, alerts, caught = rows[["test_positives", "alerts", "caught"]].sum()
        if positives >= 10:
            assert caught >= 0.7 * positives and caught >= 0.5 * alerts
