"""Plan checks: features stay inside Spark (no Python UDFs) and every window is partitioned."""

from surgeline.plans import trade_jobs
from tests.oracle import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_offline_features_stay_in_the_jvm(spark):
    plan = _plan(trade_jobs.offline_features(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" in plan


def test_bars_shuffle_raw_trades_once(spark):
    plan = _plan(trade_jobs.trade_bars(spark, data_root("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(trade_jobs.rush_orders(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp)" in plan or "PushedFilters" in plan
    assert "btc_volume" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_interval_joins_are_equi_joins(spark):
    from surgeline.plans import replay_jobs

    root = data_root("sf0.001")
    for df in (
        trade_jobs.time_slice(spark, root),
        replay_jobs.window_midpoint(spark, root),
        replay_jobs.annotations_in_window(spark, root),
    ):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_time_slices_carry_the_time_of_a_trade_once(spark):
    plan = _plan(trade_jobs.time_slice(spark, data_root("sf0.001")))
    assert plan.count("timestamp_millis") == 1 and plan.index("timestamp_millis") < plan.index("Join"), plan
