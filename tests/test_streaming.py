"""Streams over landing files equal the batch jobs, across micro-batches and a restart."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from surgeline.plans import audit_jobs, model_jobs, reference_sql, stream_jobs, trade_jobs
from surgeline.sources.tables import read_table
from tests.oracle import assert_same, data_root


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _landing_files(trades):
    """``trades`` split into four landing files in time order, as a poller writes them."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    order = Window.orderBy(F.coalesce("timestamp", F.lit(0)), "file_name", "trade_id")
    ranked = trades.withColumn("_part", F.ntile(4).over(order))
    files = []
    for part in range(1, 5):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{staging}/p{part}")
        name = [f for f in os.listdir(f"{staging}/p{part}") if f.endswith(".parquet")][0]
        files.append(os.path.join(staging, f"p{part}", name))
    return files


@pytest.fixture(scope="module")
def landing(spark):
    """The small trade table as landing files."""
    root = data_root("sf0.001")
    return root, _landing_files(read_table(spark, root, "trades"))


@pytest.fixture(params=["in order", "newest first"])
def arriving(request, landing):
    """The landing files in time order, and the other way round: all later files hold late trades."""
    root, files = landing
    return root, files if request.param == "in order" else files[::-1]


def _run_with_restart(spark, files, job, max_files=1):
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, f in enumerate(files[:2]):
        shutil.copy(f, os.path.join(land, f"part-{i}.parquet"))
    job(spark, land, out, max_files)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, os.path.join(land, f"part-{i}.parquet"))
    return job(spark, land, out, max_files)


def test_dedupe_keys(spark, landing):
    root, files = landing
    got = _run_with_restart(spark, files, stream_jobs.dedupe_stream)
    keys = ["symbol", "time", "price", "amount"]
    assert _rows(got, keys) == _rows(trade_jobs.dedupe_trades(spark, root), keys)


def test_bars_equal_batch(spark, arriving):
    root, files = arriving
    got = _run_with_restart(spark, files, stream_jobs.bars_stream)
    want = trade_jobs.trade_bars(spark, root)
    cols = ["symbol", "date", "buys", "rush"]
    assert _rows(got, cols) == _rows(want, cols)


def test_candles_equal_batch(spark, arriving):
    root, files = arriving
    got = _run_with_restart(spark, files, stream_jobs.candles_stream)
    want = trade_jobs.ohlcv(spark, root).where(F.col("trades") > 0)
    cols = ["symbol", "minute", "open", "high", "low", "close", "trades"]
    assert _rows(got, cols) == _rows(want, cols)


def test_alerts_end_like_the_batch_statuses(spark, landing, scratch):
    root, files = landing
    model_jobs.fit_detectors(spark, root, scratch)
    got = _run_with_restart(spark, files, lambda spark, land, out, n: stream_jobs.alerts_stream(spark, land, scratch, out, n))
    want = model_jobs.detection_status(spark, root, scratch)
    assert _rows(got, ["symbol", "resolution", "status"]) == _rows(want, ["symbol", "resolution", "status"])


def test_late_buckets_do_not_depend_on_batches(spark):
    root = data_root("sf0.001")
    polls = read_table(spark, root, "live_polls")
    land, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    polls.repartition(5, "row_id").write.mode("append").parquet(land)
    got = audit_jobs.audit_feed(spark, land, read_table(spark, root, "trades"), out, max_files_per_trigger=2)
    assert got.count() > 0
    assert_same(got, reference_sql("stream_feature_gaps"), root)
