"""Laws of the jobs whose exact rows are open: seeded splits, approximate quantiles, models."""

import math

import numpy as np
from pyspark.sql import functions as F

from surgeline.operators.sampling import is_training
from surgeline.plans import history_jobs, model_jobs
from surgeline.schemas import FEATURES
from surgeline.sources.tables import read_table
from tests.oracle import data_root


def test_stratified_split_counts_and_seed(spark):
    root = data_root("sf0.01")
    out = history_jobs.stratified_split(spark, root, 0.2, 7)
    counts = out.groupBy("resolution", "gt").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")
    ).collect()
    for r in counts:
        assert r.t == math.floor(0.2 * r.n + 0.5)
    again = history_jobs.stratified_split(spark, root, 0.2, 7)
    assert out.exceptAll(again).count() == 0
    assert out.count() == read_table(spark, root, "feature_history").count()


def test_approx_quantiles_rank_error(spark):
    root = data_root("sf0.01")
    hist = read_table(spark, root, "feature_history").toPandas()
    got = history_jobs.approx_feature_quantiles(spark, root).toPandas()
    for r in got.itertuples():
        v = hist.loc[hist.resolution == r.resolution, r.feature].to_numpy()
        v = np.sort(v[np.isfinite(v)])
        assert r.n == len(v)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            target = p * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_detectors_train_evaluate_and_reload(spark, scratch):
    root = data_root("sf0.01")
    first = {r.resolution: r for r in model_jobs.train_detector_models(spark, root, scratch).collect()}
    usable = model_jobs.detector_rows(spark, root).groupBy("resolution").count().collect()
    for r in usable:
        assert first[r.resolution].n_train + first[r.resolution].n_test == r["count"]
    again = {r.resolution: r for r in model_jobs.train_detector_models(spark, root, scratch).collect()}
    assert {k: tuple(v) for k, v in first.items()} == {k: tuple(v) for k, v in again.items()}
    for r in first.values():
        if r.test_positives >= 10:
            assert r.recall >= 0.7 and r.precision >= 0.5


def test_score_features_follow_threshold(spark, scratch):
    root = data_root("sf0.001")
    scored = model_jobs.score_features(spark, root, scratch)
    assert scored.where((F.col("prob") > 0.5) != (F.col("predicted") == 1)).count() == 0
    assert scored.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    assert scored.count() == read_table(spark, root, "feature_history").count()


def test_save_and_reload_give_same_scores(spark, scratch):
    root = data_root("sf0.001")
    for r in model_jobs.save_load_models(spark, root, scratch).collect():
        assert r.max_abs_diff == 0.0 and r.rows_scored > 0


def test_feature_list_order():
    assert FEATURES[:3] == ["std_rush_order", "avg_rush_order", "std_trades"] and len(FEATURES) == 12


def test_smote_balances_and_stays_on_neighbour_segments(spark):
    root = data_root("sf0.01")
    out = history_jobs.smote(spark, root, k=5, seed=3).toPandas()
    scaled, _ = history_jobs.standardized(history_jobs.history(spark, root))
    train = scaled.where(is_training(F.col("date"))).toPandas()
    for res, g in out.groupby("resolution"):
        real = g[~g.synthetic]
        assert (g["gt"] == 1).sum() == (g["gt"] == 0).sum() or (real["gt"] == 1).sum() < 2
        pumps = np.array([np.array(z) for z in train[(train.resolution == res) & (train["gt"] == 1)].z])
        for z in g[g.synthetic].z:
            z = np.array(z)
            ok = False
            for i, a in enumerate(pumps):
                d = np.sqrt(((pumps - a) ** 2).sum(axis=1))
                d[i] = np.inf
                for j in np.argsort(d, kind="stable")[: min(5, len(pumps) - 1)]:
                    seg = pumps[j] - a
                    u = float(np.dot(z - a, seg) / np.dot(seg, seg)) if np.dot(seg, seg) > 0 else 0.0
                    if -1e-9 <= u <= 1 + 1e-9 and np.allclose(a + u * seg, z, atol=1e-9):
                        ok = True
                        break
                if ok:
                    break
            assert ok


def test_pca_matches_numpy(spark):
    root = data_root("sf0.01")
    got = {r.resolution: r for r in history_jobs.pca_by_variance(spark, root).collect()}
    scaled, _ = history_jobs.standardized(history_jobs.history(spark, root))
    train = scaled.where(is_training(F.col("date"))).toPandas()
    for res, g in train.groupby("resolution"):
        z = np.array([np.array(v) for v in g.z])
        eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
        share = np.cumsum(eig / eig.sum())
        k = int(np.argmax(share >= 0.95 - 1e-12)) + 1
        assert got[res].k == k and math.isclose(got[res].explained, share[k - 1], rel_tol=1e-9)
        assert got[res].total == 12


def test_ingest_accounts_for_every_raw_row(spark):
    from surgeline.sources import trades as TR

    raw = read_table(spark, data_root("odd"), "trades")
    stored, quarantine = TR.ingest(raw)
    reasons = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert set(reasons) <= {"bad_file_name", "null_timestamp", "null_price", "null_amount", "null_side", "bad_side"}
    good = raw.where(TR.usable())
    assert quarantine.count() == raw.count() - good.count()
    assert stored.count() == good.dropDuplicates(["file_name", "trade_id"]).count()
    assert stored.where(F.col("side").isin("buy", "sell")).count() == stored.count()
