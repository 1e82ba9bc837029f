"""Detectors on held-out pumps, in replays, in live use, and in the search for pumps that nobody registered."""

import numpy as np
import pytest

from surgeline.functions.scalars import CAUTION_ABOVE, HIGH_RISK_ABOVE
from surgeline.plans import model_jobs, recipe_jobs, trade_jobs
from surgeline.sources.tables import read_table
from tests.oracle import data_root


@pytest.fixture(scope="module")
def detectors(spark, tmp_path_factory):
    """Saved detectors of the largest tables, which hold enough pumps to learn from."""
    path = str(tmp_path_factory.mktemp("detectors"))
    model_jobs.fit_detectors(spark, data_root("sf0.1"), path)
    return path


@pytest.mark.parametrize("job, precision", [("train_logistic", 0), ("train_forest", 0.5), ("train_boosted", 0.5)])
def test_later_pumps_are_found(spark, job, precision):
    rows = [r for r in getattr(model_jobs, job)(spark, data_root("sf0.1")).collect() if r.test_positives >= 10]
    assert rows and all(r.recall >= 0.7 and r.precision >= precision for r in rows)


def test_every_fold_is_predicted_by_the_others(spark):
    root = data_root("sf0.1")
    (row,) = model_jobs.cross_validated_forest(spark, root).collect()
    usable = model_jobs.detector_rows(spark, root).where("resolution = '5s'")
    assert (row.n, row.positives) == (usable.count(), usable.where("gt = 1").count()) and row.positives >= 10
    assert row.recall >= 0.6


def test_recipes_share_one_held_out_half(spark):
    root = data_root("sf0.1")
    found = recipe_jobs.compare_training_recipes(spark, root).toPandas()
    rows = read_table(spark, root, "feature_history").dropDuplicates().toPandas()
    assert len(found) == len(recipe_jobs.RECIPES) * rows.resolution.nunique()
    for resolution, part in found.groupby("resolution"):
        n, pumps = ((rows.resolution == resolution) & keep for keep in (True, rows["gt"] == 1))
        held, held_pumps = (int(np.floor(k.sum() / 2 + 0.5)) for k in (n & (rows["gt"] == 0), pumps))
        normal = int((n & (rows["gt"] == 0)).sum()) - held
        fitted = {r.recipe: r.n_fit for r in part.itertuples()}
        assert set(part.n_test) == {held + held_pumps} and set(part.test_positives) == {held_pumps}
        assert fitted["logistic_smote"] == fitted["forest_smote"] == 2 * normal
        assert fitted["forest_pca"] == fitted["logistic"] == int(n.sum()) - held - held_pumps
        assert held_pumps < 10 or part[part.recipe.isin(["logistic_balanced", "logistic_smote"])].recall.min() >= 0.7


def test_no_pump_to_learn_from_predicts_none(spark):
    rows = spark.createDataFrame([(0, [float(i), 1.0]) for i in range(20)], "gt int, z array<double>")
    nothing = rows.limit(0)
    for recipe in recipe_jobs.RECIPES.values():
        n_fit, scored = recipe_jobs.held_out_scores(rows, nothing, rows, recipe)
        assert n_fit == 20 and scored.where("prob <> 0 or predicted <> 0").isEmpty()


def test_replay_without_a_detector_scores_zero(spark, scratch):
    root = data_root("sf0.001")
    read_table(spark, root, "replay_lines").write.parquet(f"{scratch}/replay_lines.parquet")
    read_table(spark, root, "feature_history").where("resolution = '5s'").write.parquet(f"{scratch}/feature_history.parquet")
    found = model_jobs.score_replay_files(spark, scratch).toPandas()
    assert set(found.resolution) == {"5s", "25s"}
    assert (found[found.resolution == "25s"].prediction_prob == 0).all() and found.prediction_prob.between(0, 1).all()
    tiers = np.select([found.prediction_prob > HIGH_RISK_ABOVE, found.prediction_prob > CAUTION_ABOVE], [2, 1], 0)
    assert found.groupby("tier").ngroups == len(set(tiers)) and (found.groupby(tiers).tier.nunique() == 1).all()


def test_first_status_that_holds(spark, detectors):
    root = data_root("sf0.01")
    gates = {r.symbol: r.gate for r in trade_jobs.market_gate(spark, root).collect()}
    ready = {(r.symbol, r.resolution): r.ready for r in trade_jobs.warmup_progress(spark, root).collect()}
    found = model_jobs.detection_status(spark, root, detectors).collect()
    assert {(r.symbol, r.resolution) for r in found} == set(ready)
    for r in found:
        expected = gates[r.symbol] if gates[r.symbol] != "open" else None if ready[r.symbol, r.resolution] else "warming_up"
        assert r.status == expected or (expected is None and r.status in ("pump", "normal", "no_features"))
        assert (r.prob is not None) == (r.status in ("pump", "normal")) and (r.prob or 0) <= 1
        assert r.prob is None or (r.prob > 0.5) == (r.status == "pump")
