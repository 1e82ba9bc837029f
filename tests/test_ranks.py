"""Ranks, exact quantiles and correlations on invented values of every magnitude, with ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgeline.operators.profiling import correlation_pairs
from surgeline.operators.ranks import exact_quantiles, value_ranks


@pytest.fixture(scope="module")
def values():
    rnd = np.random.default_rng(7)
    mixed = rnd.normal(size=500) * 10.0 ** rnd.integers(-9, 12, 500)
    return {"mixed": [*mixed, *mixed[:100], 0.0, -0.0, float("inf")], "near": list(100 + rnd.random(300)), "one": [3.5], "tied": [1.0, 1.0, 2.0, 2.0]}


def test_ranks_and_quantiles(spark, values):
    rows = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g string, value double")
    for r in value_ranks(rows, ["g"]).collect():
        vs = np.array(values[r["g"]])
        assert (r["n"], r["upto"]) == ((vs == r["value"]).sum(), (vs <= r["value"]).sum())
    found = {r["g"]: r for r in exact_quantiles(rows.where("value < double('inf')"), ["g"], {"low": 0.25, "mid": 0.5, "top": 1.0}).collect()}
    for g, vs in values.items():
        vs = np.array(vs)[np.isfinite(vs)]
        assert np.allclose([found[g]["low"], found[g]["mid"], found[g]["top"]], np.quantile(vs, [0.25, 0.5, 1.0]), rtol=1e-12)


def test_correlation_keeps_its_digits(spark):
    """Over many batches, with a large common offset and holes in different rows."""
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(3000, 3))
    x[:, 1] += 0.5 * x[:, 0]
    x += [1e6, 0, 5]
    holes = rnd.random(x.shape) < 0.1
    rows = [[float("nan") if h else float(v) for v, h in zip(vs, hs)] for vs, hs in zip(x, holes)]
    table = spark.createDataFrame(rows, "a double, b double, c double").withColumn("d", F.lit(1.0)).repartition(17)
    for r in correlation_pairs(table, ["a", "b", "c", "d"]).collect():
        if r["feature_b"] == "d":
            assert r["r"] is None
            continue
        i, j = "abc".index(r["feature_a"]), "abc".index(r["feature_b"])
        both = ~holes[:, i] & ~holes[:, j]
        assert r["n"] == both.sum() and abs(r["r"] - np.corrcoef(x[both, i], x[both, j])[0, 1]) < 1e-9
