"""Nearest neighbours and oversampling against all pairs, on invented vectors with ties and copies."""

from collections import Counter

import numpy as np
import pytest

from surgeline.operators.neighbours import nearest_others
from surgeline.operators.sampling import smote


@pytest.fixture(scope="module")
def vectors():
    rnd = np.random.default_rng(1)
    spread = rnd.normal(size=(300, 3)) * [1, 5, 0.1]
    grid = rnd.integers(0, 4, size=(200, 3)).astype(float)
    return {"wide": [*spread, *grid], "few": [*spread[:3]], "pair": [spread[0], spread[0]], "one": [spread[5]], "same": [grid[0]] * 50}


@pytest.mark.parametrize("pivots", [1, 7, 64])
def test_equal_to_all_pairs(spark, vectors, pivots):
    k = 5
    rows = [(name, [float(x) for x in v]) for name, vs in vectors.items() for v in vs]
    found = {(r["name"], tuple(r["z"])): r for r in nearest_others(spark.createDataFrame(rows, "name string, z array<double>"), ["name"], k, pivots).collect()}
    for name, vs in vectors.items():
        counts = Counter(tuple(map(float, v)) for v in vs)
        for i, v in enumerate(vs):
            d = np.sort(np.delete(np.linalg.norm(np.array(vs) - v, axis=1), i))[:k]
            if not len(d):
                assert (name, tuple(v)) not in found
                continue
            r = found[name, tuple(v)]
            assert r["copies"] == counts[tuple(v)]
            assert np.allclose(np.linalg.norm(np.array(r["near"]) - v, axis=1), d, atol=1e-12)


def test_synthetic_rows_are_shared_evenly_and_repeat(spark, vectors):
    rows = [(name, 1, [float(x) for x in v]) for name, vs in vectors.items() for v in vs]
    rows += [(name, 0, [float(i)] * 3) for name in vectors for i in range(9000 if name == "few" else 620)]
    rows += [("no pumps", 0, [0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "name string, gt int, z array<double>")
    out = smote(table, ["name"], k=5, seed=1)
    made = Counter((r["name"], r["gt"]) for r in out.collect())
    for name in vectors:
        assert made[name, 1] == (1 if name == "one" else made[name, 0])
    assert made["no pumps", 0] == 1 and made["no pumps", 1] == 0
    assert out.exceptAll(smote(table.repartition(3), ["name"], k=5, seed=1)).isEmpty()
