"""Tree-path attributions against brute-force Shapley values and Spark's own predictions."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from paylens.ml import treeshap as TS


def _value(nodes, root, x, subset):
    """Path-dependent expectation of one tree given the features in ``subset``."""
    node = nodes[root]
    if node["leftChild"] < 0:
        return node["prediction"]
    f = node["split"]["featureIndex"]
    thr = node["split"]["leftCategoriesOrThreshold"][0]
    left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
    if f in subset:
        return _value(nodes, node["leftChild"] if x[f] <= thr else node["rightChild"], x, subset)
    cover = node["impurityStats"][0]
    return (left["impurityStats"][0] / cover * _value(nodes, node["leftChild"], x, subset)
            + right["impurityStats"][0] / cover * _value(nodes, node["rightChild"], x, subset))


def _brute_force(trees, weights, x, p):
    def game(subset):
        return sum(w * _value(t, 0, x, subset) for t, w in zip(trees, weights))

    phi = np.zeros(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(p):
            for s in itertools.combinations(others, k):
                weight = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                phi[i] += weight * (game(set(s) | {i}) - game(set(s)))
    return phi, game(set())


def test_attributions_match_brute_force_and_predictions(spark):
    rng = np.random.default_rng(7)
    p = 5
    # Random 0/1 and numeric features with a noisy label, made up for the test.
    x = np.column_stack([rng.integers(0, 2, 300), rng.integers(0, 2, 300), rng.integers(0, 4, 300),
                         rng.normal(size=300), rng.integers(0, 2, 300)]).astype(float)
    y = 3 * x[:, 0] - 2 * x[:, 1] * x[:, 2] + x[:, 3] + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(i, Vectors.dense(r.tolist()), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                               ["id", "features", "label"])
    model = GBTRegressor(maxIter=6, maxDepth=3, stepSize=0.3, seed=1).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="shap-"), "model")
    paths = TS.ensemble_paths(spark, model, path)

    trees = {}
    for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(r["treeID"], {})[r["id"]] = r.asDict(recursive=True)
    ordered = [trees[t] for t in sorted(trees)]
    fast = TS.shap_values(x[:12], paths)
    for row in range(12):
        phi, base = _brute_force(ordered, list(model.treeWeights), x[row], p)
        assert math.isclose(base, paths.base_value, rel_tol=1e-9, abs_tol=1e-9)
        np.testing.assert_allclose(fast[row], phi, rtol=1e-7, atol=1e-9)

    scored = model.transform(df).select("id", "prediction")
    rows = TS.row_attributions(df, "features", paths, ["id"]).join(scored, "id").collect()
    assert len(rows) == 300
    for r in rows:
        assert math.isclose(r["explained"], r["prediction"], rel_tol=1e-9, abs_tol=1e-7)

    names = [f"f{i}" for i in range(p)]
    table = TS.mean_abs_attributions(df, "features", names, paths).orderBy("rank").collect()
    expected = np.abs(TS.shap_values(x, paths)).mean(axis=0)
    assert [r["rank"] for r in table] == list(range(1, p + 1))
    for r in table:
        assert math.isclose(r["mean_abs"], expected[names.index(r["feature"])], rel_tol=1e-9, abs_tol=1e-12)
        assert r["base_value"] == paths.base_value
    means = [r["mean_abs"] for r in table]
    assert means == sorted(means, reverse=True)


def test_long_and_short_paths_have_the_same_attributions(monkeypatch):
    rng = np.random.default_rng(3)

    def grown(depth, nodes, cover):
        """A random full tree, made up for the test."""
        own = len(nodes)
        nodes[own] = {"leftChild": -1, "rightChild": -1, "prediction": rng.normal(), "impurityStats": [cover]}
        if depth:
            share = rng.uniform(0.2, 0.8)
            nodes[own] |= {"leftChild": grown(depth - 1, nodes, cover * share), "rightChild": grown(depth - 1, nodes, cover * (1 - share)),
                           "split": {"numCategories": -1, "featureIndex": int(rng.integers(9)), "leftCategoriesOrThreshold": [rng.uniform()]}}
        return own

    trees = [{} for _ in range(30)]
    for tree in trees:
        grown(6, tree, 1000.0)
    paths = TS.build_paths(trees, [0.5] * 30, 9)
    x = rng.uniform(size=(200, 9))
    formulas = []
    count = TS._slot_attributions
    monkeypatch.setattr(TS, "_slot_attributions", lambda follows, g: formulas.append(follows.shape[0] * len(g.value)) or count(follows, g))
    looked_up = TS.shap_values(x, paths)
    assert np.array_equal(TS.shap_values(x, paths), looked_up)
    assert sum(formulas) <= 64 * 30 * 64  # once per leaf and way through its path, not per row
    monkeypatch.setattr(TS, "TABLE_ELEMENTS", 0)
    np.testing.assert_allclose(TS.shap_values(x, paths), looked_up, rtol=1e-9, atol=1e-12)
