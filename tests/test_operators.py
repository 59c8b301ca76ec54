"""Exact quantiles, midranks and rank tests against brute-force and closed-form results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paylens.operators import quantiles as Q
from paylens.operators import stats as ST
from paylens.operators import summaries as S


def _skewed(spark, seed=3, n=600):
    """Made-up values: key 'hot' holds a third of the rows; NULLs, NaN and many ties included."""
    rng = np.random.default_rng(seed)
    keys = np.where(np.arange(n) % 3 == 0, "hot", rng.choice(["a", "b", "c", "d"], n))
    vals = rng.integers(0, 40, n).astype(float)
    vals[::17] = np.nan
    rows = [(str(k), None if i % 23 == 0 else float(v)) for i, (k, v) in enumerate(zip(keys, vals))]
    rows += [("lonely", 5.0), ("nulls", None)]
    return spark.createDataFrame(rows, "k string, v double"), pd.DataFrame(rows, columns=["k", "v"])


@pytest.mark.parametrize("bucket_rows", [3, 1_000_000])
def test_quantiles_match_numpy(spark, bucket_rows):
    df, pdf = _skewed(spark)
    probs = {"p10": 0.1, "q1": 0.25, "med": 0.5, "q3": 0.75, "p99": 0.99}
    got = {r["k"]: r for r in Q.quantiles(df, ["k"], "v", probs, bucket_rows=bucket_rows).collect()}
    clean = pdf.dropna()
    assert set(got) == set(clean["k"])
    for k, grp in clean.groupby("k"):
        assert got[k]["n"] == len(grp)
        for name, p in probs.items():
            assert math.isclose(got[k][name], float(np.quantile(grp["v"], p)), rel_tol=1e-12, abs_tol=1e-12)


def test_global_median_and_weights(spark):
    df, pdf = _skewed(spark)
    row = Q.median(df, [], "v", bucket_rows=4).collect()[0]
    assert math.isclose(row["median"], float(np.median(pdf["v"].dropna())))
    weighted = spark.createDataFrame([(1.0, 3), (2.0, 1), (10.0, 2)], "v double, w long")
    q = Q.quantiles(weighted, [], "v", {"med": 0.5}, weight="w", count_name="n").collect()[0]
    assert q["n"] == 6 and q["med"] == float(np.median([1, 1, 1, 2, 10, 10]))


def test_materialize_stores_rows_and_cuts_lineage(spark):
    df, pdf = _skewed(spark)
    counts = Q.value_counts(df, ["k"], "v")
    stored = Q.materialize(counts)
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" not in plan and "Aggregate" not in plan
    key = lambda r: (r["k"], r["v"], r["w"])
    assert sorted(map(key, stored.collect())) == sorted(map(key, counts.collect()))
    assert sum(r["w"] for r in stored.collect()) == len(pdf.dropna())


@pytest.mark.parametrize("bucket_rows", [2, 1_000_000])
def test_midranks_match_pandas(spark, bucket_rows):
    df, pdf = _skewed(spark)
    got = {(r["k"], r["v"]): r["midrank"] for r in Q.midranks(df, ["k"], "v", bucket_rows=bucket_rows).collect()}
    clean = pdf.dropna().copy()
    clean["r"] = clean.groupby("k")["v"].rank(method="average")
    for (k, v), r in clean.groupby(["k", "v"])["r"].first().items():
        assert got[(k, v)] == pytest.approx(r)
    assert len(got) == clean.groupby(["k", "v"]).ngroups


def test_mann_whitney_matches_pairwise_count(spark):
    df, pdf = _skewed(spark)
    tagged = df.withColumn("s", F.when(F.col("k") == "hot", 1).when(F.col("k").isin("a", "b"), 2))
    row = ST.mann_whitney(tagged, "v", "s").collect()[0]
    x = pdf[(pdf.k == "hot")]["v"].dropna().to_numpy()
    y = pdf[pdf.k.isin(["a", "b"])]["v"].dropna().to_numpy()
    u = float((x[:, None] > y[None]).sum() + 0.5 * (x[:, None] == y[None]).sum())
    assert (row["n_1"], row["n_2"]) == (len(x), len(y))
    assert row["u_statistic"] == pytest.approx(u)
    both = np.concatenate([x, y])
    _, counts = np.unique(both, return_counts=True)
    n1, n2, n = len(x), len(y), len(both)
    var = n1 * n2 / 12 * ((n + 1) - (counts ** 3 - counts).sum() / (n * (n - 1)))
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    assert row["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-6)


def test_kruskal_wallis_three_levels(spark):
    df, pdf = _skewed(spark)
    row = ST.kruskal_wallis(df, "v", "k", ["a", "b", "hot"]).collect()[0]
    sub = pdf[pdf.k.isin(["a", "b", "hot"])].dropna().copy()
    sub["r"] = sub["v"].rank(method="average")
    n = len(sub)
    h = 12 / (n * (n + 1)) * sum(g["r"].sum() ** 2 / len(g) for _, g in sub.groupby("k")) - 3 * (n + 1)
    _, counts = np.unique(sub["v"], return_counts=True)
    h /= 1 - (counts ** 3 - counts).sum() / (n ** 3 - n)
    assert row["statistic"] == pytest.approx(h, rel=1e-9)
    # Chi-square with two degrees of freedom has the tail exp(-h/2).
    assert row["p_value"] == pytest.approx(math.exp(-h / 2), rel=1e-6)
    assert [row["n_1"], row["n_2"], row["n_3"]] == [len(sub[sub.k == lv]) for lv in ("a", "b", "hot")]


@pytest.mark.parametrize("values", [[1.0, 3.5], [2.0, 2.5, 7.0]])
def test_t_test_closed_form_tails(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double")
    row = ST.t_test_one_sample(df, "v", 0.5).collect()[0]
    a = np.array(values)
    t = (a.mean() - 0.5) / (a.std(ddof=1) / math.sqrt(len(a)))
    dof = len(a) - 1
    p = 1 - 2 / math.pi * math.atan(abs(t)) if dof == 1 else 1 - abs(t) / math.sqrt(t * t + 2)
    assert row["n"] == len(a) and row["t_statistic"] == pytest.approx(t)
    assert row["p_value"] == pytest.approx(p, rel=1e-6)


def test_t_test_degenerate_rows_give_null(spark):
    df = spark.createDataFrame([("one", 1.0), ("flat", 2.0), ("flat", 2.0)], "k string, v double")
    rows = {r["k"]: r for r in ST.t_test_one_sample(df, "v", 0.0, keys=["k"]).collect()}
    assert rows["one"]["t_statistic"] is None and rows["flat"]["p_value"] is None


def test_density_matches_numpy_kernel_sum(spark):
    df, pdf = _skewed(spark)
    got = S.density(df, "v", points=50, bins_for_scale=20, name="x").orderBy("point").collect()
    v = pdf["v"].dropna().to_numpy()
    n, s = len(v), v.std(ddof=1)
    h = s * n ** -0.2
    grid = v.min() + np.arange(50) * (v.max() - v.min()) / 49
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["point"] for r in got] == list(range(1, 51))
    for r, x, d in zip(got, grid, dens):
        assert math.isclose(r["x"], x, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r["density"], d, rel_tol=1e-9)
        assert math.isclose(r["scaled"], d * n * (v.max() - v.min()) / 20, rel_tol=1e-9)


def test_density_needs_spread(spark):
    # Made-up constant and single-value columns: no bandwidth, so no rows.
    const = spark.createDataFrame([(3.0,)] * 5, "v double")
    single = spark.createDataFrame([(3.0,), (None,)], "v double")
    assert S.density(const, "v").count() == 0 and S.density(single, "v").count() == 0
