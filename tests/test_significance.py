"""The advert hypothesis suite against a pandas brute-force computation over the same enriched rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from paylens.plans import postings, significance


def _u_and_medians(x, y):
    u = float((x[:, None] > y[None]).sum() + 0.5 * (x[:, None] == y[None]).sum())
    return u, float(np.median(x)), float(np.median(y))


def _kruskal(samples):
    both = np.concatenate(samples)
    order = both.argsort()
    ranks = np.empty(len(both))
    ranks[order] = np.arange(1, len(both) + 1)
    for v in np.unique(both):
        ranks[both == v] = ranks[both == v].mean()
    n, start, total = len(both), 0, 0.0
    for s in samples:
        total += ranks[start:start + len(s)].sum() ** 2 / len(s)
        start += len(s)
    h = 12 / (n * (n + 1)) * total - 3 * (n + 1)
    _, counts = np.unique(both, return_counts=True)
    return h / (1 - (counts ** 3 - counts).sum() / (n ** 3 - n))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_hypothesis_suite_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r["test"]: r for r in significance.posting_hypothesis_tests_query(spark, path).collect()}
    pdf = postings.load_enriched(spark, path).select(
        "salary_year_avg", "job_work_from_home", "skills_list", "salary_gap", "seniority").toPandas()
    sal = pdf["salary_year_avg"]

    remote = sal[pdf["job_work_from_home"].eq(True).fillna(False).astype(bool)].to_numpy()
    onsite = sal[pdf["job_work_from_home"].eq(False).fillna(False).astype(bool)].to_numpy()
    u, m1, m2 = _u_and_medians(remote, onsite)
    h1 = got["H1_remote_vs_onsite"]
    assert (h1["n_1"], h1["n_2"]) == (len(remote), len(onsite))
    assert h1["statistic"] == pytest.approx(u) and h1["median_1"] == m1 and h1["median_2"] == m2

    has_py = pdf["skills_list"].map(lambda s: s is not None and "python" in list(s))
    u, m1, m2 = _u_and_medians(sal[has_py].to_numpy(), sal[~has_py].to_numpy())
    h2 = got["H2_python_premium"]
    assert (h2["n_1"], h2["n_2"]) == (int(has_py.sum()), int((~has_py).sum()))
    assert h2["statistic"] == pytest.approx(u) and h2["median_1"] == m1 and h2["median_2"] == m2

    gap = pdf["salary_gap"].dropna().to_numpy()
    t = gap.mean() / (gap.std(ddof=1) / math.sqrt(len(gap)))
    h3 = got["H3_advertised_vs_bls"]
    assert h3["n_1"] == len(gap) and h3["statistic"] == pytest.approx(t) and h3["mean_gap"] == pytest.approx(gap.mean())

    levels = [sal[pdf["seniority"] == lv].to_numpy() for lv in ("Junior", "Mid", "Senior")]
    h4 = got["H4_seniority_levels"]
    assert [h4["n_1"], h4["n_2"], h4["n_3"]] == [len(s) for s in levels]
    assert h4["statistic"] == pytest.approx(_kruskal(levels), rel=1e-9)
    assert h4["p_value"] == pytest.approx(math.exp(-h4["statistic"] / 2), rel=1e-6, abs=1e-300)
    assert [h4["median_1"], h4["median_2"], h4["median_3"]] == [float(np.median(s)) for s in levels]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_skill_rank_tests_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r["skill"]: r for r in significance.skill_premium_rank_tests_query(spark, path).collect()}
    pdf = postings.load_enriched(spark, path).select("salary_year_avg", "skills_list").toPandas()
    lists = pdf["skills_list"].map(lambda s: [] if s is None else list(s))
    counts = {}
    for items in lists:
        for item in items:
            counts[item] = counts.get(item, 0) + 1
    top = sorted(counts, key=lambda s: (-counts[s], s))[:20]
    assert set(got) == set(top)
    sal = pdf["salary_year_avg"].to_numpy()
    for skill in top:
        member = lists.map(lambda items: skill in items).to_numpy()
        x, y = sal[member], sal[~member]
        row = got[skill]
        assert (row["n_with"], row["n_without"]) == (len(x), len(y))
        assert row["median_with"] == float(np.median(x))
        if len(y):
            u, _, m2 = _u_and_medians(x, y)
            assert row["median_without"] == m2 and row["u_statistic"] == pytest.approx(u)
            assert row["diff"] == pytest.approx(float(np.median(x)) - m2)
            assert row["significant"] == (row["p_value"] < 0.05)
