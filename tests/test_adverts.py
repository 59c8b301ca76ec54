"""Advert queries checked against brute-force pandas versions.

The cleaned adverts are rebuilt in pandas (salary present, inside the IQR
fences of linear-interpolated quartiles) and their skill lists parsed with
Python's own ``ast.literal_eval``; skill counts, facets, previews,
histograms, coverage, approximate quartiles and per-title t tests are then
compared with the library's queries.
"""

from __future__ import annotations

import ast
import os

import numpy as np
import pandas as pd
import pytest

from spark_checks import assert_same_rows
from paylens import domain
from paylens.functions import columns as C
from paylens.plans import postings as PO
from paylens.plans import significance as SG
from paylens.plans import survey as SV


def _literal_items(text):
    """Items of a Python list literal of strings; anything else gives []."""
    if text is None:
        return []
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return []
    if isinstance(value, list) and all(isinstance(v, str) for v in value):
        return value
    return []


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def clean_pd(folder):
    raw = pd.read_parquet(os.path.join(folder, "postings.parquet"))
    sal = raw[raw[PO.SALARY].notna()]
    q1, q3 = np.quantile(sal[PO.SALARY], [0.25, 0.75])
    lo, hi = q1 - domain.IQR_K * (q3 - q1), q3 + domain.IQR_K * (q3 - q1)
    clean = sal[(sal[PO.SALARY] >= lo) & (sal[PO.SALARY] <= hi)].copy()
    clean["items"] = [_literal_items(t) for t in clean["job_skills"]]
    return clean


def _ranked_counts(lists, k):
    counts: dict[str, int] = {}
    for items in lists:
        for s in items:
            counts[s] = counts.get(s, 0) + 1
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]


def test_parse_skills_matches_literal_eval(spark):
    # Made-up skill texts: quoting styles, commas and quotes inside items, empty and malformed lists.
    texts = [
        "['sql', 'power bi']", '["c++", "o\'reilly"]', "['a, b', 'c']", "[]", "['sql', 'python'",
        "[sql, python]", None, "['x']", "['r', \"go\", 'sas']", "not a list",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_skills("t")).collect()]
    assert got == [_literal_items(t) for t in texts]


def test_top_posting_skills_matches_brute_force(spark, folder, clean_pd):
    got = PO.top_posting_skills_query(spark, folder).collect()
    top = _ranked_counts(clean_pd["items"], 20)
    expected = [(i, s, n, 100.0 * n / len(clean_pd)) for i, (s, n) in enumerate(top, start=1)]
    assert_same_rows([tuple(r) for r in got], expected)


def test_skill_flag_stats_matches_brute_force(spark, folder, clean_pd):
    got = PO.skill_flag_stats_query(spark, folder).collect()
    expected = []
    for skill, _ in _ranked_counts(clean_pd["items"], 20):
        users = clean_pd[[skill in items for items in clean_pd["items"]]]
        med = float(np.quantile(users[PO.SALARY], 0.5)) if len(users) else 0.0
        expected.append((skill, len(users), 100.0 * len(users) / len(clean_pd), med))
    assert_same_rows([tuple(r) for r in got], expected)


@pytest.mark.parametrize("facets", [
    PO.Facets(),
    PO.Facets(titles=("Data Analyst", "Data Engineer"), remote_only=True),
    PO.Facets(countries=("United States",), no_degree_only=True),
    PO.Facets(titles=("No Such Title",)),
])
def test_filtered_top_skills_and_count(spark, folder, clean_pd, facets):
    keep = pd.Series(True, index=clean_pd.index)
    for col, values in (("job_title_short", facets.titles), ("job_country", facets.countries),
                        ("job_schedule_type", facets.schedules)):
        if values:
            keep &= clean_pd[col].isin(values)
    if facets.remote_only:
        keep &= clean_pd["job_work_from_home"].fillna(False).astype(bool)
    if facets.no_degree_only:
        keep &= clean_pd["job_no_degree_mention"].fillna(False).astype(bool)
    kept = clean_pd[keep]
    top = PO.filtered_top_skills_query(spark, folder, facets).collect()
    expected = [(i, s, n) for i, (s, n) in enumerate(_ranked_counts(kept["items"], 10), start=1)]
    assert_same_rows([tuple(r) for r in top], expected)
    count = PO.filtered_posting_count_query(spark, folder, facets).collect()
    assert [tuple(r) for r in count] == [(len(kept), len(clean_pd))]


def test_enrichment_coverage_matches_brute_force(spark, folder, clean_pd):
    got = PO.posting_enrichment_coverage_query(spark, folder).collect()
    bench = pd.read_parquet(os.path.join(folder, "wage_benchmark.parquet")).sort_values("row_no")
    first = bench.drop_duplicates("OCC_CODE", keep="first").set_index("OCC_CODE")["A_MEAN"]
    wage = pd.to_numeric(first.str.strip(), errors="coerce")
    code = clean_pd["job_title_short"].map(domain.TITLE_TO_OCC)
    a_mean = code.map(wage)
    gap = (clean_pd[PO.SALARY] - a_mean).dropna()
    rows = len(clean_pd)
    with_skills = int(sum(len(i) > 0 for i in clean_pd["items"]))
    mapped, matched = int(code.notna().sum()), int(a_mean.notna().sum())
    expected = [(rows, with_skills, mapped, matched, 100.0 * with_skills / rows, 100.0 * mapped / rows,
                 100.0 * matched / rows, float(gap.mean()) if len(gap) else None,
                 float(np.quantile(gap, 0.5)) if len(gap) else None)]
    assert_same_rows([tuple(r) for r in got], expected)


def _seniority(title):
    t = (title or "").lower()
    if title is not None and any(w in t for w in ("senior", "lead", "principal", "sr.")):
        return "Senior"
    if title is not None and any(w in t for w in ("junior", "jr.", "jr ", "entry")):
        return "Junior"
    return "Mid"


def _kept(clean_pd, facets):
    df = clean_pd.assign(seniority=[_seniority(t) for t in clean_pd["job_title"]])
    keep = pd.Series(True, index=df.index)
    for col, values in (("job_title_short", facets.titles), ("job_country", facets.countries),
                        ("seniority", facets.levels), ("job_schedule_type", facets.schedules)):
        if values:
            keep &= df[col].isin(values)
    if facets.remote_only:
        keep &= df["job_work_from_home"].fillna(False).astype(bool)
    return df[keep]


@pytest.mark.parametrize("facets", [
    PO.Facets(),
    PO.Facets(titles=("Data Scientist",), levels=("Senior",)),
    PO.Facets(countries=("Germany",), remote_only=True),
])
def test_posting_preview_follows_file_order(spark, folder, clean_pd, facets):
    got = PO.posting_preview_query(spark, folder, facets).collect()
    first = _kept(clean_pd, facets).head(10)
    expected = [
        (i, r.job_title, r.company_name, r.job_country, r.seniority, f"${r.salary_year_avg:,.0f}")
        for i, r in enumerate(first.itertuples(), start=1)
    ]
    assert [tuple(r) for r in got] == expected


@pytest.mark.parametrize("facets", [
    PO.Facets(),
    PO.Facets(titles=("Data Scientist",), levels=("Senior",)),
    PO.Facets(titles=("No Such Title",)),
])
def test_filtered_salary_histogram_matches_numpy(spark, folder, clean_pd, facets):
    got = PO.filtered_salary_histogram_query(spark, folder, facets).orderBy("bin").collect()
    v = _kept(clean_pd, facets)[PO.SALARY].to_numpy()
    if len(v) <= 5:
        assert got == []
        return
    bins = min(max(len(v) // 20, 10), 40)
    lo, hi = (v.min(), v.max()) if v.min() < v.max() else (v.min() - 0.5, v.max() + 0.5)
    w = (hi - lo) / bins
    idx = np.minimum(np.floor((v - lo) / w).astype(int) + 1, bins)
    expected = [
        (b, lo + (b - 1) * w, hi if b == bins else lo + b * w, int((idx == b).sum()), len(v))
        for b in range(1, bins + 1)
    ]
    assert_same_rows([tuple(r) for r in got], expected)


def _rank_ok(values: np.ndarray, q: float, p: float) -> bool:
    """q is a value of the group whose 1-based rank span meets p*n within max(0.01*n, 1)."""
    n = len(values)
    below, ties = int((values < q).sum()), int((values == q).sum())
    slack = max(0.01 * n, 1.0)
    return ties > 0 and below + 1 <= p * n + slack and below + ties >= p * n - slack


def test_approx_title_pay_quantiles_within_rank_error(spark, folder, clean_pd):
    got = PO.approx_title_pay_quantiles_query(spark, folder).collect()
    groups = clean_pd.dropna(subset=["job_title_short", "job_country"]).groupby(["job_title_short", "job_country"])
    sizes = groups.size()
    assert len(got) == len(sizes)
    for r in got:
        values = groups.get_group((r["job_title_short"], r["job_country"]))[PO.SALARY].to_numpy()
        assert r["n"] == len(values)
        for name, p in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            assert _rank_ok(values, r[name], p), (r, name)


def test_approx_salary_ranges_within_rank_error(spark, folder):
    got = SV.approx_salary_ranges_query(spark, folder).collect()
    profiles = SV.load_profiles(spark, folder).toPandas()
    groups = profiles.groupby(["primary_role", "country_grp", "exp_band", "ed_level"])
    assert len(got) == groups.ngroups
    for r in got:
        values = groups.get_group((r["role"], r["country"], r["exp_band"], r["ed_level"]))[SV.PAY].to_numpy()
        assert r["count"] == len(values)
        for name, p in (("p25_salary", 0.25), ("median_salary", 0.5), ("p75_salary", 0.75)):
            assert _rank_ok(values, r[name], p), (r, name)


def test_gap_tests_by_title_match_pandas(spark, folder, clean_pd):
    got = {r["job_title_short"]: r for r in SG.benchmark_gap_tests_by_title_query(spark, folder).collect()}
    bench = pd.read_parquet(os.path.join(folder, "wage_benchmark.parquet")).sort_values("row_no")
    first = bench.drop_duplicates("OCC_CODE", keep="first").set_index("OCC_CODE")["A_MEAN"]
    wage = pd.to_numeric(first.str.strip(), errors="coerce")
    gap = clean_pd[PO.SALARY] - clean_pd["job_title_short"].map(domain.TITLE_TO_OCC).map(wage)
    rows = clean_pd.assign(gap=gap).dropna(subset=["gap"])
    assert set(got) == set(rows["job_title_short"].dropna())
    for title, g in rows.groupby("job_title_short"):
        r, v = got[title], g["gap"].to_numpy()
        assert r["n"] == len(v) and np.isclose(r["mean_gap"], v.mean(), rtol=1e-9)
        s = v.std(ddof=1) if len(v) > 1 else 0.0
        if len(v) < 2 or s == 0:
            assert r["t_statistic"] is None and r["p_value"] is None and r["significant"] is False
        else:
            assert np.isclose(r["t_statistic"], v.mean() / (s / np.sqrt(len(v))), rtol=1e-9)
            assert 0.0 <= r["p_value"] <= 1.0 and r["significant"] == (r["p_value"] < 0.05)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_postings_column_profile_matches_pandas(spark, data_root, name):
    path = os.path.join(data_root, name)
    got = PO.postings_column_profile_query(spark, path).collect()
    raw = pd.read_parquet(os.path.join(path, "postings.parquet"))
    spark_types = {f.name: f.dataType.simpleString() for f in spark.read.parquet(os.path.join(path, "postings.parquet")).schema}
    expected = [
        (i, c, spark_types[c], len(raw), int(raw[c].isna().sum()), 100.0 * raw[c].isna().sum() / len(raw))
        for i, c in enumerate(raw.columns, start=1)
    ]
    assert_same_rows([tuple(r) for r in got], expected)


def test_survey_column_profile_matches_pandas(spark, folder):
    got = SV.survey_column_profile_query(spark, folder).collect()
    expected = []
    for source, table, cols in (("2025", "survey_2025", SV.PROFILE_2025), ("2023", "survey_2023", SV.PROFILE_2023)):
        raw = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
        for c in cols:
            if c in raw.columns:
                miss = int(raw[c].isna().sum())
                expected.append((source, c, True, len(raw), miss, 100.0 * miss / len(raw)))
            else:
                expected.append((source, c, False, len(raw), None, None))
    assert_same_rows([tuple(r) for r in got], expected)
