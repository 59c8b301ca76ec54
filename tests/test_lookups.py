"""Profile lookups checked against brute-force pandas versions of the same rules.

Each lookup is computed by the library from the range and satisfaction tables
of the sf0.01 folder; the same tables are pulled into pandas and the rule is
applied row by row, with no shared code.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from spark_checks import assert_same_rows
from paylens import domain
from paylens.plans import lookups as L
from paylens.plans import postings as PO
from paylens.plans import survey as SV
from paylens.sources.tables import read_table

BANDS = ["0-2", "3-5", "6-10", "11-20", "20+"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    profiles = SV.load_profiles(spark, folder)
    ranges = SV.salary_ranges(profiles)
    by_role = SV.salary_ranges_by_role(profiles)
    requests = read_table(spark, folder, "salary_requests")
    return {
        "ranges": ranges, "by_role": by_role, "requests": requests,
        "ranges_pd": ranges.toPandas(), "by_role_pd": by_role.toPandas(), "requests_pd": requests.toPandas(),
    }


def _direction(diff, pos, neg):
    if diff is None or (isinstance(diff, float) and np.isnan(diff)):
        return None
    return pos if diff >= 0 else neg


def _none(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else v


def _similar_brute(by_role: pd.DataFrame, floor=0.8, k=5):
    out = []
    for r in by_role.itertuples():
        others = by_role[(by_role.role != r.role) & (by_role.median_salary >= floor * r.median_salary)]
        others = others.sort_values(["median_salary", "role"], ascending=[False, True]).head(k)
        for i, o in enumerate(others.itertuples(), start=1):
            diff = o.median_salary - r.median_salary
            out.append((r.role, i, o.role, o.median_salary, diff, _direction(diff, "more", "less")))
    return out


def test_similar_roles_matches_brute_force(tables):
    got = L.similar_roles(tables["by_role"]).collect()
    pdf = tables["by_role_pd"][["role", "median_salary"]]
    assert_same_rows([tuple(r) for r in got], _similar_brute(pdf))


def test_similar_roles_ties_and_floor(spark):
    # Made-up role medians: a tie at 100, one role just under the 80% floor of the best.
    rows = [("a", 100.0), ("b", 100.0), ("c", 80.0), ("d", 79.99), ("e", 50.0), ("f", 120.0), ("g", 96.0)]
    df = spark.createDataFrame(rows, "role string, median_salary double")
    got = L.similar_roles(df).collect()
    assert_same_rows([tuple(r) for r in got], _similar_brute(pd.DataFrame(rows, columns=["role", "median_salary"])))


def test_salary_explorer_matches_brute_force(spark, folder, tables):
    enriched = PO.load_enriched(spark, folder)
    got = L.salary_explorer(tables["requests"], tables["ranges"], tables["by_role"], enriched).collect()
    posting = L.compare_survey_pay(tables["by_role"], enriched).toPandas().set_index("role")["posting_median"]
    ranges = {tuple(r[k] for k in SV.RANGE_KEYS): r for r in tables["ranges_pd"].to_dict("records")}
    by_role = {r["role"]: r for r in tables["by_role_pd"].to_dict("records")}
    expected = []
    for q in tables["requests_pd"].to_dict("records"):
        key = tuple(q[k] for k in SV.RANGE_KEYS)
        exact = ranges.get(key) if all(v is not None for v in key) else None
        fallback = by_role.get(q["role"]) if q["role"] is not None else None
        row = exact or fallback
        figs = [row[c] if row else None for c in L.FIGURES]
        used_fallback = exact is None and fallback is not None
        low = None if row is None else bool(row["count"] < domain.LOW_SAMPLE)
        pm = _none(posting.get(q["role"])) if q["role"] is not None else None
        diff = None if figs[0] is None or pm is None else figs[0] - pm
        expected.append((q["request_id"], *figs, used_fallback, low, pm, diff, _direction(diff, "higher", "lower")))
    assert_same_rows([tuple(r) for r in got], expected)


def test_career_progression_matches_brute_force(tables):
    got = L.career_progression(tables["requests"], tables["ranges"], tables["by_role"]).collect()
    ranges = tables["ranges_pd"]
    by_role = {r["role"]: r for r in tables["by_role_pd"].to_dict("records")}
    expected = []
    for q in tables["requests_pd"].to_dict("records"):
        fb = by_role.get(q["role"])
        if fb is None:
            continue
        for order, band in enumerate(BANDS, start=1):
            cand = ranges[(ranges.role == q["role"]) & (ranges.country == q["country"]) & (ranges.exp_band == band)]
            if len(cand):
                b = min(cand.to_dict("records"), key=lambda r: r["ed_level"].encode())
                expected.append((q["request_id"], order, band, b["ed_level"], *[b[c] for c in L.FIGURES], False))
            else:
                expected.append((q["request_id"], order, band, fb["ed_level"], *[fb[c] for c in L.FIGURES], True))
    assert_same_rows([tuple(r) for r in got], expected)


def test_compare_survey_pay_matches_brute_force(spark, folder, tables):
    enriched = PO.load_enriched(spark, folder)
    got = L.compare_survey_pay(tables["by_role"], enriched).collect()
    ads = enriched.select("job_title_short", PO.SALARY).toPandas()
    expected = []
    for r in tables["by_role_pd"].to_dict("records"):
        title = domain.ROLE_TO_TITLE.get(r["role"])
        pay = ads.loc[ads.job_title_short == title, PO.SALARY].dropna() if title else pd.Series([], dtype=float)
        pm = float(np.quantile(pay, 0.5)) if len(pay) >= domain.POSTING_MEDIAN_MIN else None
        diff = None if pm is None else r["median_salary"] - pm
        expected.append((r["role"], title, r["median_salary"], pm, len(pay), diff, _direction(diff, "higher", "lower")))
    assert_same_rows([tuple(r) for r in got], expected)


def test_skill_explorer_matches_brute_force(spark, folder):
    s25 = SV.load_survey_2025(spark, folder)
    got = L.skill_stats(s25).collect()
    cols = [c for c, _ in domain.SKILL_CATALOGUES.values()]
    pdf = s25.select(*cols, SV.PAY, "JobSat").toPandas()
    expected = []
    for category, (column, skills) in domain.SKILL_CATALOGUES.items():
        answered = pdf[column].notna()
        for skill in skills:
            users = answered & pdf[column].fillna("").str.contains(skill, regex=False)
            u, o = pdf[users], pdf[~users]
            med_u = float(np.quantile(u[SV.PAY].dropna(), 0.5)) if u[SV.PAY].notna().any() else None
            med_o = float(np.quantile(o[SV.PAY].dropna(), 0.5)) if o[SV.PAY].notna().any() else None
            sat_u = float(u["JobSat"].mean()) if u["JobSat"].notna().any() else None
            sat_o = float(o["JobSat"].mean()) if o["JobSat"].notna().any() else None
            sd = None if sat_u is None or sat_o is None else sat_u - sat_o
            expected.append((
                category, skill, int(users.sum()),
                100.0 * users.sum() / answered.sum() if answered.sum() else 0.0,
                med_u, med_o, None if med_u is None or med_o is None else med_u - med_o,
                sat_u, sat_o, sd, bool(sd is not None and abs(sd) >= 0.2),
            ))
    assert_same_rows([tuple(r) for r in got], expected)


def test_range_table_checks_count_each_violation(spark):
    # Made-up range rows: a repeated key, disordered quartiles, a zero count and a role without fallback.
    cols = "role string, country string, exp_band string, ed_level string, " \
           "median_salary double, p25_salary double, p75_salary double, count bigint"
    ranges = spark.createDataFrame([
        ("a", "X", "0-2", "Other", 10.0, 5.0, 20.0, 40),
        ("a", "X", "0-2", "Other", 10.0, 5.0, 20.0, 40),
        ("a", "Y", "3-5", "Other", 10.0, 12.0, 20.0, 3),
        ("b", "X", "0-2", "Other", 10.0, 5.0, None, 0),
        ("c", "X", "0-2", "Other", 10.0, 5.0, 20.0, 50),
    ], cols)
    by_role = spark.createDataFrame([
        ("a", "All", "All", "All", 10.0, 5.0, 20.0, 83),
        ("c", "All", "All", "All", 30.0, 5.0, 20.0, 50),
    ], cols)
    got = {(r["table_name"], r["check"]): (r["violations"], r["passed"])
           for r in SV.range_table_checks(ranges, by_role).collect()}
    assert got == {
        ("salary_ranges", "unique_key"): (1, False),
        ("salary_ranges", "quartile_order"): (2, False),
        ("salary_ranges", "positive_count"): (1, False),
        ("salary_ranges", "low_sample"): (2, True),
        ("salary_ranges", "fallback_missing"): (1, False),
        ("salary_ranges_by_role", "unique_key"): (0, True),
        ("salary_ranges_by_role", "quartile_order"): (1, False),
        ("salary_ranges_by_role", "positive_count"): (0, True),
        ("salary_ranges_by_role", "low_sample"): (0, True),
    }
