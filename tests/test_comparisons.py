"""Comparisons of survey years, employers and advert traits against brute-force versions."""

from __future__ import annotations

import os
from statistics import fmean, median

import pytest

from paylens.plans import comparisons as CP
from paylens.plans.postings import load_clean, load_postings
from paylens.plans.survey import load_survey_2023, load_survey_2025

ADVERT = ("company_name string, job_title_short string, job_country string, seniority string, "
          "job_work_from_home boolean, salary_year_avg double, skills_list array<string>")


def ratio(a, b):
    return None if a is None or not b else a / b


def mean(values):
    return fmean(values) if values else None


def rows_of(df):
    return [tuple(row) for row in df.collect()]


def expected_premiums(adverts):
    traits = {("remote", "remote")} | {("skill", s) for a in adverts for s in a.skills_list or []}
    cell = lambda a: (a.job_title_short, a.job_country, a.seniority)
    for kind, value in traits:
        if kind == "remote":
            having = [a for a in adverts if a.job_work_from_home is True]
            others = [a for a in adverts if a.job_work_from_home is False]
        else:
            having = [a for a in adverts if value in (a.skills_list or [])]
            others = [a for a in adverts if value not in (a.skills_list or [])]
        peers = {}
        for a in others:
            peers.setdefault(cell(a), []).append(a.salary_year_avg)
        matched = [a for a in having if cell(a) in peers]
        pay = lambda group: mean([a.salary_year_avg for a in group])
        yield (kind, value, len(having), ratio(pay(having), pay(others)), len(matched),
               ratio(pay(matched), mean([fmean(peers[cell(a)]) for a in matched])))


def expected_employers(raw, clean):
    market = {}
    for a in clean:
        market.setdefault(a.job_title_short, []).append(a.salary_year_avg)
    market = {title: median(pay) for title, pay in market.items()}
    for name in {a.company_name for a in raw} - {None}:
        own = [a for a in raw if a.company_name == name]
        flags = [float(a.job_work_from_home) for a in own if a.job_work_from_home is not None]
        paid = [a for a in clean if a.company_name == name]
        ratios = [a.salary_year_avg / market[a.job_title_short] for a in paid
                  if a.job_title_short is not None and market[a.job_title_short]]
        yield (name, len(own), mean(flags), len(paid), median(a.salary_year_avg for a in paid) if paid else None,
               median(ratios) if ratios else None)


def expected_years(by_year):
    found, totals = {}, {}
    for year, people in by_year.items():
        for p in people:
            role = (p.DevType or "").split(";")[0].strip()
            given = {"role": {role}, "country": {p.Country}, "language": set((p.LanguageHaveWorkedWith or "").split(";"))}
            for dimension, answers in given.items():
                answers -= {None, ""}
                totals[dimension, year] = totals.get((dimension, year), 0) + bool(answers)
                for answer in answers:
                    found.setdefault((dimension, answer), {}).setdefault(year, []).append(p.CompUSD)
    for (dimension, answer), pay in found.items():
        row, medians = [dimension, answer], []
        for year in (2023, 2025):
            own = pay.get(year, [])
            medians.append(median(own) if own else None)
            row += [len(own), len(own) / totals[dimension, year] if own else 0.0, medians[-1]]
        yield (*row, ratio(medians[1], medians[0]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_comparisons_match_brute_force(spark, data_root, same_rows, folder):
    path = os.path.join(data_root, folder)
    raw, clean = load_postings(spark, path).collect(), load_clean(spark, path).collect()
    same_rows(rows_of(CP.like_for_like_premiums_query(spark, path)), list(expected_premiums(clean)))
    same_rows(rows_of(CP.employer_pay_profiles_query(spark, path)), list(expected_employers(raw, clean)))
    surveys = {2023: load_survey_2023(spark, path).collect(), 2025: load_survey_2025(spark, path).collect()}
    same_rows(rows_of(CP.survey_year_comparison_query(spark, path)), list(expected_years(surveys)))


def test_premiums_of_odd_adverts(spark, same_rows):
    # Made-up adverts: unpaid peers, cells without a counterpart, NULL cells, flags and skill lists.
    adverts = spark.createDataFrame([
        ("a", "Analyst", "X", "Mid", True, 30.3, ["sql", "sql"]),
        ("a", "Analyst", "X", "Mid", False, 0.0, []),
        ("b", "Analyst", "X", "Mid", None, 10.1, ["sql"]),
        ("b", None, None, None, True, 50.0, ["r"]),
        (None, None, None, None, False, 25.0, None),
        ("c", "Engineer", "X", "Mid", True, 70.0, [""]),
    ], ADVERT)
    same_rows(rows_of(CP.like_for_like_premiums(adverts)), list(expected_premiums(adverts.collect())))
    same_rows(rows_of(CP.employer_pay_profiles(adverts, adverts)), list(expected_employers(adverts.collect(), adverts.collect())))
    nothing = adverts.where("false")
    assert rows_of(CP.like_for_like_premiums(nothing)) == [("remote", "remote", 0, None, 0, None)]
    assert rows_of(CP.employer_pay_profiles(nothing, nothing)) == []
