"""Each query with a reference SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from paylens.plans import history, lookups, postings, survey

CASES = {
    "monthly_posting_volume": (postings.monthly_posting_volume_query, postings.MONTHLY_VOLUME_SQL),
    "posting_salary_summary": (postings.posting_salary_summary_query, postings.SALARY_SUMMARY_SQL),
    "posting_attrition": (postings.posting_attrition_query, postings.ATTRITION_SQL),
    "pay_by_role": (postings.pay_by_role_query, postings.PAY_BY_ROLE_SQL),
    "wage_benchmark_typed": (postings.wage_benchmark_typed_query, postings.TYPED_BENCHMARK_SQL),
    "overall_salary_trend": (history.overall_salary_trend_query, history.OVERALL_TREND_SQL),
    "history_yearly_median_all_types": (history.history_yearly_median_all_types_query,
                                        history.YEARLY_MEDIAN_ALL_TYPES_SQL),
    "remote_trend": (history.remote_trend_query, history.REMOTE_TREND_SQL),
    "remote_mix_by_year": (history.remote_mix_by_year_query, history.REMOTE_MIX_SQL),
    "company_size_trend": (history.company_size_trend_query, history.COMPANY_SIZE_TREND_SQL),
    "title_salary_trends": (history.title_salary_trends_query, history.TITLE_TRENDS_SQL),
    "history_value_counts": (history.history_value_counts_query, history.HISTORY_VALUE_COUNTS_SQL),
    "ingest_survey_2025": (survey.ingest_survey_2025_query, survey.CLEAN_SURVEY_2025_SQL),
    "ingest_survey_2023": (survey.ingest_survey_2023_query, survey.CLEAN_SURVEY_2023_SQL),
    "satisfaction_by_pay_band": (survey.satisfaction_by_pay_band_query, survey.PAY_BAND_SATISFACTION_SQL),
    "ai_trust_summary": (survey.ai_trust_summary_query, survey.AI_TRUST_SQL),
    "remote_satisfaction": (survey.remote_satisfaction_query, survey.REMOTE_SATISFACTION_SQL),
    "satisfaction_by_role": (survey.satisfaction_by_role_query, survey.SATISFACTION_BY_ROLE_SQL),
    "satisfaction_role_ranking": (survey.satisfaction_role_ranking_query, survey.SATISFACTION_ROLE_RANKING_SQL),
    "satisfaction_by_country": (survey.satisfaction_by_country_query, survey.SATISFACTION_BY_COUNTRY_SQL),
    "pay_satisfaction_correlation": (survey.pay_satisfaction_correlation_query,
                                     survey.PAY_SATISFACTION_CORRELATION_SQL),
    "best_paid_survey_roles": (survey.best_paid_survey_roles_query, survey.BEST_PAID_ROLES_SQL),
    "supported_title_trends": (history.supported_title_trends_query, history.SUPPORTED_TITLE_TRENDS_SQL),
    "company_size_trend_wide": (history.company_size_trend_wide_query, history.COMPANY_SIZE_TREND_WIDE_SQL),
    "pay_by_country": (postings.pay_by_country_query, postings.PAY_BY_COUNTRY_SQL),
    "top_paying_countries": (postings.top_paying_countries_query, postings.TOP_PAYING_COUNTRIES_SQL),
    "pay_by_seniority": (postings.pay_by_seniority_query, postings.PAY_BY_SENIORITY_SQL),
    "benchmark_gap_by_title_seniority": (postings.benchmark_gap_by_title_seniority_query,
                                         postings.GAP_BY_TITLE_SENIORITY_SQL),
    "pay_by_work_type": (postings.pay_by_work_type_query, postings.PAY_BY_WORK_TYPE_SQL),
    "top_survey_languages": (survey.top_survey_languages_query, survey.TOP_LANGUAGES_SQL),
    "role_box_stats": (postings.role_box_stats_query, postings.ROLE_BOX_STATS_SQL),
    "salary_histogram": (postings.salary_histogram_query, postings.SALARY_HISTOGRAM_SQL),
    "salary_gap_histogram": (postings.salary_gap_histogram_query, postings.GAP_HISTOGRAM_SQL),
    "posting_facet_values": (postings.posting_facet_values_query, postings.FACET_VALUES_SQL),
    "filtered_posting_count": (postings.filtered_posting_count_query, postings.UNFILTERED_POSTING_COUNT_SQL),
    "survey_value_counts": (survey.survey_value_counts_query, survey.SURVEY_VALUE_COUNTS_SQL),
    "survey_profiles": (survey.survey_profiles_query, survey.SURVEY_PROFILES_SQL),
    "salary_ranges": (survey.salary_ranges_query, survey.SALARY_RANGES_SQL),
    "salary_ranges_by_role": (survey.salary_ranges_by_role_query, survey.SALARY_RANGES_BY_ROLE_SQL),
    "survey_profile_distribution": (survey.survey_profile_distribution_query, survey.PROFILE_DISTRIBUTION_SQL),
    "survey_flag_premiums": (lookups.survey_flag_premiums_query, survey.SURVEY_FLAG_PREMIUMS_SQL),
    "survey_pay_histograms": (survey.survey_pay_histograms_query, survey.SURVEY_PAY_HISTOGRAMS_SQL),
    "career_role_satisfaction": (lookups.career_role_satisfaction_query, lookups.CAREER_ROLE_SATISFACTION_SQL),
    "range_key_coverage": (lookups.range_key_coverage_query, lookups.RANGE_KEY_COVERAGE_SQL),
}

TABLES = ("postings", "wage_benchmark", "currency_rates", "survey_2025", "survey_2023", "salary_history",
          "salary_requests", "pay_profiles")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, same_rows, folder, name):
    query, sql = CASES[name]
    path = os.path.join(data_root, folder)
    df = query(spark, path)
    con = duck(path)
    rel = con.sql(sql)
    expected_cols = rel.columns
    assert sorted(df.columns) == sorted(expected_cols), (df.columns, expected_cols)
    actual = [tuple(r[c] for c in expected_cols) for r in df.collect()]
    same_rows(actual, rel.fetchall())
