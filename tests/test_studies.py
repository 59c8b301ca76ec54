"""Study runs: one stored output per stage, counts equal to the stand-alone queries, reruns replace."""

from __future__ import annotations

import os
import tempfile

from paylens.plans import history, models, postings, significance, studies, survey
from paylens.sources.tables import StageStore


def _store(spark):
    return StageStore(spark, root=tempfile.mkdtemp(prefix="study-"))


def test_survey_study_counts_match_queries(spark, data_root):
    folder = os.path.join(data_root, "odd")
    store = _store(spark)
    report = dict(studies.run_survey_study(spark, folder, store).collect())
    expected = {
        "survey_2025_processed": survey.ingest_survey_2025_query,
        "survey_2023_processed": survey.ingest_survey_2023_query,
        "salary_history_processed": history.ingest_salary_history_query,
        "salary_ranges": survey.salary_ranges_query,
        "salary_ranges_by_role": survey.salary_ranges_by_role_query,
        "job_satisfaction_summary": survey.satisfaction_by_role_query,
        "ai_usage_satisfaction": survey.ai_usage_satisfaction_query,
        "remote_satisfaction": survey.remote_satisfaction_query,
        "ai_trust_summary": survey.ai_trust_summary_query,
        "salary_trends": history.title_salary_trends_query,
        "remote_trend": history.remote_trend_query,
        "company_size_trend": history.company_size_trend_query,
        "overall_salary_trend": history.overall_salary_trend_query,
    }
    assert set(report) == set(expected)
    for name, query in expected.items():
        assert report[name] == query(spark, folder).count(), name
    # A rerun writes a new run of every output; the newest run holds the same rows.
    rerun = StageStore(spark, root=store.root)
    assert dict(studies.run_survey_study(spark, folder, rerun).collect()) == report
    for name in expected:
        newest = store.latest_run(name)
        assert newest.endswith(f"run={rerun.run_id}")
        assert spark.read.parquet(newest).count() == report[name]


def test_postings_study_counts_match_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = _store(spark)
    report = studies.run_postings_study(spark, folder, store).collect()
    assert [r["output_name"] for r in report] == [
        "clean_postings", "enrich_postings", "posting_hypothesis_tests", "encode_posting_features",
        "posting_salary_models", "posting_feature_importance", "save_salary_model"]
    got = dict(report)
    assert got["clean_postings"] == postings.clean_postings_query(spark, folder).count()
    assert got["enrich_postings"] == postings.enrich_postings_query(spark, folder).count()
    assert got["posting_hypothesis_tests"] == significance.posting_hypothesis_tests_query(spark, folder).count()
    assert got["encode_posting_features"] == models.encode_posting_features_query(spark, folder).count()
    assert got["posting_salary_models"] == 3
    assert got["posting_feature_importance"] == models.posting_feature_importance_query(spark, folder).count()
    assert got["save_salary_model"] == 1
    saved = store.latest_run("save_salary_model")
    assert saved is not None and saved.endswith(f"run={store.run_id}")
    assert os.path.isdir(saved.removeprefix("file:") + "/model")
