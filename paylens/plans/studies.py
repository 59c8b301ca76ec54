"""End-to-end study runs: every stage of a study written to the stage store.

A run takes one fresh run id, so all of its outputs sit in
``<root>/<output_name>/run=<run_id>`` folders next to those of earlier runs.
Each stage after the first reads the stored output of the stage before it,
not the raw files, so a stage's lineage starts at files and a lost executor
only recomputes from the last stored table.  A rerun (after a stop, or in
full) writes a new run folder for every output and readers take the newest
complete one, so a rerun replaces every output and nothing is appended
twice.  The run returns one row per stored output with its row count, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.ml import evaluate as EV
from paylens.ml import features as FT
from paylens.plans import history as HI
from paylens.plans import models as MO
from paylens.plans import postings as PO
from paylens.plans import significance as SG
from paylens.plans import survey as SV
from paylens.sources.tables import StageStore, input_state, read_table

RUN_REPORT = "output_name string, rows bigint"


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, RUN_REPORT)


def run_postings_study(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Clean, enrich, test, encode, fit, rank features and save the model; one row per output."""
    store = store or StageStore(spark)
    counts: list[tuple[str, int]] = []

    clean = PO.clean_postings(PO.load_postings(spark, data_dir)).select(*PO.CLEAN_COLUMNS)
    clean = store.write_read("clean_postings", clean)
    counts.append(("clean_postings", clean.count()))

    bench = read_table(spark, data_dir, "wage_benchmark")
    enriched = store.write_read("enrich_postings", PO.enrich_postings(clean, bench).select(*PO.ENRICHED_COLUMNS))
    counts.append(("enrich_postings", enriched.count()))

    store.write("posting_hypothesis_tests", SG.hypothesis_suite(enriched), fmt="json")
    counts.append(("posting_hypothesis_tests", store.read("posting_hypothesis_tests", fmt="json").count()))

    vocab = FT.fit_posting_vocabulary(enriched)
    store.write("feature_names", vocab.table(spark).coalesce(1))
    features = store.write_read("encode_posting_features", MO.feature_table(enriched, vocab))
    counts.append(("encode_posting_features", features.count()))

    encoded = FT.encode_postings(enriched, vocab).withColumn("is_test", FT.split_flag(F.col("job_id"), MO.SEED))
    encoded = MO.spread_for_fitting(encoded, "job_id").persist()
    data = MO.PostingData(vocab, encoded.where(~F.col("is_test")), encoded.where(F.col("is_test")))
    fitted = MO.fit_regressors(data)
    comparison, _ = MO.compare_models(data, fitted)
    store.write("posting_salary_models", comparison, fmt="csv")
    counts.append(("posting_salary_models", store.read("posting_salary_models", fmt="csv").count()))

    importance = MO.importance_table(spark, vocab.names(),
                                     {"random_forest": fitted["random_forest"], "boosted": fitted["boosted"]})
    store.write("posting_feature_importance", importance, fmt="csv")
    counts.append(("posting_feature_importance", store.read("posting_feature_importance", fmt="csv").count()))

    boosted = fitted["boosted"]
    m = EV.regression_metrics(boosted.transform(data.test)).collect()[0]
    MO.persist_salary_model(spark, store.path(MO.MODEL_NAME), boosted, vocab, m["rmse"], m["r2"],
                            input_state(spark, data_dir, MO.MODEL_INPUTS))
    counts.append(("save_salary_model", 1))
    encoded.unpersist()
    return _report(spark, counts)


def run_survey_study(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Ingest the three sources, then build ranges, satisfaction and trend tables from the stored copies."""
    store = store or StageStore(spark)
    counts: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        stored = store.write_read(name, df)
        counts.append((name, stored.count()))
        return stored

    s25 = put("survey_2025_processed", SV.load_survey_2025(spark, data_dir))
    s23 = put("survey_2023_processed", SV.load_survey_2023(spark, data_dir))
    hist = put("salary_history_processed", HI.load_history(spark, data_dir).select(*HI.HISTORY_COLUMNS))

    profiles = SV.survey_profiles(s25)
    put("salary_ranges", SV.salary_ranges(profiles))
    put("salary_ranges_by_role", SV.salary_ranges_by_role(profiles))
    put("job_satisfaction_summary", SV.satisfaction_by_role(s25).drop("__median"))
    put("ai_usage_satisfaction", SV.satisfaction_by(s25, "AISelect", "ai_usage"))
    put("remote_satisfaction", SV.satisfaction_by(s25, "RemoteWork", "remote_work"))
    put("ai_trust_summary", SV.ai_trust_summary(s23))
    put("salary_trends", HI.title_trends(hist))
    put("remote_trend", HI.remote_trend(hist))
    put("company_size_trend", HI.company_size_trend(hist))
    put("overall_salary_trend", HI.overall_trend(hist))
    return _report(spark, counts)


def postings_study_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_postings_study(spark, data_dir)


def survey_study_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_survey_study(spark, data_dir)
