"""Hypothesis tests on the enriched adverts.

Rank tests take their midranks from one distributed pass over per-value counts
(:mod:`paylens.operators.quantiles`), never from a single-partition window;
the t tests are one aggregate of moments.  Only the p-value of each already
aggregated row goes through a small vectorised Python function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import domain
from paylens.operators import stats as ST
from paylens.operators import summaries as S
from paylens.operators.quantiles import attach_row, quantiles
from paylens.plans.postings import SALARY, load_enriched
from paylens.sources.tables import StageStore

RESULT_COLUMNS = [
    ("test", T.StringType()), ("statistic", T.DoubleType()), ("p_value", T.DoubleType()),
    ("significant", T.BooleanType()), ("n_1", T.LongType()), ("n_2", T.LongType()), ("n_3", T.LongType()),
    ("median_1", T.DoubleType()), ("median_2", T.DoubleType()), ("median_3", T.DoubleType()),
    ("mean_gap", T.DoubleType()),
]


def _shape(df: DataFrame) -> DataFrame:
    cols = []
    for name, dtype in RESULT_COLUMNS:
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def _medians_by_sample(df: DataFrame, sample: str, levels: list) -> DataFrame:
    """One row: median_i of ``SALARY`` for each sample level i (1-based)."""
    q = quantiles(df.where(F.col(sample).isin(*levels)), [sample], SALARY, {"__m": 0.5}, count_name=None)
    return q.agg(*[F.max(F.when(F.col(sample) == lvl, F.col("__m"))).alias(f"median_{i}")
                   for i, lvl in enumerate(levels, start=1)])


def _two_sample(enriched: DataFrame, name: str, sample) -> DataFrame:
    tagged = enriched.withColumn("__sample", sample)
    test = ST.mann_whitney(tagged, SALARY, "__sample").withColumnRenamed("u_statistic", "statistic")
    out = attach_row(test, _medians_by_sample(tagged, "__sample", [1, 2]), how="inner")
    return _shape(out.withColumn("test", F.lit(name)).withColumn("significant", ST.significant(F.col("p_value"))))


def hypothesis_suite(enriched: DataFrame) -> DataFrame:
    """Four tests: remote vs on-site, python vs not (Mann-Whitney), gap vs 0 (t), seniority (Kruskal-Wallis)."""
    remote = F.when(F.col("job_work_from_home"), 1).when(~F.col("job_work_from_home"), 2)
    python = F.when(F.coalesce(F.array_contains("skills_list", "python"), F.lit(False)), 1).otherwise(2)
    h1 = _two_sample(enriched, "H1_remote_vs_onsite", remote)
    h2 = _two_sample(enriched, "H2_python_premium", python)
    t = ST.t_test_one_sample(enriched, "salary_gap", 0.0)
    h3 = _shape(t.select(
        F.lit("H3_advertised_vs_bls").alias("test"), F.col("t_statistic").alias("statistic"), "p_value",
        ST.significant(F.col("p_value")).alias("significant"), F.col("n").alias("n_1"),
        F.col("mean").alias("mean_gap"),
    ))
    levels = list(domain.SENIORITY_LEVELS)
    kw = ST.kruskal_wallis(enriched, SALARY, "seniority", levels)
    kw = attach_row(kw, _medians_by_sample(enriched, "seniority", levels), how="inner")
    h4 = _shape(kw.withColumn("test", F.lit("H4_seniority_levels")).withColumn(
        "significant", ST.significant(F.col("p_value"))))
    return h1.unionByName(h2).unionByName(h3).unionByName(h4)


def skill_premium_tests(enriched: DataFrame, k: int = 20) -> DataFrame:
    """Per top-k skill: Mann-Whitney of adverts naming it against all others, with both medians."""
    top = S.top_tokens(enriched, "skills_list", k, name="skill").select("skill")
    test = ST.mann_whitney_membership(enriched, SALARY, F.col("skills_list"), top, group="skill")
    med = S.members_versus_rest(enriched, SALARY, F.col("skills_list"), top, group="skill")
    out = test.join(med.select("skill", "median_members", "median_rest"), "skill")
    return out.select(
        "skill", F.col("n_1").alias("n_with"), F.col("n_2").alias("n_without"),
        F.col("median_members").alias("median_with"), F.col("median_rest").alias("median_without"),
        (F.col("median_members") - F.col("median_rest")).alias("diff"), "u_statistic", "p_value",
        ST.significant(F.col("p_value")).alias("significant"),
    )


def gap_tests_by_title(enriched: DataFrame) -> DataFrame:
    """Per title: one-sample t test of salary_gap against 0."""
    rows = enriched.where(F.col("salary_gap").isNotNull())
    t = ST.t_test_one_sample(rows, "salary_gap", 0.0, keys=["job_title_short"])
    return t.select(
        "job_title_short", F.col("n").cast("long"), F.col("mean").alias("mean_gap"), "t_statistic", "p_value",
        ST.significant(F.col("p_value")).alias("significant"),
    )


TEST_COLUMNS = ["salary_year_avg", "job_work_from_home", "skills_list", "salary_gap", "seniority"]


def stored_test_input(spark: SparkSession, data_dir: str, store: StageStore) -> DataFrame:
    """The enriched adverts, narrowed to the tested columns and written once.

    The rank tests make many passes (per-value counts, bucketed ranks and
    medians for each test); reading a stored narrow table in each pass is
    cheaper than rescanning and re-joining the raw tables, and it cuts the
    lineage a lost executor would otherwise recompute.
    """
    return store.write_read("test_input", load_enriched(spark, data_dir).select(*TEST_COLUMNS))


def posting_hypothesis_tests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four tests and store them as one JSON record per test."""
    store = StageStore(spark)
    suite = hypothesis_suite(stored_test_input(spark, data_dir, store))
    store.write("hypothesis_results", suite, fmt="json")
    return _shape(store.read("hypothesis_results", fmt="json", schema=T.StructType(
        [T.StructField(n, t) for n, t in RESULT_COLUMNS])))


def skill_premium_rank_tests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_premium_tests(stored_test_input(spark, data_dir, StageStore(spark)))


def benchmark_gap_tests_by_title_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_tests_by_title(load_enriched(spark, data_dir))
