"""The yearly salary-history study: stage table, value counts and full-time trends.

The history holds one row per self-reported salary; repeated rows are real
reports and are counted.  Every trend groups by ``work_year`` (a handful of
keys), so each is a partial aggregate per task and a tiny final merge; the
quantiles are exact and split hot years across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import domain
from paylens.functions import columns as C
from paylens.operators import summaries as S
from paylens.operators.quantiles import quantiles
from paylens.sources import schemas
from paylens.sources.tables import StageStore, read_table

USD = "salary_in_usd"
HISTORY_COLUMNS = [f.name for f in schemas.SALARY_HISTORY.fields]


def full_time(history: DataFrame) -> DataFrame:
    return history.where(F.col("employment_type") == "FT")


def yearly_median_all_types(history: DataFrame) -> DataFrame:
    """Median USD salary and record count per year, every employment type included."""
    q = quantiles(history, ["work_year"], USD, {"median_salary": 0.5}, count_name=None)
    counts = history.groupBy("work_year").agg(F.count(F.lit(1)).cast("long").alias("records"))
    return counts.join(q, "work_year", "left").select("work_year", "median_salary", "records")


def history_value_counts(history: DataFrame, k: int = 15) -> DataFrame:
    """Every experience level and the k commonest job titles, with record counts."""
    levels = S.frequencies(history, "experience_level", "records").select(
        F.lit("experience_level").alias("question"), F.col("experience_level").alias("value"), "records")
    titles = S.top_k(S.frequencies(history, "job_title", "records"), k, "records", "job_title").select(
        F.lit("job_title").alias("question"), F.col("job_title").alias("value"), "records")
    return levels.unionByName(titles).withColumn("records", F.col("records").cast("long"))


def overall_trend(history: DataFrame) -> DataFrame:
    """Full-time yearly median and quartiles of USD salary, with the record count."""
    q = quantiles(full_time(history), ["work_year"], USD, {"median": 0.5, "p25": 0.25, "p75": 0.75},
                  count_name=None)
    counts = full_time(history).groupBy("work_year").agg(F.count(F.lit(1)).cast("long").alias("count"))
    return counts.join(q, "work_year", "left").select("work_year", "median", "p25", "p75", "count")


def title_trends(history: DataFrame, k: int = 10) -> DataFrame:
    """Full-time yearly median USD salary for the k titles with most full-time rows over all years."""
    ft = full_time(history)
    top = S.keep_top_categories(ft, "job_title", k)
    return quantiles(top, ["work_year", "job_title"], USD, {"median_salary": 0.5}, count_name=None)


def supported_title_trends(trends: DataFrame, min_years: int = 3) -> DataFrame:
    """Title trend rows of titles with at least ``min_years`` yearly points."""
    years = trends.groupBy("job_title").agg(F.count_distinct("work_year").alias("years"))
    return trends.join(years.where(F.col("years") >= min_years), "job_title").select(
        "work_year", "job_title", "median_salary", F.col("years").cast("long"))


def remote_trend(history: DataFrame) -> DataFrame:
    """Mean remote ratio of full-time records per year."""
    return full_time(history).groupBy("work_year").agg(F.avg("remote_ratio").alias("avg_remote_ratio"))


def remote_mix(history: DataFrame) -> DataFrame:
    """Full-time records per year and remote ratio, the year's total and the percent share."""
    rows = full_time(history).where(F.col("remote_ratio").isNotNull())
    mix = S.share_within(rows, ["work_year"], "remote_ratio")
    return mix.select("work_year", "remote_ratio", F.col("count").cast("long"), F.col("total").cast("long"), "pct")


def company_size_trend(history: DataFrame) -> DataFrame:
    """Full-time yearly median USD salary per company size."""
    rows = full_time(history).where(F.col("company_size").isNotNull())
    return quantiles(rows, ["work_year", "company_size"], USD, {"median_salary": 0.5}, count_name=None)


def company_size_wide(trend: DataFrame) -> DataFrame:
    """Year by size table of median salary in thousands of USD, one decimal (S, M, L only)."""
    thousands = trend.withColumn("__k", C.round_even("median_salary", 1, unit=1000.0))
    wide = S.pivot_wide(thousands, ["work_year"], "company_size", "__k", domain.COMPANY_SIZE_COLUMNS)
    return wide.select("work_year", *domain.COMPANY_SIZE_COLUMNS.values())


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salary_history")


def ingest_salary_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("salary_history_processed", load_history(spark, data_dir).select(
        *HISTORY_COLUMNS))


def history_yearly_median_all_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_median_all_types(load_history(spark, data_dir))


def history_value_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_value_counts(load_history(spark, data_dir))


def overall_salary_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("overall_salary_trend", overall_trend(load_history(spark, data_dir)))


def title_salary_trends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("salary_trends", title_trends(load_history(spark, data_dir)))


def supported_title_trends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return supported_title_trends(title_trends(load_history(spark, data_dir)))


def remote_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("remote_trend", remote_trend(load_history(spark, data_dir)))


def remote_mix_by_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote_mix(load_history(spark, data_dir))


def company_size_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("company_size_trend", company_size_trend(load_history(spark, data_dir)))


def company_size_trend_wide_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_size_wide(company_size_trend(load_history(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables as views under their names)
# ---------------------------------------------------------------------------

OVERALL_TREND_SQL = """
SELECT work_year, quantile_cont(salary_in_usd, 0.5) AS median, quantile_cont(salary_in_usd, 0.25) AS p25,
       quantile_cont(salary_in_usd, 0.75) AS p75, count(*) AS count
FROM salary_history WHERE employment_type = 'FT' GROUP BY work_year
"""

YEARLY_MEDIAN_ALL_TYPES_SQL = """
SELECT work_year, quantile_cont(salary_in_usd, 0.5) AS median_salary, count(*) AS records
FROM salary_history GROUP BY work_year
"""

REMOTE_TREND_SQL = """
SELECT work_year, avg(remote_ratio) AS avg_remote_ratio
FROM salary_history WHERE employment_type = 'FT' GROUP BY work_year
"""

REMOTE_MIX_SQL = """
WITH c AS (
    SELECT work_year, remote_ratio, count(*) AS count FROM salary_history
    WHERE employment_type = 'FT' AND remote_ratio IS NOT NULL GROUP BY 1, 2
)
SELECT work_year, remote_ratio, count, CAST(sum(count) OVER (PARTITION BY work_year) AS BIGINT) AS total,
       100.0 * count / sum(count) OVER (PARTITION BY work_year) AS pct
FROM c
"""

COMPANY_SIZE_TREND_SQL = """
SELECT work_year, company_size, quantile_cont(salary_in_usd, 0.5) AS median_salary
FROM salary_history WHERE employment_type = 'FT' AND company_size IS NOT NULL GROUP BY 1, 2
"""

TITLE_TRENDS_SQL = """
WITH ft AS (SELECT * FROM salary_history WHERE employment_type = 'FT'),
top AS (
    SELECT job_title FROM ft WHERE job_title IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, job_title LIMIT 10
)
SELECT work_year, job_title, quantile_cont(salary_in_usd, 0.5) AS median_salary
FROM ft WHERE job_title IN (SELECT job_title FROM top) GROUP BY 1, 2
"""

HISTORY_VALUE_COUNTS_SQL = """
SELECT 'experience_level' AS question, experience_level AS value, count(*) AS records
FROM salary_history WHERE experience_level IS NOT NULL GROUP BY 2
UNION ALL
SELECT * FROM (
    SELECT 'job_title', job_title, count(*) AS records FROM salary_history WHERE job_title IS NOT NULL
    GROUP BY 2 ORDER BY records DESC, job_title LIMIT 15
)
"""

SUPPORTED_TITLE_TRENDS_SQL = """
WITH t AS (""" + TITLE_TRENDS_SQL + """), y AS (
    SELECT job_title, count(DISTINCT work_year) AS years FROM t GROUP BY 1
)
SELECT t.work_year, t.job_title, t.median_salary, y.years
FROM t JOIN y USING (job_title) WHERE y.years >= 3
"""

COMPANY_SIZE_TREND_WIDE_SQL = """
WITH t AS (""" + COMPANY_SIZE_TREND_SQL + """)
SELECT work_year,
       round_even(max(CASE WHEN company_size = 'S' THEN median_salary END) / 1000, 1) AS small,
       round_even(max(CASE WHEN company_size = 'M' THEN median_salary END) / 1000, 1) AS medium,
       round_even(max(CASE WHEN company_size = 'L' THEN median_salary END) / 1000, 1) AS large
FROM t GROUP BY 1
"""
