"""The developer-survey study: ingest, profiles, salary ranges and satisfaction.

Each ``*_query(spark, data_dir)`` reads the raw tables of a data folder and
returns a DataFrame; the plain functions take and return DataFrames.  Ingest is
shuffle-free (a broadcast of the fixed 24-row rate table at most); every
summary below it is one or two aggregation pipelines whose quantiles come from
:mod:`paylens.operators.quantiles`, so a role or country holding a large share
of respondents never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import domain
from paylens.functions import columns as C
from paylens.operators import summaries as S
from paylens.operators.quantiles import attach_row, quantiles
from paylens.sources import schemas
from paylens.sources.tables import StageStore, file_columns, read_csv, read_table

PAY = "CompUSD"
ROLE = "primary_role"
S25_COLUMNS = [f.name for f in schemas.SURVEY_2025.fields] + ["rate", PAY]
S23_COLUMNS = [
    "ResponseId", "Employment", "RemoteWork", "EdLevel", "YearsCode", "WorkExp", "DevType", "Country", "Currency",
    "CompTotal", PAY, "LanguageHaveWorkedWith", "AISelect", "AIBen",
]
PROFILE_COLUMNS = [
    "ResponseId", ROLE, "Country", "country_grp", "WorkExp", "exp_band", "EdLevel", "ed_ord", "ed_level", PAY,
    "JobSat", "LanguageHaveWorkedWith",
]
RANGE_KEYS = ["role", "country", "exp_band", "ed_level"]
RANGE_COLUMNS = [*RANGE_KEYS, "median_salary", "p25_salary", "p75_salary", "count"]


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------


def _valid_pay(df: DataFrame) -> DataFrame:
    pay = F.col(PAY)
    return df.where(
        pay.isNotNull() & ~F.isnan(pay) & F.col("WorkExp").isNotNull() & F.col("DevType").isNotNull()
        & pay.between(domain.SURVEY_PAY_MIN, domain.SURVEY_PAY_MAX)
    )


def clean_survey_2025(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Respondents answering exactly 'Employed', pay converted to USD, valid pay, experience and role.

    The rate table is a fixed list of currencies (one row each), so it is
    broadcast; an unknown currency gets a NULL rate and drops out with its pay.
    """
    employed = raw.where(F.col("Employment") == "Employed")
    rate_tbl = rates.select(F.col("currency").alias("__cur"), F.col("usd_per_unit").alias("rate"))
    joined = employed.join(F.broadcast(rate_tbl), F.col("Currency") == F.col("__cur"), "left").drop("__cur")
    return _valid_pay(joined.withColumn(PAY, F.col("CompTotal") * F.col("rate"))).select(*S25_COLUMNS)


def clean_survey_2023(raw: DataFrame) -> DataFrame:
    """Respondents with any employed answer (substring, case-sensitive); pay is already in USD."""
    employed = raw.where(F.coalesce(F.col("Employment").contains("Employed"), F.lit(False)))
    return _valid_pay(employed.withColumnRenamed("ConvertedCompYearly", PAY)).select(*S23_COLUMNS)


def load_survey_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_survey_2025(read_table(spark, data_dir, "survey_2025"), read_table(spark, data_dir, "currency_rates"))


def survey_2025_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 2025 survey from the CSV files in which it is published, typed like the survey table."""
    return read_csv(spark, path, schemas.SURVEY_2025, multi_line=True)


def load_survey_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_survey_2023(read_table(spark, data_dir, "survey_2023"))


# ---------------------------------------------------------------------------
# Raw-source overviews
# ---------------------------------------------------------------------------

PROFILE_2025 = ["DevType", "LanguageHaveWorkedWith", "WorkExp", "EdLevel", "Country", "Employment", "RemoteWork",
                "CompTotal", "Currency", "JobSat", "AISelect"]
PROFILE_2023 = ["DevType", "LanguageHaveWorkedWith", "WorkExp", "EdLevel", "Country", "Employment", "RemoteWork",
                "ConvertedCompYearly", "AIBen", "AISelect"]


def survey_column_profile(s25: DataFrame, s23: DataFrame) -> DataFrame:
    """Missing-value profile of the key columns of both raw surveys, one row per (source, column)."""
    parts = []
    for source, df, cols in (("2025", s25, PROFILE_2025), ("2023", s23, PROFILE_2023)):
        parts.append(S.profile(df, cols).select(F.lit(source).alias("source"), "column_name", "present", "rows",
                                                "missing", "pct_missing"))
    return parts[0].unionByName(parts[1])


def survey_value_counts(s25: DataFrame) -> DataFrame:
    """Answer frequencies: every Employment answer, the 10 commonest currencies, every JobSat value."""
    emp = S.frequencies(s25, "Employment", "respondents").select(
        F.lit("Employment").alias("question"), F.col("Employment").alias("answer"), "respondents")
    cur = S.top_k(S.frequencies(s25, "Currency", "respondents"), 10, "respondents", "Currency").select(
        F.lit("Currency").alias("question"), F.col("Currency").alias("answer"), "respondents")
    sat = S.frequencies(s25.where(~F.isnan("JobSat")), "JobSat", "respondents").select(
        F.lit("JobSat").alias("question"), F.format_string("%.1f", F.col("JobSat")).alias("answer"), "respondents")
    return emp.unionByName(cur).unionByName(sat).withColumn("respondents", F.col("respondents").cast("long"))


def survey_pay_histograms(s25: DataFrame, s23: DataFrame, history: DataFrame, bins: int = 40) -> DataFrame:
    """Forty-bin pay histograms in thousands of USD per source: both cleaned surveys and full-time history."""
    pay = (
        s25.select(F.lit("so2025").alias("source"), (F.col(PAY) / 1000).alias("__k"))
        .unionByName(s23.select(F.lit("so2023").alias("source"), (F.col(PAY) / 1000).alias("__k")))
        .unionByName(
            history.where(F.col("employment_type") == "FT").select(
                F.lit("history").alias("source"), (F.col("salary_in_usd") / 1000).alias("__k"))
        )
    )
    hist = S.histogram(pay, "__k", bins, keys=["source"])
    return hist.select("source", "bin", "bin_low", "bin_high", "count")


def best_paid_roles(s25: DataFrame, min_respondents: int = 20, k: int = 15) -> DataFrame:
    """The k primary roles with the highest median USD pay among roles with enough respondents."""
    roles = s25.withColumn(ROLE, C.first_token("DevType"))
    med = quantiles(roles.where(F.col(ROLE).isNotNull()), [ROLE], PAY, {"median_salary": 0.5},
                    count_name="respondents")
    kept = med.where(F.col("respondents") >= min_respondents)
    top = S.top_k(kept, k, "median_salary", ROLE)
    return top.select(ROLE, F.col("respondents").cast("long"), "median_salary", F.col("rank").cast("int"))


def top_languages(s25: DataFrame, k: int = 30) -> DataFrame:
    """The k most used languages (each listed item counts), ties by item ascending."""
    items = s25.where(F.col("LanguageHaveWorkedWith").isNotNull()).select(
        C.split_tokens("LanguageHaveWorkedWith").alias("__langs"))
    top = S.top_tokens(items, "__langs", k, name="language", count="users")
    return top.select(F.col("rank").cast("int"), "language", F.col("users").cast("long"))


# ---------------------------------------------------------------------------
# Modelling profiles and salary ranges
# ---------------------------------------------------------------------------


def survey_profiles(s25: DataFrame, roles: int = 15, countries: int = 20) -> DataFrame:
    """Profiles of the respondents in the top roles: education and experience bands, grouped country.

    The top roles are chosen first; the country groups are then counted over
    the kept rows.  Both top lists are at most ``roles`` / ``countries`` rows,
    so they are broadcast.
    """
    with_role = s25.withColumn(ROLE, C.first_token("DevType"))
    kept = S.keep_top_categories(with_role, ROLE, roles)
    banded = kept.withColumns(
        {
            "ed_ord": C.education_ordinal("EdLevel"),
            "ed_level": C.simplify_ed("EdLevel"),
            "exp_band": C.exp_band("WorkExp"),
        }
    )
    return S.lump_rare(banded, "Country", countries, "country_grp").select(*PROFILE_COLUMNS)


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_profiles(load_survey_2025(spark, data_dir))


def profile_distribution(profiles: DataFrame) -> DataFrame:
    """Respondents per experience band, education level and country group."""
    stacked = profiles.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                      for d in ("exp_band", "ed_level", "country_grp")])
        ).alias("__e")
    ).select("__e.*")
    return stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("long").alias("respondents"))


_RANGE_PROBS = {"median_salary": 0.5, "p25_salary": 0.25, "p75_salary": 0.75}


def _bucket_frame(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        F.col(ROLE).alias("role"), F.col("country_grp").alias("country"), "exp_band", "ed_level", PAY)


def _rounded_ranges(q: DataFrame) -> DataFrame:
    return q.select(
        *RANGE_KEYS,
        *[C.round_even(c, 0).alias(c) for c in ("median_salary", "p25_salary", "p75_salary")],
        F.col("count").cast("long"),
    )


def salary_ranges(profiles: DataFrame) -> DataFrame:
    """Quartiles of USD pay per (role, country group, experience band, education), whole dollars."""
    q = quantiles(_bucket_frame(profiles), RANGE_KEYS, PAY, _RANGE_PROBS, count_name="count")
    return _rounded_ranges(q)


def salary_ranges_by_role(profiles: DataFrame) -> DataFrame:
    """Role-level fallback of :func:`salary_ranges`; the other bucket keys read 'All'."""
    q = quantiles(_bucket_frame(profiles), ["role"], PAY, _RANGE_PROBS, count_name="count")
    q = q.withColumns({"country": F.lit("All"), "exp_band": F.lit("All"), "ed_level": F.lit("All")})
    return _rounded_ranges(q)


def approx_salary_ranges(profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Bucket quartiles from bounded mergeable sketches, for tables too large for exact ranges.

    ``percentile_approx`` keeps a sketch of bounded size per bucket, so memory
    does not grow with a hot bucket; its rank error is at most count/accuracy.
    """
    agg = _bucket_frame(profiles).where(F.col(PAY).isNotNull()).groupBy(*RANGE_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.percentile_approx(PAY, [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return agg.select(*RANGE_KEYS, F.col("__q")[1].alias("median_salary"), F.col("__q")[0].alias("p25_salary"),
                      F.col("__q")[2].alias("p75_salary"), "count")


def range_table_checks(ranges: DataFrame, by_role: DataFrame) -> DataFrame:
    """Rule violations of both range tables: unique keys, ordered quartiles, counts, fallback coverage."""

    def checks(name: str, df: DataFrame, keys: list[str], fallback: DataFrame | None) -> DataFrame:
        ordered = (F.col("p25_salary") <= F.col("median_salary")) & (F.col("median_salary") <= F.col("p75_salary"))
        agg = df.agg(
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("unique_key"),
            F.count_if(~F.coalesce(ordered, F.lit(False))).alias("quartile_order"),
            F.count_if(F.col("count") < 1).alias("positive_count"),
            F.count_if(F.col("count") < domain.LOW_SAMPLE).alias("low_sample"),
        )
        names = ["unique_key", "quartile_order", "positive_count", "low_sample"]
        if fallback is not None:
            missing = df.select("role").distinct().join(fallback.select("role").distinct(), "role", "left_anti")
            agg = attach_row(agg, missing.agg(F.count(F.lit(1)).alias("fallback_missing")), how="inner")
            names.append("fallback_missing")
        entries = [F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("violations")) for n in names]
        out = agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        return out.select(
            F.lit(name).alias("table_name"), "check", "violations",
            ((F.col("violations") == 0) | (F.col("check") == "low_sample")).alias("passed"),
        )

    return checks("salary_ranges", ranges, RANGE_KEYS, by_role).unionByName(
        checks("salary_ranges_by_role", by_role, ["role"], None))


# ---------------------------------------------------------------------------
# Satisfaction
# ---------------------------------------------------------------------------


def _sat_summary(df: DataFrame, key_col: Column, key: str, count_name: str = "count") -> DataFrame:
    scored = df.where(F.col("JobSat").isNotNull() & ~F.isnan("JobSat")).withColumn(key, key_col)
    scored = scored.where(F.col(key).isNotNull())
    stats = scored.groupBy(key).agg(F.avg("JobSat").alias("__mean"), F.count(F.lit(1)).alias(count_name))
    med = quantiles(scored, [key], "JobSat", {"__median": 0.5}, count_name=None)
    return stats.join(med, key, "left")


def satisfaction_by_role(s25: DataFrame) -> DataFrame:
    """Mean and median satisfaction, scored count and median pay per primary role (no minimum)."""
    scored = s25.where(F.col("JobSat").isNotNull() & ~F.isnan("JobSat")).withColumn(
        "role", C.first_token("DevType")).where(F.col("role").isNotNull())
    stats = scored.groupBy("role").agg(F.avg("JobSat").alias("__mean"), F.count(F.lit(1)).alias("count_jobsat"))
    med = S.medians_of(scored, ["role"], {"__median": "JobSat", "__pay": PAY})
    out = stats.join(med, "role", "left")
    return out.select(
        "role", C.round_even("__mean", 2).alias("mean_jobsat"), C.round_even("__median", 2).alias("median_jobsat"),
        F.col("count_jobsat").cast("long"), C.round_even("__pay", 2).alias("median_salary"), "__median",
    )


def satisfaction_role_ranking(by_role: DataFrame, min_scored: int = domain.LOW_SAMPLE) -> DataFrame:
    """Roles with enough scored respondents, ranked by unrounded median satisfaction."""
    kept = by_role.where(F.col("count_jobsat") >= min_scored)
    # One row per role of an already aggregated table: the window is small.
    w = Window.orderBy(F.col("__median").desc(), F.col("role").asc())
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "role", "mean_jobsat", "median_jobsat", "count_jobsat", "rank")


def _rounded_sat(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    return df.select(
        key, C.round_even("__mean", 2).alias("mean_jobsat"), C.round_even("__median", 2).alias("median_jobsat"),
        F.col(count_name).cast("long").alias(count_name),
    )


def satisfaction_by_pay_band(s25: DataFrame) -> DataFrame:
    """Satisfaction per right-closed USD pay band; values outside every band are left out."""
    with_pay = s25.where(F.col(PAY).isNotNull())
    band = C.cut(PAY, domain.PAY_BAND_EDGES, domain.PAY_BAND_LABELS)
    out = _rounded_sat(_sat_summary(with_pay, band, "comp_band"), "comp_band")
    return out.select("comp_band", C.band_order("comp_band", domain.PAY_BAND_LABELS).alias("band_order"),
                      "mean_jobsat", "median_jobsat", "count")


def satisfaction_by(s25: DataFrame, column: str, key: str) -> DataFrame:
    """Satisfaction per distinct answer of ``column`` (exact text), output key ``key``."""
    return _rounded_sat(_sat_summary(s25, F.col(column), key), key)


def satisfaction_by_country(s25: DataFrame, k: int = 10) -> DataFrame:
    """Satisfaction in the k countries with most respondents, chosen before unscored rows are dropped."""
    top = S.keep_top_categories(s25, "Country", k)
    return _rounded_sat(_sat_summary(top, F.col("Country"), "Country"), "Country")


AI_TRUST_SCHEMA = T.StructType([
    T.StructField("ai_ben", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("median_salary", T.DoubleType()),
])


def ai_trust_summary(s23: DataFrame) -> DataFrame:
    """Respondents and median USD pay per AI-trust answer; empty and typed if the column is absent."""
    if "AIBen" not in s23.columns:
        return s23.sparkSession.createDataFrame([], AI_TRUST_SCHEMA)
    rows = s23.where(F.col("AIBen").isNotNull()).withColumnRenamed("AIBen", "ai_ben")
    q = quantiles(rows, ["ai_ben"], PAY, {"median_salary": 0.5}, count_name=None)
    counts = rows.groupBy("ai_ben").agg(F.count(F.lit(1)).cast("long").alias("count"))
    return counts.join(q, "ai_ben", "left").select("ai_ben", "count", "median_salary")


def correlation_pay_satisfaction(s25: DataFrame) -> DataFrame:
    from paylens.operators.stats import correlation

    pairs = s25.where(~F.isnan("JobSat"))
    return correlation(pairs, PAY, "JobSat").select(F.col("n").cast("long"), "correlation")


# ---------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------


def ingest_survey_2025_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("survey_2025_processed", load_survey_2025(spark, data_dir))


def ingest_survey_2023_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("survey_2023_processed", load_survey_2023(spark, data_dir))


def survey_column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of the key columns of both surveys; a column that the files lack is not present."""
    tables = (read_table(spark, data_dir, name, file_columns(spark, data_dir, name)) for name in ("survey_2025", "survey_2023"))
    return survey_column_profile(*tables)


def survey_value_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_value_counts(read_table(spark, data_dir, "survey_2025"))


def survey_pay_histograms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_pay_histograms(load_survey_2025(spark, data_dir), load_survey_2023(spark, data_dir),
                                 read_table(spark, data_dir, "salary_history"))


def best_paid_survey_roles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_paid_roles(load_survey_2025(spark, data_dir))


def top_survey_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_languages(load_survey_2025(spark, data_dir))


def survey_profiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_profiles(spark, data_dir)


def survey_profile_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_distribution(load_profiles(spark, data_dir))


def salary_ranges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("salary_ranges", salary_ranges(load_profiles(spark, data_dir)))


def salary_ranges_by_role_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("salary_ranges_by_role", salary_ranges_by_role(load_profiles(spark, data_dir)))


def approx_salary_ranges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_salary_ranges(load_profiles(spark, data_dir))


def range_table_checks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = load_profiles(spark, data_dir)
    return range_table_checks(salary_ranges(profiles), salary_ranges_by_role(profiles))


def satisfaction_by_role_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = satisfaction_by_role(load_survey_2025(spark, data_dir)).drop("__median")
    return StageStore(spark).write_read("job_satisfaction_summary", out)


def satisfaction_role_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction_role_ranking(satisfaction_by_role(load_survey_2025(spark, data_dir)))


def satisfaction_by_pay_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction_by_pay_band(load_survey_2025(spark, data_dir))


def pay_satisfaction_correlation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_pay_satisfaction(load_survey_2025(spark, data_dir))


def ai_usage_satisfaction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = satisfaction_by(load_survey_2025(spark, data_dir), "AISelect", "ai_usage")
    return StageStore(spark).write_read("ai_usage_satisfaction", out)


def remote_satisfaction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = satisfaction_by(load_survey_2025(spark, data_dir), "RemoteWork", "remote_work")
    return StageStore(spark).write_read("remote_satisfaction", out)


def satisfaction_by_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction_by_country(load_survey_2025(spark, data_dir))


def ai_trust_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return StageStore(spark).write_read("ai_trust_summary", ai_trust_summary(load_survey_2023(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables as views under their names)
# ---------------------------------------------------------------------------

CLEAN_SURVEY_2025_CTE = """
WITH s25 AS (
    SELECT s.*, r.usd_per_unit AS rate, s.CompTotal * r.usd_per_unit AS CompUSD
    FROM survey_2025 s LEFT JOIN currency_rates r ON s.Currency = r.currency
    WHERE s.Employment = 'Employed'
), clean AS (
    SELECT * FROM s25
    WHERE CompUSD IS NOT NULL AND NOT isnan(CompUSD) AND WorkExp IS NOT NULL AND DevType IS NOT NULL
      AND CompUSD BETWEEN 10000 AND 400000
)
"""

CLEAN_SURVEY_2025_SQL = CLEAN_SURVEY_2025_CTE + "SELECT * FROM clean"

CLEAN_SURVEY_2023_SQL = """
SELECT ResponseId, Employment, RemoteWork, EdLevel, YearsCode, WorkExp, DevType, Country, Currency, CompTotal,
       ConvertedCompYearly AS CompUSD, LanguageHaveWorkedWith, AISelect, AIBen
FROM survey_2023
WHERE contains(Employment, 'Employed') AND ConvertedCompYearly IS NOT NULL AND NOT isnan(ConvertedCompYearly)
  AND WorkExp IS NOT NULL AND DevType IS NOT NULL AND ConvertedCompYearly BETWEEN 10000 AND 400000
"""

PAY_BAND_SATISFACTION_SQL = CLEAN_SURVEY_2025_CTE + """
, b AS (
    SELECT JobSat, CASE
        WHEN CompUSD > 0 AND CompUSD <= 50000 THEN 1 WHEN CompUSD > 50000 AND CompUSD <= 100000 THEN 2
        WHEN CompUSD > 100000 AND CompUSD <= 150000 THEN 3 WHEN CompUSD > 150000 AND CompUSD <= 200000 THEN 4
        WHEN CompUSD > 200000 AND CompUSD <= 400001 THEN 5 END AS band_order
    FROM clean WHERE JobSat IS NOT NULL AND NOT isnan(JobSat)
)
SELECT ['<$50K', '$50-100K', '$100-150K', '$150-200K', '>$200K'][band_order] AS comp_band,
       CAST(band_order AS INTEGER) AS band_order, round_even(avg(JobSat), 2) AS mean_jobsat,
       round_even(quantile_cont(JobSat, 0.5), 2) AS median_jobsat, count(*) AS count
FROM b WHERE band_order IS NOT NULL GROUP BY band_order
"""

AI_TRUST_SQL = """
WITH clean AS (
""" + CLEAN_SURVEY_2023_SQL + """
)
SELECT AIBen AS ai_ben, count(*) AS count, quantile_cont(CompUSD, 0.5) AS median_salary
FROM clean WHERE AIBen IS NOT NULL GROUP BY 1
"""

REMOTE_SATISFACTION_SQL = CLEAN_SURVEY_2025_CTE + """
SELECT RemoteWork AS remote_work, round_even(avg(JobSat), 2) AS mean_jobsat,
       round_even(quantile_cont(JobSat, 0.5), 2) AS median_jobsat, count(*) AS count
FROM clean WHERE RemoteWork IS NOT NULL AND JobSat IS NOT NULL AND NOT isnan(JobSat) GROUP BY 1
"""

SATISFACTION_BY_ROLE_SQL = CLEAN_SURVEY_2025_CTE + """
, r AS (
    SELECT regexp_replace(split_part(DevType, ';', 1), '^\\s+|\\s+$', '', 'g') AS role, JobSat, CompUSD
    FROM clean WHERE JobSat IS NOT NULL AND NOT isnan(JobSat)
)
SELECT role, round_even(avg(JobSat), 2) AS mean_jobsat, round_even(quantile_cont(JobSat, 0.5), 2) AS median_jobsat,
       count(*) AS count_jobsat, round_even(quantile_cont(CompUSD, 0.5), 2) AS median_salary
FROM r GROUP BY 1
"""

SATISFACTION_ROLE_RANKING_SQL = CLEAN_SURVEY_2025_CTE + """
, r AS (
    SELECT regexp_replace(split_part(DevType, ';', 1), '^\\s+|\\s+$', '', 'g') AS role, JobSat
    FROM clean WHERE JobSat IS NOT NULL AND NOT isnan(JobSat)
), g AS (
    SELECT role, avg(JobSat) AS m, quantile_cont(JobSat, 0.5) AS med, count(*) AS n FROM r GROUP BY 1
)
SELECT role, round_even(m, 2) AS mean_jobsat, round_even(med, 2) AS median_jobsat, n AS count_jobsat,
       CAST(row_number() OVER (ORDER BY med DESC, role ASC) AS INTEGER) AS rank
FROM g WHERE n >= 30
"""

SATISFACTION_BY_COUNTRY_SQL = CLEAN_SURVEY_2025_CTE + """
, top AS (
    SELECT Country FROM clean WHERE Country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, Country LIMIT 10
)
SELECT Country, round_even(avg(JobSat), 2) AS mean_jobsat, round_even(quantile_cont(JobSat, 0.5), 2) AS median_jobsat,
       count(*) AS count
FROM clean WHERE Country IN (SELECT Country FROM top) AND JobSat IS NOT NULL AND NOT isnan(JobSat)
GROUP BY 1
"""

PAY_SATISFACTION_CORRELATION_SQL = CLEAN_SURVEY_2025_CTE + """
, p AS (
    SELECT JobSat, CompUSD FROM clean
    WHERE JobSat IS NOT NULL AND NOT isnan(JobSat) AND CompUSD IS NOT NULL AND NOT isnan(CompUSD)
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(JobSat) > 0 AND var_samp(CompUSD) > 0
            THEN covar_samp(JobSat, CompUSD) / (stddev_samp(JobSat) * stddev_samp(CompUSD)) END AS correlation
FROM p
"""

BEST_PAID_ROLES_SQL = CLEAN_SURVEY_2025_CTE + """
, g AS (
    SELECT regexp_replace(split_part(DevType, ';', 1), '^\\s+|\\s+$', '', 'g') AS primary_role,
           count(*) AS respondents, quantile_cont(CompUSD, 0.5) AS median_salary
    FROM clean GROUP BY 1
)
SELECT primary_role, respondents, median_salary,
       CAST(row_number() OVER (ORDER BY median_salary DESC, primary_role ASC) AS INTEGER) AS rank
FROM g WHERE respondents >= 20
QUALIFY rank <= 15
"""

TOP_LANGUAGES_SQL = CLEAN_SURVEY_2025_CTE + """
, items AS (
    SELECT regexp_replace(unnest(string_split(LanguageHaveWorkedWith, ';')), '^\\s+|\\s+$', '', 'g') AS language
    FROM clean WHERE LanguageHaveWorkedWith IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, language ASC) AS INTEGER) AS rank, language,
       count(*) AS users
FROM items GROUP BY language
QUALIFY rank <= 30
"""

SURVEY_VALUE_COUNTS_SQL = """
SELECT 'Employment' AS question, Employment AS answer, count(*) AS respondents
FROM survey_2025 WHERE Employment IS NOT NULL GROUP BY 2
UNION ALL
SELECT * FROM (
    SELECT 'Currency', Currency, count(*) AS c FROM survey_2025 WHERE Currency IS NOT NULL
    GROUP BY 2 ORDER BY c DESC, Currency LIMIT 10
)
UNION ALL
SELECT 'JobSat', printf('%.1f', JobSat), count(*) FROM survey_2025 WHERE JobSat IS NOT NULL GROUP BY 2
"""

# Modelling profiles of cleaned 2025 respondents, as survey_profiles builds them.
SURVEY_PROFILES_CTE = CLEAN_SURVEY_2025_CTE + """
, p0 AS (
    SELECT *, regexp_replace(split_part(DevType, ';', 1), '^\\s+|\\s+$', '', 'g') AS primary_role FROM clean
), roles AS (
    SELECT primary_role FROM p0 GROUP BY 1 ORDER BY count(*) DESC, primary_role LIMIT 15
), kept AS (
    SELECT * FROM p0 WHERE primary_role IN (SELECT primary_role FROM roles)
), countries AS (
    SELECT Country FROM kept WHERE Country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, Country LIMIT 20
), profiles AS (
    SELECT ResponseId, primary_role, Country,
           CASE WHEN Country IN (SELECT Country FROM countries) THEN Country ELSE 'Other' END AS country_grp,
           WorkExp,
           CASE WHEN WorkExp <= 2 THEN '0-2' WHEN WorkExp <= 5 THEN '3-5' WHEN WorkExp <= 10 THEN '6-10'
                WHEN WorkExp <= 20 THEN '11-20' ELSE '20+' END AS exp_band,
           EdLevel,
           CAST(CASE WHEN starts_with(EdLevel, 'Primary/elementary school') THEN 0
                     WHEN starts_with(EdLevel, 'Secondary school') THEN 1
                     WHEN starts_with(EdLevel, 'Bachelor''s degree') THEN 3
                     WHEN starts_with(EdLevel, 'Master''s degree') THEN 4
                     WHEN starts_with(EdLevel, 'Professional degree') THEN 5
                     ELSE 2 END AS INTEGER) AS ed_ord,
           CASE WHEN EdLevel IS NULL THEN 'Other'
                WHEN contains(EdLevel, 'Bachelor') THEN 'Bachelor''s'
                WHEN contains(EdLevel, 'Master') OR contains(EdLevel, 'Ph.D') OR contains(EdLevel, 'Professional')
                     THEN 'Graduate+'
                ELSE 'No Degree' END AS ed_level,
           CompUSD, JobSat, LanguageHaveWorkedWith
    FROM kept
)
"""

SURVEY_PROFILES_SQL = SURVEY_PROFILES_CTE + "SELECT * FROM profiles"

SALARY_RANGES_SQL = SURVEY_PROFILES_CTE + """
SELECT primary_role AS role, country_grp AS country, exp_band, ed_level,
       round_even(quantile_cont(CompUSD, 0.5), 0) AS median_salary,
       round_even(quantile_cont(CompUSD, 0.25), 0) AS p25_salary,
       round_even(quantile_cont(CompUSD, 0.75), 0) AS p75_salary, count(*) AS count
FROM profiles GROUP BY 1, 2, 3, 4
"""

SALARY_RANGES_BY_ROLE_SQL = SURVEY_PROFILES_CTE + """
SELECT primary_role AS role, 'All' AS country, 'All' AS exp_band, 'All' AS ed_level,
       round_even(quantile_cont(CompUSD, 0.5), 0) AS median_salary,
       round_even(quantile_cont(CompUSD, 0.25), 0) AS p25_salary,
       round_even(quantile_cont(CompUSD, 0.75), 0) AS p75_salary, count(*) AS count
FROM profiles GROUP BY 1
"""

PROFILE_DISTRIBUTION_SQL = SURVEY_PROFILES_CTE + """
SELECT 'exp_band' AS dimension, exp_band AS value, count(*) AS respondents FROM profiles GROUP BY 2
UNION ALL SELECT 'ed_level', ed_level, count(*) FROM profiles GROUP BY 2
UNION ALL SELECT 'country_grp', country_grp, count(*) FROM profiles GROUP BY 2
"""

SURVEY_FLAG_PREMIUMS_SQL = SURVEY_PROFILES_CTE + """
, items AS (
    SELECT regexp_replace(unnest(string_split(LanguageHaveWorkedWith, ';')), '^\\s+|\\s+$', '', 'g') AS language
    FROM profiles WHERE LanguageHaveWorkedWith IS NOT NULL
), langs AS (
    SELECT language FROM items GROUP BY 1 ORDER BY count(*) DESC, language LIMIT 30
), total AS (SELECT count(*) AS n FROM profiles)
SELECT l.language,
       count(p.ResponseId) AS users,
       100.0 * count(p.ResponseId) / max(total.n) AS pct,
       coalesce(quantile_cont(p.CompUSD, 0.5), 0.0) AS median_salary
FROM langs l CROSS JOIN total
LEFT JOIN profiles p ON contains(p.LanguageHaveWorkedWith, l.language)
GROUP BY l.language
"""

SURVEY_PAY_HISTOGRAMS_SQL = CLEAN_SURVEY_2025_CTE + """
, vals AS (
    SELECT 'so2025' AS source, CompUSD / 1000 AS v FROM clean
    UNION ALL SELECT 'so2023', CompUSD / 1000 FROM (""" + CLEAN_SURVEY_2023_SQL + """)
    UNION ALL SELECT 'history', salary_in_usd / 1000 FROM salary_history WHERE employment_type = 'FT'
), v AS (SELECT * FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
b AS (
    SELECT source, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM v GROUP BY 1
), grid AS (SELECT source, lo, hi, CAST(unnest(range(1, 41)) AS INTEGER) AS bin FROM b),
c AS (
    SELECT source, least(CAST(floor((v - lo) / ((hi - lo) / 40)) AS INTEGER) + 1, 40) AS bin, count(*) AS cnt
    FROM v JOIN b USING (source) GROUP BY 1, 2
)
SELECT source, bin, lo + (bin - 1) * ((hi - lo) / 40) AS bin_low,
       CASE WHEN bin = 40 THEN hi ELSE lo + bin * ((hi - lo) / 40) END AS bin_high, coalesce(cnt, 0) AS count
FROM grid LEFT JOIN c USING (source, bin)
"""
