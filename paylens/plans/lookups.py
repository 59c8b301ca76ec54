"""Lookups that answer whole tables of requests: salary ranges, career paths, skills.

A request is a row, so one join answers any number of requests.  The range
tables have at most one row per (top role, country group, band, education)
bucket and the fallback one row per top role; both are bounded by the domain
(15 roles x 21 country groups x 5 bands x 4 levels), so they are broadcast to
the request table however large it grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import domain
from paylens.functions import columns as C
from paylens.operators import summaries as S
from paylens.operators.quantiles import attach_row, quantiles
from paylens.plans import survey as SV
from paylens.plans.postings import SALARY, load_enriched
from paylens.sources.tables import read_table

FIGURES = ["median_salary", "p25_salary", "p75_salary", "count"]


def compare_survey_pay(by_role: DataFrame, enriched: DataFrame, min_postings: int = domain.POSTING_MEDIAN_MIN) -> DataFrame:
    """Survey median per role against the all-country advertised median of the mapped title."""
    titles = sorted(set(domain.ROLE_TO_TITLE.values()))
    ads = enriched.where(F.col("job_title_short").isin(*titles))
    med = quantiles(ads, ["job_title_short"], SALARY, {"__med": 0.5}, count_name=None)
    counts = ads.groupBy("job_title_short").agg(F.count(F.lit(1)).alias("__ads"))
    per_title = counts.join(med, "job_title_short", "left").select(
        F.col("job_title_short").alias("mapped_title"), "__ads",
        F.when(F.col("__ads") >= min_postings, F.col("__med")).alias("posting_median"),
    )
    roles = by_role.select("role", F.col("median_salary").alias("survey_median")).withColumn(
        "mapped_title", C.map_values("role", domain.ROLE_TO_TITLE))
    # One row per mapped title (eight at most): a bounded broadcast.
    out = roles.join(F.broadcast(per_title), "mapped_title", "left")
    diff = F.col("survey_median") - F.col("posting_median")
    return out.select(
        "role", "mapped_title", "survey_median", "posting_median",
        F.coalesce(F.col("__ads"), F.lit(0)).cast("long").alias("postings"),
        diff.alias("diff"), C.direction(diff, "higher", "lower").alias("direction"),
    )


def lookup_salary(requests: DataFrame, ranges: DataFrame, by_role: DataFrame) -> DataFrame:
    """Range per request: exact bucket, else the role's fallback row, else no figures.

    Returns request_id, the four figures, used_fallback and low_sample.
    """
    exact = ranges.select(*[F.col(k).alias(f"__e_{k}") for k in SV.RANGE_KEYS],
                          F.struct(*FIGURES).alias("__exact"))
    fallback = by_role.select(F.col("role").alias("__f_role"), F.struct(*FIGURES).alias("__fallback"))
    cond = [F.col(k) == F.col(f"__e_{k}") for k in SV.RANGE_KEYS]
    joined = (
        requests.join(F.broadcast(exact), cond, "left")
        .join(F.broadcast(fallback), F.col("role") == F.col("__f_role"), "left")
    )
    chosen = F.coalesce(F.col("__exact"), F.col("__fallback"))
    out = joined.select(
        "request_id", *[chosen[c].alias(c) for c in FIGURES],
        (F.col("__exact").isNull() & F.col("__fallback").isNotNull()).alias("used_fallback"),
    )
    return out.withColumn("low_sample", F.col("count") < domain.LOW_SAMPLE)


def salary_explorer(requests: DataFrame, ranges: DataFrame, by_role: DataFrame, enriched: DataFrame) -> DataFrame:
    """Range per request with fallback and low-sample flags, set against the advertised median."""
    looked = lookup_salary(requests, ranges, by_role)
    posting = compare_survey_pay(by_role, enriched).select(F.col("role").alias("__role"), "posting_median")
    with_role = looked.join(requests.select("request_id", "role"), "request_id")
    out = with_role.join(F.broadcast(posting), F.col("role") == F.col("__role"), "left")
    diff = F.col("median_salary") - F.col("posting_median")
    return out.select(
        "request_id", *FIGURES, "used_fallback", "low_sample", "posting_median", diff.alias("diff"),
        C.direction(diff, "higher", "lower").alias("direction"),
    )


def career_progression(requests: DataFrame, ranges: DataFrame, by_role: DataFrame) -> DataFrame:
    """Per request and experience band: the bucket with the smallest education level, else the role row.

    Requests whose role has no fallback row get no rows.
    """
    bands = F.array(*[F.lit(b) for b in C.EXP_BAND_LABELS])
    per_band = requests.select("request_id", "role", "country", F.posexplode(bands).alias("__pos", "exp_band"))
    first_ed = ranges.groupBy("role", "country", "exp_band").agg(
        F.min_by(F.struct("ed_level", *FIGURES), F.col("ed_level")).alias("__b"))
    first_ed = first_ed.select(*[F.col(k).alias(f"__e_{k}") for k in ("role", "country", "exp_band")], "__b")
    fallback = by_role.select(F.col("role").alias("__f_role"), F.struct("ed_level", *FIGURES).alias("__f"))
    cond = [F.col(k) == F.col(f"__e_{k}") for k in ("role", "country", "exp_band")]
    joined = per_band.join(F.broadcast(fallback), F.col("role") == F.col("__f_role"), "inner").join(
        F.broadcast(first_ed), cond, "left")
    chosen = F.coalesce(F.col("__b"), F.col("__f"))
    return joined.select(
        "request_id", (F.col("__pos") + 1).cast("int").alias("band_order"), "exp_band",
        chosen["ed_level"].alias("ed_level"), *[chosen[c].alias(c) for c in FIGURES],
        F.col("__b").isNull().alias("used_fallback"),
    )


def similar_roles(by_role: DataFrame, floor: float = 0.8, k: int = 5) -> DataFrame:
    """Per role, up to k other roles with median >= floor x its own, best paid first.

    The candidates of every role are a prefix of one global ranking, so the
    k + 1 best-paid roles (one small array attached to each role) hold all of
    them: drop the role itself, keep the first k, then keep those above the
    floor.  No role is paired with every other role.
    """
    ranked = by_role.select("role", "median_salary")
    best = S.top_k(ranked, k + 1, "median_salary", "role").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("rank"), F.col("role").alias("r"), F.col("median_salary").alias("m")))
        ).alias("__best")
    )
    attached = attach_row(ranked, best, how="inner")
    others = F.filter("__best", lambda x: x["r"] != F.col("role"))
    kept = F.filter(F.slice(others, 1, k), lambda x: x["m"] >= F.lit(floor) * F.col("median_salary"))
    out = attached.select("role", F.col("median_salary").alias("__own"), F.posexplode(kept).alias("__i", "__o"))
    diff = F.col("__o.m") - F.col("__own")
    return out.select(
        "role", (F.col("__i") + 1).cast("int").alias("rank"), F.col("__o.r").alias("similar_role"),
        F.col("__o.m").alias("median_salary"), diff.alias("diff"), C.direction(diff, "more", "less").alias("direction"),
    )


def career_role_satisfaction(requests: DataFrame, by_role_sat: DataFrame) -> DataFrame:
    """Satisfaction figures of each request's role, NULL when the role has none."""
    sat = by_role_sat.select(F.col("role").alias("__role"), "mean_jobsat", "median_jobsat", "count_jobsat",
                             F.lit(True).alias("__found"))
    out = requests.join(sat, F.col("role") == F.col("__role"), "left")
    return out.select("request_id", "role", "mean_jobsat", "median_jobsat", "count_jobsat",
                      F.coalesce(F.col("__found"), F.lit(False)).alias("has_satisfaction"))


def range_key_coverage(ranges: DataFrame, by_role: DataFrame, requests: DataFrame) -> DataFrame:
    """Which roles appear in the bucket table, the fallback table and the requests."""

    def roles(df: DataFrame, flag: str) -> DataFrame:
        return df.where(F.col("role").isNotNull()).select("role").distinct().withColumn(flag, F.lit(True))

    out = roles(ranges, "in_ranges").join(roles(by_role, "in_fallback"), "role", "full").join(
        roles(requests, "in_requests"), "role", "full")
    flags = {f: F.coalesce(F.col(f), F.lit(False)) for f in ("in_ranges", "in_fallback", "in_requests")}
    out = out.select("role", *[v.alias(k) for k, v in flags.items()])
    status = (
        F.when(F.col("in_ranges") & F.col("in_fallback"), "both")
        .when(F.col("in_ranges"), "ranges_only")
        .when(F.col("in_fallback"), "fallback_only")
        .otherwise("requests_only")
    )
    return out.withColumn("status", status)


def _catalogue_members(df: DataFrame) -> Column:
    """Array of the catalogue entries ('category|skill') a respondent uses, by substring."""
    entries = []
    for category, (column, skills) in domain.SKILL_CATALOGUES.items():
        for skill in skills:
            entries.append(F.when(C.has_token(column, skill), F.lit(f"{category}|{skill}")))
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def skill_stats(s25: DataFrame) -> DataFrame:
    """Per catalogue skill: users, share of those who answered, median pay and mean satisfaction, users vs others."""
    spark = s25.sparkSession
    catalogue = spark.createDataFrame(
        [(f"{c}|{s}", c, s, col) for c, (col, skills) in domain.SKILL_CATALOGUES.items() for s in skills],
        "entry string, category string, skill string, column string",
    )
    members = _catalogue_members(s25)
    pay = S.members_versus_rest(s25, SV.PAY, members, catalogue.select(F.col("entry").alias("group")))
    # Satisfaction and counts: one aggregate over the table, one column per entry.
    score = F.when(~F.isnan("JobSat"), F.col("JobSat")).alias("JobSat")
    used = s25.select(members.alias("__m"), score, *{col for col, _ in domain.SKILL_CATALOGUES.values()})
    exploded = used.select(F.explode("__m").alias("entry"), "JobSat")
    per_entry = exploded.groupBy("entry").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("JobSat").alias("__sat_sum"),
        F.count("JobSat").alias("__sat_n"),
    )
    totals = used.agg(
        F.sum("JobSat").alias("__sat_all"), F.count("JobSat").alias("__sat_all_n"),
        *[F.count(col).alias(f"__answered_{col}") for col, _ in domain.SKILL_CATALOGUES.values()],
    )
    joined = attach_row(catalogue.join(per_entry, "entry", "left"), totals, how="inner")
    joined = joined.join(pay.withColumnRenamed("group", "entry"), "entry", "left")
    answered = F.coalesce(*[F.when(F.col("column") == col, F.col(f"__answered_{col}"))
                            for col, _ in domain.SKILL_CATALOGUES.values()])
    n_users = F.coalesce(F.col("n_users"), F.lit(0))
    sat_users = F.try_divide(F.col("__sat_sum"), F.col("__sat_n"))
    sat_others = F.try_divide(F.col("__sat_all") - F.coalesce(F.col("__sat_sum"), F.lit(0.0)),
                              F.col("__sat_all_n") - F.coalesce(F.col("__sat_n"), F.lit(0)))
    sat_diff = sat_users - sat_others
    return joined.select(
        "category", "skill", n_users.cast("long").alias("n_users"),
        F.coalesce(F.try_divide(100.0 * n_users, answered), F.lit(0.0)).alias("pct_using"),
        F.col("median_members").alias("median_salary_users"), F.col("median_rest").alias("median_salary_others"),
        (F.col("median_members") - F.col("median_rest")).alias("salary_diff"),
        sat_users.alias("mean_jobsat_users"), sat_others.alias("mean_jobsat_others"), sat_diff.alias("sat_diff"),
        F.coalesce(F.abs(sat_diff) >= 0.2, F.lit(False)).alias("sat_flag"),
    )


def survey_flag_premiums(profiles: DataFrame, k: int = 30) -> DataFrame:
    """Per top-k language of the profiles: users by substring, their share and median pay (0.0 if none)."""
    langs = SV.top_languages(profiles, k).select(F.col("language").alias("group"))
    names = langs.agg(F.collect_list("group").alias("__langs"))
    with_names = attach_row(profiles.select("LanguageHaveWorkedWith", SV.PAY), names, how="inner")
    members = F.filter("__langs", lambda lang: F.coalesce(F.col("LanguageHaveWorkedWith").contains(lang), F.lit(False)))
    users = with_names.select(F.explode(members).alias("language"), SV.PAY)
    counts = users.groupBy("language").agg(F.count(F.lit(1)).alias("users"))
    med = quantiles(users, ["language"], SV.PAY, {"median_salary": 0.5}, count_name=None)
    total = profiles.agg(F.count(F.lit(1)).alias("__rows"))
    out = attach_row(langs.select(F.col("group").alias("language")).join(counts, "language", "left")
                     .join(med, "language", "left"), total, how="inner")
    u = F.coalesce(F.col("users"), F.lit(0))
    return out.select("language", u.cast("long").alias("users"), F.try_divide(100.0 * u, F.col("__rows")).alias("pct"),
                      F.coalesce(F.col("median_salary"), F.lit(0.0)).alias("median_salary"))


# ---------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------


def _range_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    profiles = SV.load_profiles(spark, data_dir)
    return SV.salary_ranges(profiles), SV.salary_ranges_by_role(profiles)


def salary_explorer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges, by_role = _range_tables(spark, data_dir)
    return salary_explorer(read_table(spark, data_dir, "salary_requests"), ranges, by_role,
                           load_enriched(spark, data_dir))


def compare_survey_pay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, by_role = _range_tables(spark, data_dir)
    return compare_survey_pay(by_role, load_enriched(spark, data_dir))


def skill_explorer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_stats(SV.load_survey_2025(spark, data_dir))


def career_progression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges, by_role = _range_tables(spark, data_dir)
    return career_progression(read_table(spark, data_dir, "salary_requests"), ranges, by_role)


def similar_roles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, by_role = _range_tables(spark, data_dir)
    return similar_roles(by_role)


def career_role_satisfaction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sat = SV.satisfaction_by_role(SV.load_survey_2025(spark, data_dir))
    return career_role_satisfaction(read_table(spark, data_dir, "salary_requests"), sat)


def range_key_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges, by_role = _range_tables(spark, data_dir)
    return range_key_coverage(ranges, by_role, read_table(spark, data_dir, "salary_requests"))


def survey_flag_premiums_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_flag_premiums(SV.load_profiles(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables as views under their names)
# ---------------------------------------------------------------------------

CAREER_ROLE_SATISFACTION_SQL = SV.SATISFACTION_BY_ROLE_SQL.replace(
    "SELECT role, round_even(avg(JobSat), 2)", ", sat AS (\nSELECT role, round_even(avg(JobSat), 2)"
) + """)
SELECT q.request_id, q.role, s.mean_jobsat, s.median_jobsat, s.count_jobsat, s.role IS NOT NULL AS has_satisfaction
FROM salary_requests q LEFT JOIN sat s ON q.role = s.role
"""

RANGE_KEY_COVERAGE_SQL = SV.SURVEY_PROFILES_CTE + """
, a AS (SELECT DISTINCT primary_role AS role FROM profiles WHERE primary_role IS NOT NULL),
r AS (SELECT DISTINCT role FROM salary_requests WHERE role IS NOT NULL),
all_roles AS (SELECT role FROM a UNION SELECT role FROM r)
SELECT role, role IN (SELECT role FROM a) AS in_ranges, role IN (SELECT role FROM a) AS in_fallback,
       role IN (SELECT role FROM r) AS in_requests,
       CASE WHEN role IN (SELECT role FROM a) THEN 'both' ELSE 'requests_only' END AS status
FROM all_roles
"""
