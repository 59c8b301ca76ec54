"""Like-for-like comparisons: survey years, employers against the market, and advert traits.

Each function first reduces its rows to a small table of counts; medians, shares and ratios are then
derived from that table, so the adverts or answers are read once or twice however many figures are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import columns as C
from paylens.operators.quantiles import materialize, null_safe_join, quantiles
from paylens.plans.postings import SALARY, clean_postings, load_clean, load_postings
from paylens.plans.survey import PAY, load_survey_2023, load_survey_2025

CELL = ["job_title_short", "job_country", "seniority"]


# ---------------------------------------------------------------------------
# Survey years
# ---------------------------------------------------------------------------


def _answers(survey: DataFrame, year: int) -> DataFrame:
    """One row per respondent, dimension and distinct answer; ``place`` is 0 for the first of a respondent."""
    dimensions = {
        "role": F.array(C.first_token("DevType")),
        "country": F.array("Country"),
        "language": F.split("LanguageHaveWorkedWith", ";"),
    }
    given = [
        F.struct(F.lit(name).alias("dimension"), F.array_distinct(F.filter(items, lambda x: x != "")).alias("answers"))
        for name, items in dimensions.items()
    ]
    stacked = survey.select(PAY, F.explode(F.array(*given)).alias("given"))
    return stacked.select(
        F.lit(year).alias("year"), PAY, "given.dimension", F.posexplode("given.answers").alias("place", "answer")
    )


def survey_year_comparison(s23: DataFrame, s25: DataFrame) -> DataFrame:
    """Share of respondents and median pay per role, country and language in both cleaned surveys.

    An answer found in one year only has no respondents, a share of 0 and no median in the other.
    """
    answers = _answers(s23, 2023).unionByName(_answers(s25, 2025))
    stats = quantiles(answers, ["dimension", "answer", "year"], PAY, {"median": 0.5}, count_name="n")
    # One row per dimension and year: six at most.
    respondents = answers.where("place = 0").groupBy("dimension", "year").agg(F.count(F.lit(1)).alias("respondents"))
    shares = stats.join(F.broadcast(respondents), ["dimension", "year"]).withColumn("share", F.col("n") / F.col("respondents"))

    def of(year: int, column: str) -> Column:
        return F.max(F.when(F.col("year") == year, F.col(column)))

    figures = []
    for year in (2023, 2025):
        figures += [
            F.coalesce(of(year, "n"), F.lit(0)).cast("long").alias(f"n_{year}"),
            F.coalesce(of(year, "share"), F.lit(0.0)).alias(f"share_{year}"),
            of(year, "median").alias(f"median_{year}"),
        ]
    wide = shares.groupBy("dimension", "answer").agg(*figures)
    return wide.withColumn("pay_ratio", F.try_divide("median_2025", "median_2023"))


# ---------------------------------------------------------------------------
# Employers
# ---------------------------------------------------------------------------


def employer_pay_profiles(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Adverts, remote share and pay per employer, also relative to the market median of each advert's title."""
    named = F.col("company_name").isNotNull()
    adverts = raw.where(named).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("adverts"), F.avg(F.col("job_work_from_home").cast("double")).alias("remote_share")
    )
    counted = materialize(clean.groupBy("company_name", "job_title_short", SALARY).agg(F.count(F.lit(1)).alias("rows")))
    market = quantiles(
        counted.where(F.col("job_title_short").isNotNull()), ["job_title_short"], SALARY, {"market": 0.5},
        count_name=None, weight="rows",
    )
    pay = quantiles(counted.where(named), ["company_name"], SALARY, {"median_salary": 0.5}, count_name="salaried",
                    weight="rows")
    relative = counted.where(named).join(market.where("market != 0"), "job_title_short")
    ratio = quantiles(relative.withColumn("ratio", F.col(SALARY) / F.col("market")), ["company_name"], "ratio",
                      {"pay_ratio": 0.5}, count_name=None, weight="rows")
    return adverts.join(pay, "company_name", "left").join(ratio, "company_name", "left").select(
        "company_name", "adverts", "remote_share", F.coalesce("salaried", F.lit(0)).cast("long").alias("salaried"),
        "median_salary", "pay_ratio",
    )


# ---------------------------------------------------------------------------
# Advert traits
# ---------------------------------------------------------------------------


def _mean_without(rows: str, pay: str, paid: str) -> Column:
    """Mean pay of a base's rows less those with the trait; exactly 0 where none of them is paid."""
    left = F.col(f"base_{rows}") - F.col(rows)
    total = F.when(F.col(f"base_{paid}") > F.col(paid), F.col(f"base_{pay}") - F.col(pay)).otherwise(0.0)
    return F.when(left > 0, total / left)


def like_for_like_premiums(clean: DataFrame) -> DataFrame:
    """Pay of remote adverts and of adverts naming each skill, against those without, overall and like for like.

    ``raw_ratio`` compares mean pay over all adverts. ``matched_ratio`` compares each advert that has the
    trait with the mean of those without it that share its title, country and seniority; adverts without
    such a counterpart are left out of it. Adverts that do not say whether they are remote count for skills only.
    """

    def trait(kind: str, value: Column, is_base: bool) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.lit(is_base).alias("is_base"))

    remote = F.col("job_work_from_home")
    flags = F.array(
        trait("skill", F.lit(""), True),
        F.when(remote.isNotNull(), trait("remote", F.lit(""), True)),
        F.when(remote, trait("remote", F.lit("remote"), False)),
    )
    skills = F.coalesce(F.array_distinct("skills_list"), F.array().cast("array<string>"))
    traits = F.concat(F.array_compact(flags), F.transform(skills, lambda skill: trait("skill", skill, False)))
    counted = materialize(
        clean.select(*CELL, SALARY, F.explode(traits).alias("trait"))
        .groupBy("trait.kind", "trait.value", "trait.is_base", *CELL)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(SALARY).alias("pay"), F.count_if(F.col(SALARY) != 0).alias("paid"))
    )
    sums = ("rows", "pay", "paid")
    base = counted.where("is_base").select("kind", *CELL, *[F.col(name).alias(f"base_{name}") for name in sums])
    cells = null_safe_join(counted.where("NOT is_base").drop("is_base"), base, ["kind", *CELL])
    cells = cells.withColumn("without", _mean_without(*sums))
    matched = F.col("without").isNotNull()
    per_trait = cells.groupBy("kind", "value").agg(
        *[F.sum(name).alias(name) for name in sums],
        F.sum(F.when(matched, F.col("rows")).otherwise(0)).alias("n_matched"),
        F.sum(F.when(matched, F.col("pay"))).alias("matched_pay"),
        F.sum(F.col("rows") * F.col("without")).alias("expected_pay"),
    )
    # One row per kind of trait.
    overall = base.groupBy("kind").agg(*[F.sum(f"base_{name}").alias(f"base_{name}") for name in sums])
    ratios = per_trait.join(F.broadcast(overall), "kind").select(
        "kind", "value", F.col("rows").alias("n_with"),
        F.try_divide(F.col("pay") / F.col("rows"), _mean_without(*sums)).alias("raw_ratio"),
        "n_matched", F.try_divide("matched_pay", "expected_pay").alias("matched_ratio"),
    )
    # The remote trait has a row even if no advert is remote.
    none = clean.sparkSession.range(1).select(
        F.lit("remote").alias("kind"), F.lit("remote").alias("value"), F.lit(0).cast("long").alias("n_with"),
        F.lit(None).cast("double").alias("raw_ratio"), F.lit(0).cast("long").alias("n_matched"),
        F.lit(None).cast("double").alias("matched_ratio"),
    )
    figures = ("n_with", "raw_ratio", "n_matched", "matched_ratio")
    return ratios.unionByName(none).groupBy("kind", "value").agg(*[F.max(name).alias(name) for name in figures])


# ---------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------


def survey_year_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between the two survey years, per role, country and language."""
    return survey_year_comparison(load_survey_2023(spark, data_dir), load_survey_2025(spark, data_dir))


def employer_pay_profiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each employer advertises and how its pay compares with the market for the same titles."""
    raw = load_postings(spark, data_dir)
    return employer_pay_profiles(raw, clean_postings(raw))


def like_for_like_premiums_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remote work and each skill add to advertised pay among comparable adverts."""
    return like_for_like_premiums(load_clean(spark, data_dir))
