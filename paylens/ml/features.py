"""Feature encoding of adverts and survey profiles, and repeatable splits.

The vocabulary of a feature table (which flag columns exist) is fitted once
from bounded driver-side lists: the distinct titles, the 20 commonest
countries and skills, the seniority levels.  A row then names the features it
sets, and an index of all names turns them into a sparse ML vector.  Request
profiles are encoded in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import columns as C
from paylens.operators import summaries as S
from paylens.operators.quantiles import cumulative

VOCAB_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("source_value", T.StringType()),
])


@dataclass(frozen=True)
class PostingVocabulary:
    """Fitted flag features of the advert models, in feature-table order."""

    titles: tuple[str, ...]
    countries: tuple[str, ...]
    levels: tuple[str, ...]
    skills: tuple[str, ...]

    FLAGS = ("job_work_from_home", "job_no_degree_mention")

    def entries(self) -> list[tuple[str, str, str]]:
        out = [(f"job_title_short_{t}", "title", t) for t in self.titles]
        out += [(f"job_country_grp_{c}", "country", c) for c in (*self.countries, "Other")]
        out += [(f"seniority_{s}", "seniority", s) for s in self.levels]
        out += [(f, "flag", f) for f in self.FLAGS]
        out += [(f"skill_{s}", "skill", s) for s in self.skills]
        return out

    def names(self) -> list[str]:
        return [e[0] for e in self.entries()]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.entries(), VOCAB_SCHEMA)

    def set_features(self, profile: bool = False) -> Column:
        """Names of the features that a row may set; those outside the vocabulary are for ``encode`` to leave out.

        For advert rows a NULL title reads 'Unknown' and a country outside the
        top list (or NULL) sets the Other flag.  For request profiles
        (``profile=True``) an unknown value sets nothing; ``Other`` is a choice of its own.
        """
        title, country = F.col("job_title_short"), F.col("job_country")
        if not profile:
            title = F.coalesce(title, F.lit("Unknown"))
            country = F.when(country.isin(*self.countries), country).otherwise("Other") if self.countries else F.lit("Other")
        single = [F.concat(F.lit("job_title_short_"), title), F.concat(F.lit("job_country_grp_"), country),
                  F.concat(F.lit("seniority_"), F.col("seniority")), *(F.when(F.col(f), f) for f in self.FLAGS)]
        skills = F.transform("skills_list", lambda skill: F.concat(F.lit("skill_"), skill))
        return F.array_compact(F.concat(F.array(*single), F.coalesce(skills, F.array().cast("array<string>"))))

    def encode(self, df: DataFrame, output: str = "features", profile: bool = False,
               names: list[str] | None = None) -> DataFrame:
        """Add ``output``: a sparse 0/1 vector over ``names`` (all features unless given), in their order.

        The names are looked up in one shared index, so neither the plan nor a
        row's vector grows with the vocabulary.
        """
        index = CountVectorizerModel.from_vocabulary(names or self.names(), inputCol="__set", outputCol=output)
        return index.setBinary(True).transform(df.withColumn("__set", self.set_features(profile))).drop("__set")


def fit_posting_vocabulary(enriched: DataFrame, countries: int = 20, skills: int = 20) -> PostingVocabulary:
    """Fit the advert vocabulary: every normalised title and seniority, and the commonest countries and skills.

    The names come to the driver, which holds one weight per feature of every fitted model anyway.
    """
    titles = sorted(r[0] for r in enriched.select(F.coalesce("job_title_short", F.lit("Unknown"))).distinct().collect())
    top_countries = S.top_values(enriched, "job_country", countries)
    levels = sorted(r[0] for r in enriched.select("seniority").where(F.col("seniority").isNotNull())
                    .distinct().collect())
    top_skills = [r["skill"] for r in S.top_tokens(enriched, "skills_list", skills, name="skill")
                  .orderBy("rank").collect()]
    return PostingVocabulary(tuple(titles), tuple(top_countries), tuple(levels), tuple(top_skills))


def encode_postings(enriched: DataFrame, vocab: PostingVocabulary, label: str = "salary_year_avg") -> DataFrame:
    """Feature vector ``features``, label ``label`` and the split key ``job_id`` per advert."""
    return vocab.encode(enriched).select("job_id", F.col(label).alias("label"), "seniority", "features")


def split_flag(key: Column, seed: int = 42, test: float = 0.2) -> Column:
    """True for test rows: a hash of the key and seed below the test share.

    The hash does not depend on partitioning or task order, so a retried
    task and every model see the same split.
    """
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(10_000))
    return bucket < int(round(test * 10_000))


def stratified_test_flag(df: DataFrame, label: str, key: Column, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Add ``is_test``: per class, exactly ``round(test * n_c)`` rows, those with the smallest hash of key and seed.

    The rank inside a class comes from bucketed running counts, so a class
    holding most rows is still ranked by many tasks.
    """
    hashed = df.withColumn("__h", F.xxhash64(key, F.lit(seed)).cast("double"))
    vc = hashed.groupBy(label, "__h").agg(F.count(F.lit(1)).alias("w"))
    ranked = cumulative(vc, [label], "__h").select(label, "__h", "below", "n")
    out = hashed.join(ranked, [label, "__h"])
    quota = F.round(F.col("n") * test)
    # Rows that repeat a key share a hash; where they lie across the cut, only as many as still fit are taken.
    copy = F.row_number().over(Window.partitionBy(label, "__h").orderBy("__h"))
    return out.withColumn("is_test", F.col("below") + copy <= quota).drop("__h", "below", "n")


# ---------------------------------------------------------------------------
# Survey profiles
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class SurveyVocabulary:
    roles: tuple[str, ...]
    countries: tuple[str, ...]
    languages: tuple[str, ...]

    def names(self) -> list[str]:
        return ["WorkExp", "ed_ord", "role_enc", "country_enc"] + [C.feature_name_py(lang) for lang in self.languages]

    def expressions(self) -> list[Column]:
        role = C.map_values("primary_role", {r: float(i) for i, r in enumerate(self.roles)})
        country = C.map_values("country_grp", {c: float(i) for i, c in enumerate(self.countries)})
        text = F.col("LanguageHaveWorkedWith")
        langs = [F.coalesce(text.contains(lang), F.lit(False)).cast("double") for lang in self.languages]
        return [F.col("WorkExp").cast("double"), F.col("ed_ord").cast("double"), role, country, *langs]

    def vector(self) -> Column:
        return array_to_vector(F.array(*self.expressions()))


def fit_survey_vocabulary(profiles: DataFrame, languages: int = 30) -> SurveyVocabulary:
    roles = sorted(r[0] for r in profiles.select("primary_role").distinct().collect() if r[0] is not None)
    countries = sorted(r[0] for r in profiles.select("country_grp").distinct().collect() if r[0] is not None)
    items = profiles.where(F.col("LanguageHaveWorkedWith").isNotNull()).select(
        C.split_tokens("LanguageHaveWorkedWith").alias("__l"))
    top = [r["language"] for r in S.top_tokens(items, "__l", languages, name="language").orderBy("rank").collect()]
    return SurveyVocabulary(tuple(roles), tuple(countries), tuple(top))
