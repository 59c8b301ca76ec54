"""The job-advert study: cleaning, benchmark enrichment and pay summaries.

Each ``*_query(spark, data_dir)`` reads the raw tables of a data folder and
returns the result as a DataFrame; the plain functions take and return
DataFrames so they compose.  ``clean_postings`` and ``enrich_postings`` are one
lazy plan: a one-row broadcast carries the IQR fences and a broadcast join of at
most one row per mapped occupation code carries the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import domain
from paylens.functions import columns as C
from paylens.operators import summaries as S
from paylens.operators.quantiles import attach_row, null_safe_join, quantiles
from paylens.sources import schemas
from paylens.sources.tables import StageStore, read_table, with_file_order
from paylens.sources.workbooks import Cell, first_sheet

SALARY = "salary_year_avg"
ROW_ORDER = "row_id"

CLEAN_COLUMNS = [f.name for f in schemas.POSTINGS.fields] + ["posted_at", "seniority", "skills_list"]
ENRICHED_COLUMNS = CLEAN_COLUMNS + [
    "occ_code", "OCC_TITLE", "A_MEAN", "A_MEDIAN", "A_PCT10", "A_PCT25", "A_PCT75", "A_PCT90", "salary_gap",
]
BENCHMARK_COLUMNS = ["OCC_CODE", "OCC_TITLE", *domain.WAGE_COLUMNS]


def _has_salary() -> Column:
    return F.col(SALARY).isNotNull() & ~F.isnan(F.col(SALARY))


# ---------------------------------------------------------------------------
# Cleaning and enrichment
# ---------------------------------------------------------------------------


def iqr_fences(df: DataFrame, value: str, k: float = domain.IQR_K) -> DataFrame:
    """One row: ``lo`` and ``hi`` fences q1 - k*IQR and q3 + k*IQR of ``value`` (exact quartiles)."""
    q = quantiles(df, [], value, {"__q1": 0.25, "__q3": 0.75}, count_name=None)
    iqr = F.col("__q3") - F.col("__q1")
    return q.select((F.col("__q1") - k * iqr).alias("lo"), (F.col("__q3") + k * iqr).alias("hi"))


def iqr_bounds(df: DataFrame, value: str, k: float = domain.IQR_K) -> tuple[float | None, float | None]:
    """The two IQR fences of ``value``, computed once by a small job of their own.

    Two numbers reach the driver and enter later plans as literals, so every
    plan built on the cleaned adverts stays flat instead of repeating the
    quantile plan of the fences wherever the cleaned rows are used.
    """
    row = iqr_fences(df, value, k).collect()
    return (row[0]["lo"], row[0]["hi"]) if row else (None, None)


def iqr_filter(
    df: DataFrame, value: str, k: float = domain.IQR_K, fences: tuple[float | None, float | None] | None = None
) -> DataFrame:
    """Keep rows with ``value`` inside the IQR fences, bounds inclusive.

    The fences are computed once, unless the caller already has them.
    """
    lo, hi = fences if fences is not None else iqr_bounds(df, value, k)
    if lo is None:
        return df.where(F.lit(False))
    return df.where(F.col(value).between(F.lit(lo), F.lit(hi)))


def add_posting_fields(df: DataFrame) -> DataFrame:
    """Parsed posting time, seniority from the free title and the parsed skill list."""
    date_ok = F.col("job_posted_date").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return df.withColumns(
        {
            "posted_at": F.when(date_ok, C.to_time("job_posted_date")),
            "seniority": C.extract_seniority("job_title"),
            "skills_list": C.parse_skills("job_skills"),
        }
    )


def salary_fences(raw: DataFrame) -> tuple[float | None, float | None]:
    """The IQR fences of advertised salary over the salaried adverts (repeated rows counted)."""
    return iqr_bounds(raw.where(_has_salary()), SALARY)


def clean_postings(raw: DataFrame, fences: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Salaried adverts inside the IQR fences, with posted_at, seniority and skills_list.

    Rows without salary go first, then the fences are taken over the salaried
    rows (repeated rows counted), unless ``fences`` from :func:`salary_fences`
    are given.  Extra input columns pass through.
    """
    salaried = raw.where(_has_salary())
    return add_posting_fields(iqr_filter(salaried, SALARY, fences=fences))


def posting_attrition(raw: DataFrame, fences: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Adverts left after each cleaning filter: raw, salary present, inside the IQR fences."""
    lo, hi = fences if fences is not None else salary_fences(raw)
    inside = F.col(SALARY).between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
    steps = [
        ("raw", F.lit(True)),
        ("salary_present", _has_salary()),
        ("within_iqr_fences", inside),
    ]
    return S.attrition(raw.select(SALARY), steps).select(
        F.col("step").cast("int"), "name", "rows_in", "rows_out", "dropped", "pct_dropped"
    )


def typed_benchmark(bench: DataFrame) -> DataFrame:
    """One row per OCC_CODE: the first sheet row (smallest row_no), wages read as numbers.

    ``min_by`` keeps the first row with a map-side partial aggregate, so a
    repeated code never gathers in one task.  Deduplication happens before the
    wage text is converted.
    """
    first = bench.where(F.col("OCC_CODE").isNotNull()).groupBy("OCC_CODE").agg(
        F.min_by(F.struct("OCC_TITLE", *domain.WAGE_COLUMNS), F.col("row_no")).alias("__first")
    )
    return first.select(
        "OCC_CODE",
        F.col("__first.OCC_TITLE").alias("OCC_TITLE"),
        *[C.to_number(F.col(f"__first.{c}")).alias(c) for c in domain.WAGE_COLUMNS],
    )


# A number without thousands separators, as some workbooks hold it in text cells.
PLAIN_NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", re.ASCII)


def wage_of(cell: Cell | None) -> float | None:
    """The wage in a workbook cell; None where it is not published, top-coded or not a plain number."""
    return float(cell.text) if cell and (cell.is_number or PLAIN_NUMBER.fullmatch(cell.text)) else None


def benchmark_from_workbooks(workbooks: DataFrame) -> DataFrame:
    """The wage benchmark of each yearly workbook: one row per workbook and occupation code.

    Executors read the workbooks (columns ``workbook_id``, ``survey_year`` and ``content``) where they lie.
    Of a repeated code the first line of the sheet counts, even if its wages are missing. Lines without a
    code are left out, as are rows without a file.
    """
    wages = ", ".join(f"{name} double" for name in domain.WAGE_COLUMNS)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for book in batch.itertuples():
                lines = [
                    (book.workbook_id, place, line["OCC_CODE"].text, line["OCC_TITLE"].text if "OCC_TITLE" in line else None)
                    + tuple(wage_of(line.get(name)) for name in domain.WAGE_COLUMNS)
                    for place, line in enumerate(first_sheet(book.content))
                    if "OCC_CODE" in line and line["OCC_CODE"].text
                ]
                if lines:
                    yield pd.DataFrame(lines, columns=["workbook_id", "line", "OCC_CODE", "OCC_TITLE", *domain.WAGE_COLUMNS])

    files = workbooks.where(F.col("content").isNotNull()).select("workbook_id", "content")
    lines = files.mapInPandas(read, f"workbook_id long, line long, OCC_CODE string, OCC_TITLE string, {wages}")
    first = lines.groupBy("workbook_id", "OCC_CODE").agg(
        F.min_by(F.struct("OCC_TITLE", *domain.WAGE_COLUMNS), "line").alias("first"))
    years = workbooks.groupBy("workbook_id").agg(F.min("survey_year").alias("survey_year"))
    return first.join(years, "workbook_id").select("workbook_id", "survey_year", "OCC_CODE", "first.*")


def enrich_postings(
    clean: DataFrame, bench: DataFrame, title_to_code: dict[str, str] | None = None
) -> DataFrame:
    """Left-join cleaned adverts to the typed benchmark by occupation code; add salary_gap.

    The code comes from an exact lookup of job_title_short.  Only benchmark
    rows of mapped codes take part, so the broadcast side holds at most one
    row per code of the title map whatever the sheet size.
    """
    mapping = title_to_code or domain.TITLE_TO_OCC
    codes = sorted(set(mapping.values()))
    typed = typed_benchmark(bench.where(F.col("OCC_CODE").isin(*codes)))
    with_code = clean.withColumn("occ_code", C.map_values("job_title_short", mapping))
    joined = with_code.join(
        F.broadcast(typed.withColumnRenamed("OCC_CODE", "__code")),
        F.col("occ_code") == F.col("__code"),
        "left",
    ).drop("__code")
    return joined.withColumn("salary_gap", F.col(SALARY) - F.col("A_MEAN"))


def load_postings(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    raw = read_table(spark, data_dir, "postings")
    return with_file_order(raw, ROW_ORDER) if with_order else raw


def load_enriched(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    """Enriched adverts computed from the raw tables of ``data_dir``."""
    clean = clean_postings(load_postings(spark, data_dir, with_order))
    return enrich_postings(clean, read_table(spark, data_dir, "wage_benchmark"))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_postings(load_postings(spark, data_dir))


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Share of adverts with skills, a mapped code and a matched benchmark wage; gap mean and median."""
    counts = enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("skills_list") > 0).alias("with_skills"),
        F.count_if(F.col("occ_code").isNotNull()).alias("mapped"),
        F.count_if(F.col("A_MEAN").isNotNull()).alias("matched"),
        F.avg("salary_gap").alias("gap_mean"),
    )
    gap = quantiles(enriched, [], "salary_gap", {"gap_median": 0.5}, count_name=None)
    out = attach_row(counts, gap, how="left")

    def pct(c: str) -> Column:
        return F.try_divide(100.0 * F.col(c), F.col("rows"))

    return out.select(
        F.col("rows").cast("long"),
        F.col("with_skills").cast("long"),
        F.col("mapped").cast("long"),
        F.col("matched").cast("long"),
        pct("with_skills").alias("pct_with_skills"),
        pct("mapped").alias("pct_mapped"),
        pct("matched").alias("pct_matched"),
        "gap_mean",
        "gap_median",
    )


# ---------------------------------------------------------------------------
# Summaries of the cleaned and enriched adverts
# ---------------------------------------------------------------------------


def salary_summary(clean: DataFrame) -> DataFrame:
    """Count, mean, median, min and max salary and the first and last posting time."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(SALARY).alias("mean_salary"),
        F.min(SALARY).alias("min_salary"),
        F.max(SALARY).alias("max_salary"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
    )
    med = quantiles(clean, [], SALARY, {"median_salary": 0.5}, count_name=None)
    out = attach_row(agg, med, how="left")
    return out.select(
        "rows", "mean_salary", "median_salary", "min_salary", "max_salary", "first_posted", "last_posted"
    )


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Adverts per calendar month (yyyy-MM) of posted_at; empty months are absent."""
    return (
        clean.where(F.col("posted_at").isNotNull())
        .groupBy(F.date_format("posted_at", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def top_skills(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k skills named most often (repeats within a row count again), ties by skill."""
    total = clean.agg(F.count(F.lit(1)).alias("__rows"))
    top = S.top_tokens(clean, "skills_list", k, name="skill", count="mentions")
    out = attach_row(top, total, how="inner")
    return out.select(
        F.col("rank").cast("int"),
        "skill",
        F.col("mentions").cast("long"),
        (100.0 * F.col("mentions") / F.col("__rows")).alias("pct_of_postings"),
    )


def histogram_of(df: DataFrame, value: str, bins: int) -> DataFrame:
    return S.histogram(df, value, bins).select("count", "bin", "bin_low", "bin_high")


def gap_histogram(enriched: DataFrame, bins: int = 50) -> DataFrame:
    hist = histogram_of(enriched, "salary_gap", bins)
    stats = enriched.agg(F.avg("salary_gap").alias("gap_mean"))
    med = quantiles(enriched, [], "salary_gap", {"gap_median": 0.5}, count_name=None)
    return attach_row(attach_row(hist, stats, how="inner"), med, how="inner")


def _ranked_by(df: DataFrame, metric: str, tiebreak: str) -> DataFrame:
    # One row per group of an already aggregated table: the window is small.
    w = Window.orderBy(F.col(metric).desc(), F.col(tiebreak).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def pay_by_role(enriched: DataFrame) -> DataFrame:
    """Five rounded salary statistics and the row count per title, ranked by median."""
    stats = S.group_summary(
        enriched,
        ["job_title_short"],
        SALARY,
        names={"count": "postings", "mean": "mean_salary", "median": "median_salary", "std": "std_salary",
               "min": "min_salary", "max": "max_salary"},
    )
    ranked = _ranked_by(stats, "median_salary", "job_title_short")

    def r(c: str) -> Column:
        return C.round_even(c, 0).alias(c)

    return ranked.select(
        "job_title_short", F.col("postings").cast("long"), r("mean_salary"), r("median_salary"), r("std_salary"),
        r("min_salary"), r("max_salary"), "rank",
    )


def role_box_stats(enriched: DataFrame, k: int = 8) -> DataFrame:
    """Box statistics of salary for the k most common titles."""
    top = S.keep_top_categories(enriched, "job_title_short", k)
    return S.box_stats(top, ["job_title_short"], SALARY)


def pay_by_work_type(enriched: DataFrame) -> DataFrame:
    """Box statistics of salary for remote and on-site adverts (NULL flag left out)."""
    typed = enriched.withColumn(
        "work_type",
        F.when(F.col("job_work_from_home"), "Remote").when(~F.col("job_work_from_home"), "On-site"),
    )
    return S.box_stats(typed, ["work_type"], SALARY)


def pay_by_country(enriched: DataFrame, title: str | None = None, min_postings: int = domain.COUNTRY_MIN_POSTINGS) -> DataFrame:
    """Median salary per country with enough adverts, against the overall median of the kept rows."""
    rows = enriched if title is None else enriched.where(F.col("job_title_short") == title)
    overall = quantiles(rows, [], SALARY, {"overall_median": 0.5}, count_name=None)
    per = quantiles(rows.where(F.col("job_country").isNotNull()), ["job_country"], SALARY,
                    {"median_salary": 0.5}, count_name="postings")
    counts = rows.where(F.col("job_country").isNotNull()).groupBy("job_country").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    per = per.drop("postings").join(counts, "job_country").withColumnRenamed("__rows", "postings")
    kept = per.where(F.col("postings") >= min_postings)
    out = attach_row(kept, overall, how="inner").withColumn(
        "diff", F.col("median_salary") - F.col("overall_median")
    )
    out = out.withColumn("direction", C.direction("diff", "above", "below"))
    out = _ranked_by(out, "median_salary", "job_country")
    return out.select(
        "job_country", F.col("postings").cast("long"), "median_salary", "overall_median", "diff", "direction", "rank"
    )


def top_paying_countries(enriched: DataFrame, k: int = 10) -> DataFrame:
    return pay_by_country(enriched).where(F.col("rank") <= k)


def pay_by_seniority(enriched: DataFrame) -> DataFrame:
    """Median, mean and quartiles of salary per seniority level."""
    stats = S.group_summary(
        enriched, ["seniority"], SALARY, stats=("count", "mean", "median"),
        names={"count": "postings", "mean": "mean_salary", "median": "median_salary"},
        quantile_probs={"p25": 0.25, "p75": 0.75},
    )
    order = C.map_values("seniority", {lvl: i + 1 for i, lvl in enumerate(domain.SENIORITY_LEVELS)}).cast("int")
    return stats.select(
        "seniority", order.alias("level_order"), F.col("postings").cast("long"), "median_salary", "mean_salary",
        "p25", "p75",
    )


def skill_flag_stats(enriched: DataFrame, k: int = 20) -> DataFrame:
    """For the k most mentioned skills: adverts naming it, their share and median salary."""
    top = S.top_tokens(enriched, "skills_list", k, name="skill").select("skill")
    total = enriched.agg(F.count(F.lit(1)).alias("__rows"))
    per_row = enriched.select(SALARY, F.explode(F.array_distinct("skills_list")).alias("skill"))
    # At most k skills: a bounded broadcast.
    users = per_row.join(F.broadcast(top), "skill", "left_semi")
    counts = users.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    med = quantiles(users, ["skill"], SALARY, {"median_salary": 0.5}, count_name=None)
    out = top.join(counts, "skill", "left").join(med, "skill", "left")
    out = attach_row(out, total, how="inner")
    return out.select(
        "skill",
        F.coalesce(F.col("postings"), F.lit(0)).cast("long").alias("postings"),
        (100.0 * F.coalesce(F.col("postings"), F.lit(0)) / F.col("__rows")).alias("pct"),
        F.coalesce(F.col("median_salary"), F.lit(0.0)).alias("median_salary"),
    )


FACETS = ("job_title_short", "job_country", "seniority", "job_schedule_type")


def facet_values(enriched: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each explorer facet with their advert counts."""
    return S.distinct_values(enriched, FACETS).select("facet", "value", F.col("postings").cast("long"))


@dataclass(frozen=True)
class Facets:
    """Explorer filter: empty lists and false flags filter nothing."""

    titles: Sequence[str] = field(default_factory=tuple)
    countries: Sequence[str] = field(default_factory=tuple)
    levels: Sequence[str] = field(default_factory=tuple)
    schedules: Sequence[str] = field(default_factory=tuple)
    remote_only: bool = False
    no_degree_only: bool = False

    def predicate(self) -> Column:
        cond = F.lit(True)
        for col, values in (
            ("job_title_short", self.titles),
            ("job_country", self.countries),
            ("seniority", self.levels),
            ("job_schedule_type", self.schedules),
        ):
            if values:
                cond = cond & F.coalesce(F.col(col).isin(*values), F.lit(False))
        if self.remote_only:
            cond = cond & F.coalesce(F.col("job_work_from_home"), F.lit(False))
        if self.no_degree_only:
            cond = cond & F.coalesce(F.col("job_no_degree_mention"), F.lit(False))
        return cond


def filtered_count(enriched: DataFrame, facets: Facets = Facets()) -> DataFrame:
    return enriched.agg(
        F.count_if(facets.predicate()).cast("long").alias("matches"), F.count(F.lit(1)).cast("long").alias("total")
    )


def filtered_histogram(enriched: DataFrame, facets: Facets = Facets()) -> DataFrame:
    """Salary histogram of matching adverts with B = n div 20 clamped to 10..40; none if n <= 5."""
    kept = enriched.where(facets.predicate())
    bins = F.least(F.greatest(F.floor(F.col("__n") / 20), F.lit(10)), F.lit(40))
    hist = S.histogram(kept, SALARY, bins, min_values=6)
    return hist.select("bin", "bin_low", "bin_high", "count", F.col("values").cast("long").alias("matches"))


def filtered_top_skills(enriched: DataFrame, facets: Facets = Facets(), k: int = 10) -> DataFrame:
    kept = enriched.where(facets.predicate())
    top = S.top_tokens(kept, "skills_list", k, name="skill", count="mentions")
    return top.select(F.col("rank").cast("int"), "skill", F.col("mentions").cast("long"))


def posting_preview(enriched_in_order: DataFrame, facets: Facets = Facets(), n: int = 10) -> DataFrame:
    """The first n matching adverts in file order, with formatted salary text."""
    kept = enriched_in_order.where(facets.predicate())
    first = kept.orderBy(ROW_ORDER).limit(n)
    w = Window.orderBy(ROW_ORDER)
    return first.select(
        F.row_number().over(w).cast("int").alias("position"),
        "job_title", "company_name", "job_country", "seniority",
        C.money(SALARY).alias("salary_text"),
    )


def gap_by_title_seniority(enriched: DataFrame) -> DataFrame:
    """Per (title, seniority): rows, benchmark matches, median salary, benchmark mean, gap mean and median."""
    rows = enriched.where(F.col("job_title_short").isNotNull())
    keys = ["job_title_short", "seniority"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("A_MEAN").isNotNull()).alias("matched"),
        F.max("A_MEAN").alias("benchmark_mean"),
        F.avg("salary_gap").alias("mean_gap"),
    )
    stacked = rows.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("salary").alias("__m"), F.col(SALARY).alias("__x")),
                F.struct(F.lit("gap").alias("__m"), F.col("salary_gap").alias("__x")),
            )
        ).alias("__s"),
    ).select(*keys, "__s.*")
    med = quantiles(stacked, [*keys, "__m"], "__x", {"__med": 0.5}, count_name=None)
    med = med.groupBy(*keys).agg(
        F.max(F.when(F.col("__m") == "salary", F.col("__med"))).alias("median_salary"),
        F.max(F.when(F.col("__m") == "gap", F.col("__med"))).alias("median_gap"),
    )
    out = null_safe_join(counts, med, keys, "left")
    return out.select(
        *keys, F.col("postings").cast("long"), F.col("matched").cast("long"), "median_salary", "benchmark_mean",
        "mean_gap", "median_gap",
    )


def approx_title_pay_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per (title, country) from mergeable sketches; n is exact.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the group; the rank error is at most n / accuracy.
    """
    rows = enriched.where(F.col("job_title_short").isNotNull() & F.col("job_country").isNotNull())
    agg = rows.groupBy("job_title_short", "job_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(SALARY, [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return agg.select(
        "job_title_short", "job_country", F.col("n").cast("long"),
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("p75"),
    )


# ---------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------


def clean_postings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the adverts, store the cleaned table and its attrition, return the stored table."""
    raw = load_postings(spark, data_dir)
    store = StageStore(spark)
    fences = salary_fences(raw)
    store.write("posting_attrition", posting_attrition(raw, fences))
    return store.write_read("clean_postings", clean_postings(raw, fences).select(*CLEAN_COLUMNS))


def posting_attrition_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting_attrition(load_postings(spark, data_dir))


def wage_benchmark_typed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and type the benchmark sheet; store and return it."""
    typed = typed_benchmark(read_table(spark, data_dir, "wage_benchmark"))
    return StageStore(spark).write_read("wage_benchmark_typed", typed.select(*BENCHMARK_COLUMNS))


def benchmark_workbook_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the earlier yearly benchmarks from their workbooks; store and return the typed table."""
    typed = benchmark_from_workbooks(read_table(spark, data_dir, "wage_workbooks"))
    return StageStore(spark).write_read("benchmark_from_workbooks", typed)


def enrich_postings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned adverts, store the table and its coverage report, return the stored table."""
    enriched = load_enriched(spark, data_dir).select(*ENRICHED_COLUMNS)
    store = StageStore(spark)
    stored = store.write_read("enrich_postings", enriched)
    store.write("posting_enrichment_coverage", enrichment_coverage(stored))
    return stored


def posting_enrichment_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment_coverage(load_enriched(spark, data_dir))


def postings_column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = S.profile(load_postings(spark, data_dir))
    return prof.select(F.col("position").cast("int"), "column_name", "data_type", "rows", "missing", "pct_missing")


def posting_salary_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_summary(load_clean(spark, data_dir))


def monthly_posting_volume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_volume(load_clean(spark, data_dir))


def top_posting_skills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_skills(load_clean(spark, data_dir))


def salary_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_of(load_enriched(spark, data_dir), SALARY, 60)


def salary_gap_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_histogram(load_enriched(spark, data_dir))


def salary_density_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.density(load_enriched(spark, data_dir), SALARY, bins_for_scale=60, name="salary")


def salary_gap_density_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.density(load_enriched(spark, data_dir), "salary_gap", bins_for_scale=50, name="gap")


def pay_by_role_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_by_role(load_enriched(spark, data_dir))


def role_box_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return role_box_stats(load_enriched(spark, data_dir))


def pay_by_work_type_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_by_work_type(load_enriched(spark, data_dir))


def pay_by_country_query(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    return pay_by_country(load_enriched(spark, data_dir), title)


def top_paying_countries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_paying_countries(load_enriched(spark, data_dir))


def pay_by_seniority_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_by_seniority(load_enriched(spark, data_dir))


def skill_flag_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_flag_stats(load_enriched(spark, data_dir))


def posting_facet_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facet_values(load_enriched(spark, data_dir))


def filtered_posting_count_query(spark: SparkSession, data_dir: str, facets: Facets = Facets()) -> DataFrame:
    return filtered_count(load_enriched(spark, data_dir), facets)


def filtered_salary_histogram_query(spark: SparkSession, data_dir: str, facets: Facets = Facets()) -> DataFrame:
    return filtered_histogram(load_enriched(spark, data_dir), facets)


def filtered_top_skills_query(spark: SparkSession, data_dir: str, facets: Facets = Facets()) -> DataFrame:
    return filtered_top_skills(load_enriched(spark, data_dir), facets)


def posting_preview_query(spark: SparkSession, data_dir: str, facets: Facets = Facets()) -> DataFrame:
    return posting_preview(load_enriched(spark, data_dir, with_order=True), facets)


def benchmark_gap_by_title_seniority_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_by_title_seniority(load_enriched(spark, data_dir))


def approx_title_pay_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_title_pay_quantiles(load_enriched(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables as views under their names)
# ---------------------------------------------------------------------------

CLEANED_POSTINGS_CTE = """
WITH sal AS (
    SELECT * FROM postings WHERE salary_year_avg IS NOT NULL AND NOT isnan(salary_year_avg)
), fences AS (
    SELECT quantile_cont(salary_year_avg, 0.25) AS q1, quantile_cont(salary_year_avg, 0.75) AS q3 FROM sal
), clean AS (
    SELECT sal.*, try_strptime(job_posted_date, '%Y-%m-%d %H:%M:%S') AS posted_at
    FROM sal, fences
    WHERE salary_year_avg BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)
"""

MONTHLY_VOLUME_SQL = CLEANED_POSTINGS_CTE + """
SELECT strftime(posted_at, '%Y-%m') AS month, count(*) AS postings
FROM clean WHERE posted_at IS NOT NULL GROUP BY 1
"""

SALARY_SUMMARY_SQL = CLEANED_POSTINGS_CTE + """
SELECT count(*) AS rows, avg(salary_year_avg) AS mean_salary,
       quantile_cont(salary_year_avg, 0.5) AS median_salary,
       min(salary_year_avg) AS min_salary, max(salary_year_avg) AS max_salary,
       min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM clean
"""

ATTRITION_SQL = CLEANED_POSTINGS_CTE + """
, c AS (
    SELECT (SELECT count(*) FROM postings) AS c0, (SELECT count(*) FROM sal) AS c1, (SELECT count(*) FROM clean) AS c2
)
SELECT 1 AS step, 'raw' AS name, c0 AS rows_in, c0 AS rows_out, 0 AS dropped,
       CASE WHEN c0 > 0 THEN 0.0 END AS pct_dropped FROM c
UNION ALL
SELECT 2, 'salary_present', c0, c1, c0 - c1, CASE WHEN c0 > 0 THEN 100.0 * (c0 - c1) / c0 END FROM c
UNION ALL
SELECT 3, 'within_iqr_fences', c1, c2, c1 - c2, CASE WHEN c1 > 0 THEN 100.0 * (c1 - c2) / c1 END FROM c
"""

PAY_BY_ROLE_SQL = CLEANED_POSTINGS_CTE + """
, g AS (
    SELECT job_title_short, count(*) AS postings, avg(salary_year_avg) AS m,
           quantile_cont(salary_year_avg, 0.5) AS med, stddev_samp(salary_year_avg) AS s,
           min(salary_year_avg) AS lo, max(salary_year_avg) AS hi
    FROM clean WHERE job_title_short IS NOT NULL GROUP BY 1
)
SELECT job_title_short, postings, round_even(m, 0) AS mean_salary, round_even(med, 0) AS median_salary,
       round_even(s, 0) AS std_salary, round_even(lo, 0) AS min_salary, round_even(hi, 0) AS max_salary,
       CAST(row_number() OVER (ORDER BY med DESC, job_title_short ASC) AS INTEGER) AS rank
FROM g
"""

TYPED_BENCHMARK_SQL = """
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY OCC_CODE ORDER BY row_no) AS rn
        FROM wage_benchmark WHERE OCC_CODE IS NOT NULL
    ) WHERE rn = 1
)
SELECT OCC_CODE, OCC_TITLE,
""" + ",\n".join(
    f"    CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN CAST(trim({c}) AS DOUBLE) END AS {c}"
    for c in domain.WAGE_COLUMNS
) + "\nFROM first\n"

PAY_BY_COUNTRY_SQL = CLEANED_POSTINGS_CTE + """
, overall AS (SELECT quantile_cont(salary_year_avg, 0.5) AS overall_median FROM clean),
g AS (
    SELECT job_country, count(*) AS postings, quantile_cont(salary_year_avg, 0.5) AS median_salary
    FROM clean WHERE job_country IS NOT NULL GROUP BY 1 HAVING count(*) >= 50
)
SELECT job_country, postings, median_salary, overall_median, median_salary - overall_median AS diff,
       CASE WHEN median_salary - overall_median >= 0 THEN 'above' ELSE 'below' END AS direction,
       CAST(row_number() OVER (ORDER BY median_salary DESC, job_country ASC) AS INTEGER) AS rank
FROM g, overall
"""

TOP_PAYING_COUNTRIES_SQL = "SELECT * FROM (" + PAY_BY_COUNTRY_SQL + ") WHERE rank <= 10"

# Cleaned adverts with seniority, occupation code, benchmark wages and salary_gap, as in enrich_postings.
ENRICHED_POSTINGS_CTE = CLEANED_POSTINGS_CTE + """
, typed AS (""" + TYPED_BENCHMARK_SQL + """),
enriched AS (
    SELECT clean.*,
           CASE WHEN contains(lower(job_title), 'senior') OR contains(lower(job_title), 'lead')
                     OR contains(lower(job_title), 'principal') OR contains(lower(job_title), 'sr.') THEN 'Senior'
                WHEN contains(lower(job_title), 'junior') OR contains(lower(job_title), 'jr.')
                     OR contains(lower(job_title), 'jr ') OR contains(lower(job_title), 'entry') THEN 'Junior'
                ELSE 'Mid' END AS seniority,
           typed.OCC_CODE AS occ_code, typed.A_MEAN, salary_year_avg - typed.A_MEAN AS salary_gap
    FROM clean LEFT JOIN typed ON typed.OCC_CODE = CASE job_title_short
""" + "\n".join(f"        WHEN '{t}' THEN '{c}'" for t, c in domain.TITLE_TO_OCC.items()) + """
        END
)
"""

PAY_BY_SENIORITY_SQL = ENRICHED_POSTINGS_CTE + """
SELECT seniority,
       CAST(CASE seniority WHEN 'Junior' THEN 1 WHEN 'Mid' THEN 2 WHEN 'Senior' THEN 3 END AS INTEGER) AS level_order,
       count(*) AS postings, quantile_cont(salary_year_avg, 0.5) AS median_salary, avg(salary_year_avg) AS mean_salary,
       quantile_cont(salary_year_avg, 0.25) AS p25, quantile_cont(salary_year_avg, 0.75) AS p75
FROM enriched GROUP BY 1
"""

GAP_BY_TITLE_SENIORITY_SQL = ENRICHED_POSTINGS_CTE + """
SELECT job_title_short, seniority, count(*) AS postings, count(A_MEAN) AS matched,
       quantile_cont(salary_year_avg, 0.5) AS median_salary, max(A_MEAN) AS benchmark_mean,
       avg(salary_gap) AS mean_gap, quantile_cont(salary_gap, 0.5) AS median_gap
FROM enriched WHERE job_title_short IS NOT NULL GROUP BY 1, 2
"""

PAY_BY_WORK_TYPE_SQL = ENRICHED_POSTINGS_CTE + """
, typed_rows AS (
    SELECT CASE WHEN job_work_from_home THEN 'Remote' WHEN NOT job_work_from_home THEN 'On-site' END AS work_type,
           salary_year_avg AS v
    FROM enriched WHERE job_work_from_home IS NOT NULL
), q AS (
    SELECT work_type, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
           count(*) AS n
    FROM typed_rows GROUP BY 1
)
SELECT q.work_type, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers, n
FROM q JOIN typed_rows USING (work_type) GROUP BY q.work_type, q1, median, q3, n
"""

ROLE_BOX_STATS_SQL = ENRICHED_POSTINGS_CTE + """
, top AS (
    SELECT job_title_short FROM enriched WHERE job_title_short IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, job_title_short LIMIT 8
), rows_ AS (
    SELECT job_title_short, salary_year_avg AS v FROM enriched WHERE job_title_short IN (SELECT * FROM top)
), q AS (
    SELECT job_title_short, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, count(*) AS n
    FROM rows_ GROUP BY 1
)
SELECT q.job_title_short, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers, n
FROM q JOIN rows_ USING (job_title_short) GROUP BY q.job_title_short, q1, median, q3, n
"""


def _histogram_sql(value: str, bins: int) -> str:
    """Equal-width bins of ``value`` over the enriched adverts, as the histogram operator defines them."""
    return ENRICHED_POSTINGS_CTE + f"""
, vals AS (SELECT {value} AS v FROM enriched WHERE {value} IS NOT NULL AND NOT isnan({value})),
b AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
           count(*) AS n, avg(v) AS mean_v, quantile_cont(v, 0.5) AS median_v
    FROM vals
), grid AS (SELECT CAST(unnest(range(1, {bins} + 1)) AS INTEGER) AS bin, lo, hi, mean_v, median_v FROM b WHERE n > 0),
c AS (
    SELECT least(CAST(floor((v - lo) / ((hi - lo) / {bins})) AS INTEGER) + 1, {bins}) AS bin, count(*) AS cnt
    FROM vals, b GROUP BY 1
)
"""


SALARY_HISTOGRAM_SQL = _histogram_sql("salary_year_avg", 60) + """
SELECT coalesce(cnt, 0) AS count, bin, lo + (bin - 1) * ((hi - lo) / 60) AS bin_low,
       CASE WHEN bin = 60 THEN hi ELSE lo + bin * ((hi - lo) / 60) END AS bin_high
FROM grid LEFT JOIN c USING (bin)
"""

GAP_HISTOGRAM_SQL = _histogram_sql("salary_gap", 50) + """
SELECT coalesce(cnt, 0) AS count, bin, lo + (bin - 1) * ((hi - lo) / 50) AS bin_low,
       CASE WHEN bin = 50 THEN hi ELSE lo + bin * ((hi - lo) / 50) END AS bin_high,
       mean_v AS gap_mean, median_v AS gap_median
FROM grid LEFT JOIN c USING (bin)
"""

FACET_VALUES_SQL = ENRICHED_POSTINGS_CTE + """
SELECT 'job_title_short' AS facet, job_title_short AS value, count(*) AS postings
FROM enriched WHERE job_title_short IS NOT NULL GROUP BY 2
UNION ALL SELECT 'job_country', job_country, count(*) FROM enriched WHERE job_country IS NOT NULL GROUP BY 2
UNION ALL SELECT 'seniority', seniority, count(*) FROM enriched WHERE seniority IS NOT NULL GROUP BY 2
UNION ALL SELECT 'job_schedule_type', job_schedule_type, count(*) FROM enriched
WHERE job_schedule_type IS NOT NULL GROUP BY 2
"""

UNFILTERED_POSTING_COUNT_SQL = ENRICHED_POSTINGS_CTE + """
SELECT count(*) AS matches, count(*) AS total FROM enriched
"""
