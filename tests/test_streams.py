"""Streaming advert counts: restart without double counting, and equality with the batch queries."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from paylens.plans import postings, streams
from paylens.sources import schemas
from paylens.streaming import advert_streams as AS


def _advert(job_id, date, salary, skills):
    row = {f.name: None for f in schemas.POSTINGS.fields}
    row.update(job_id=job_id, job_posted_date=date, salary_year_avg=salary, job_skills=skills)
    return tuple(row[f.name] for f in schemas.POSTINGS.fields)


# Small adverts made up for the test, with odd rows: unparsable and missing
# dates, NaN and missing salaries, a salary outside the fences, a repeated row,
# a skill repeated inside one advert and a late row for an earlier month.
FIRST = [
    _advert(1, "2023-01-05 10:00:00", 100.0, "['python', 'sql']"),
    _advert(2, "2023-01-20 11:30:00", 120.0, "['python', 'python']"),
    _advert(2, "2023-01-20 11:30:00", 120.0, "['python', 'python']"),
    _advert(3, "2023-02-01 00:00:00", float("nan"), "['excel']"),
    _advert(4, "not a date", 110.0, "['sql']"),
    _advert(5, None, 90.0, None),
]
SECOND = [
    _advert(6, "2023-02-14 09:00:00", 105.0, "['r', 'sql']"),
    _advert(7, "2023-01-31 23:59:59", 95.0, "[]"),
    _advert(8, "2023-03-03 08:00:00", 5000.0, "['go']"),
    _advert(9, "2023-03-04 08:00:00", None, "['go', \"it's\"]"),
]
LO, HI = 50.0, 200.0


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.POSTINGS).coalesce(1).write.parquet(os.path.join(folder, name))


def _stage(spark, folder, name, rows):
    """Write a batch into a staging folder, then move its one part file into the watched folder."""
    staging = tempfile.mkdtemp(prefix="stage-", dir=os.path.dirname(folder))
    _write(spark, rows, staging, "batch")
    part = [f for f in os.listdir(os.path.join(staging, "batch")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, "batch", part), os.path.join(folder, f"{name}.parquet"))


def _batch_months(spark, rows):
    df = spark.createDataFrame(rows, schemas.POSTINGS)
    kept = df.where(F.col("salary_year_avg").between(LO, HI) & ~F.isnan("salary_year_avg"))
    return postings.monthly_volume(postings.add_posting_fields(kept)).collect()


def _batch_skills(spark, rows):
    df = postings.add_posting_fields(spark.createDataFrame(rows, schemas.POSTINGS))
    return (df.where(F.col("posted_at").isNotNull())
            .select(F.date_format("posted_at", "yyyy-MM").alias("month"), F.explode("skills_list").alias("skill"))
            .groupBy("month", "skill").count().collect())


def test_month_stream_resumes_without_double_counting(spark, same_rows):
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "adverts")
    os.makedirs(source)
    ckpt, sink = os.path.join(root, "ckpt"), os.path.join(root, "sink")
    _stage(spark, source, "part-0", FIRST)
    first = AS.monthly_volume_stream(spark, source, LO, HI, ckpt, sink).collect()
    same_rows(first, _batch_months(spark, FIRST))
    _stage(spark, source, "part-1", SECOND)
    second = AS.monthly_volume_stream(spark, source, LO, HI, ckpt, sink).collect()
    same_rows(second, _batch_months(spark, FIRST + SECOND))
    # Late January row from the second file lands in January.
    assert dict((r["month"], r["postings"]) for r in second)["2023-01"] == 4
    again = AS.monthly_volume_stream(spark, source, LO, HI, ckpt, sink).collect()
    same_rows(again, second)


def test_skill_stream_resumes_without_double_counting(spark, same_rows):
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "adverts")
    os.makedirs(source)
    ckpt, sink = os.path.join(root, "ckpt"), os.path.join(root, "sink")
    _stage(spark, source, "part-0", FIRST)
    same_rows(AS.skill_demand_stream(spark, source, ckpt, sink).collect(), _batch_skills(spark, FIRST))
    _stage(spark, source, "part-1", SECOND)
    both = AS.skill_demand_stream(spark, source, ckpt, sink, max_files_per_trigger=1).collect()
    same_rows(both, _batch_skills(spark, FIRST + SECOND))
    assert ("2023-01", "python", 5) in [tuple(r) for r in both]


def test_stream_queries_match_batch_over_a_table(spark, data_root, same_rows):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        same_rows(streams.monthly_volume_stream_query(spark, folder).collect(),
                  postings.monthly_posting_volume_query(spark, folder).collect())
        raw = postings.load_postings(spark, folder)
        same_rows(streams.skill_demand_stream_query(spark, folder).collect(), _batch_skills(spark, raw.collect()))
