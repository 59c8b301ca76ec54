"""Streaming counts over advert files as they arrive.

Both jobs read the advert table as a Structured Streaming file source (new
Parquet files in the folder are picked up on the next trigger), keep their
running counts in Spark's state store, and hand the complete result of every
micro-batch to :class:`EpochSink`.  Progress (which files were read, and the
counts so far) lives in the stream's checkpoint folder, so a restart with the
same checkpoint resumes where the last committed batch ended and no row is
counted twice.  Late rows for an earlier month simply add to that month's
count: the aggregation has no watermark, because its key space (months, or
months times skills) is small and bounded by the calendar and the skill
vocabulary, not by the number of adverts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import columns as C
from paylens.sources import schemas

MONTH_COUNTS = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("postings", T.LongType()),
])
SKILL_COUNTS = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("skill", T.StringType()),
    T.StructField("mentions", T.LongType()),
])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_postings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The advert table at ``source`` as a streaming DataFrame with the declared schema.

    ``source`` is a folder of Parquet files, or one Parquet file, in which case
    its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(schemas.POSTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, fs = _hadoop_path(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _posting_month() -> F.Column:
    """yyyy-MM of job_posted_date when it parses as a timestamp, else NULL."""
    return F.date_format(C.to_time("job_posted_date"), "yyyy-MM")


def month_volume_counts(adverts: DataFrame, lo: float, hi: float) -> DataFrame:
    """Running count of salaried adverts inside the fences [lo, hi] per posting month."""
    salary = F.col("salary_year_avg")
    kept = adverts.where(salary.isNotNull() & ~F.isnan(salary) & salary.between(F.lit(lo), F.lit(hi)))
    return (
        kept.select(_posting_month().alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def skill_mention_counts(adverts: DataFrame) -> DataFrame:
    """Running count of skill mentions per posting month; repeats within an advert count again."""
    items = adverts.select(_posting_month().alias("month"), F.explode(C.parse_skills("job_skills")).alias("skill"))
    return (
        items.where(F.col("month").isNotNull() & F.col("skill").isNotNull())
        .groupBy("month", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


class EpochSink:
    """``foreachBatch`` target that keeps every micro-batch's complete result.

    Batch ``n`` goes to ``<path>/epoch=<n>/attempt=<uuid>``.  A batch replayed
    after a failure writes a new attempt next to the old one (never over it);
    replays read the same files, so every finished attempt of an epoch holds
    the same rows.  :func:`latest_result` reads the newest finished epoch.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            f"{self.path}/epoch={epoch_id}/attempt={uuid.uuid4().hex}")


def latest_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The complete result of the newest epoch with a finished attempt (empty if none)."""
    base, fs = _hadoop_path(spark, path)
    best: tuple[int, str] | None = None
    if fs.exists(base):
        for epoch in fs.listStatus(base):
            name = epoch.getPath().getName()
            if not (epoch.isDirectory() and name.startswith("epoch=")):
                continue
            done = sorted(
                a.getPath().toString() for a in fs.listStatus(epoch.getPath())
                if a.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            n = int(name.split("=", 1)[1])
            if done and (best is None or n > best[0]):
                best = (n, done[0])
    if best is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(best[1])


def run_available(counts: DataFrame, checkpoint: str, sink: str, name: str | None = None) -> None:
    """Process every file present now, in as many micro-batches as the source allows, then stop."""
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(EpochSink(sink))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def monthly_volume_stream(
    spark: SparkSession, source: str, lo: float, hi: float, checkpoint: str, sink: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the monthly advert counts up to date with the files at ``source`` and return them."""
    counts = month_volume_counts(read_postings_stream(spark, source, max_files_per_trigger), lo, hi)
    run_available(counts, checkpoint, sink)
    return latest_result(spark, sink, MONTH_COUNTS)


def skill_demand_stream(
    spark: SparkSession, source: str, checkpoint: str, sink: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the monthly skill-mention counts up to date with the files at ``source`` and return them."""
    counts = skill_mention_counts(read_postings_stream(spark, source, max_files_per_trigger))
    run_available(counts, checkpoint, sink)
    return latest_result(spark, sink, SKILL_COUNTS)
