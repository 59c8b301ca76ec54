"""Streaming advert counts run over a data folder.

Each query brings its stream up to date with the advert files present now and returns the counts. Its
checkpoint, results and salary fences lie in the run's folder of the stage store. A call with the id of an
earlier run resumes it: only files that have arrived since are read. A call without one starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.plans.postings import SALARY, _has_salary, iqr_bounds, load_postings
from paylens.sources.tables import StageStore, table_path
from paylens.streaming import advert_streams as AS


def monthly_volume_stream_query(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Streamed count of cleaned salaried adverts per month.

    The fences come from the whole table when the run starts and stay the same when it resumes, so that one
    count never mixes two pairs.
    """
    name = "monthly_volume_stream_fences"
    store = StageStore(spark, run_id=run_id)
    if store.path(name) not in store.runs(name):
        lo, hi = iqr_bounds(load_postings(spark, data_dir).where(_has_salary()), SALARY)
        if lo is None:
            return spark.createDataFrame([], AS.MONTH_COUNTS)
        store.write(name, spark.createDataFrame([(lo, hi)], "lo double, hi double"))
    lo, hi = store.read(name).first()
    base = store.path("monthly_volume_stream")
    return AS.monthly_volume_stream(spark, table_path(data_dir, "postings"), lo, hi,
                                    f"{base}/checkpoint", f"{base}/result")


def skill_demand_stream_query(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Streamed count of skill mentions per month over all adverts."""
    base = StageStore(spark, run_id=run_id).path("skill_demand_stream")
    return AS.skill_demand_stream(spark, table_path(data_dir, "postings"), f"{base}/checkpoint", f"{base}/result")
