"""Long skill lists, impossible dates, empty samples, ties at a split's cut and resumed runs, on made-up rows."""

from __future__ import annotations

import ast
import datetime

from pyspark.sql import functions as F

from paylens.functions import columns as C
from paylens.ml.features import stratified_test_flag
from paylens.operators import quantiles as Q
from paylens.operators import stats
from paylens.plans.survey import survey_column_profile
from paylens.sources.tables import input_state, new_run_id


def test_skill_lists_of_any_length_and_escapes(spark):
    texts = [
        repr(["sql"] * 50_000),
        repr(["x" * 200_000, "r"]),
        repr(["it's", 'say "hi"', "a\nb", "back\\slash", "tab\t", "power bi"]),
        "[]",
        "['sql', 'r', ]",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", C.parse_skills("t").alias("s"))
    for row in rows.collect():
        assert row.s == ast.literal_eval(texts[row.i])
    broken = spark.createDataFrame([("[sql, r]",), ("['sql', 'r",), (None,)], "t string")
    assert [r[0] for r in broken.select(C.parse_skills("t")).collect()] == [[], [], []]


def test_impossible_dates_are_null(spark):
    rows = spark.createDataFrame([("2023-02-30 10:00:00",), ("2023-03-01 10:00:00",), ("soon",), (None,)], "t string")
    assert [r[0] for r in rows.select(C.to_time("t")).collect()] == [None, datetime.datetime(2023, 3, 1, 10), None, None]


def test_rank_tests_give_a_row_for_empty_samples(spark):
    empty = spark.createDataFrame([], "v double, s int, g string")
    row = stats.mann_whitney(empty, "v", "s").first()
    assert (row.n_1, row.n_2, row.u_statistic, row.p_value) == (0, 0, None, None)
    row = stats.kruskal_wallis(empty, "v", "g", ["a", "b"]).first()
    assert (row.n_1, row.n_2, row.statistic, row.p_value) == (0, 0, None, None)


def test_stratified_split_takes_the_exact_share_despite_repeats(spark):
    rows = [("a", i // 7) for i in range(101)] + [("b", 1)] * 10
    flagged = stratified_test_flag(spark.createDataFrame(rows, "c string, k long"), "c", F.col("k"))
    taken = {r.c: r.n for r in flagged.where("is_test").groupBy("c").agg(F.count("*").alias("n")).collect()}
    assert taken == {"a": 20, "b": 2}


def test_quantiles_of_a_dominant_group_with_a_reserved_name(spark):
    rows = [("big", float(i * 37 % 900)) for i in range(900)] + [(f"g{i}", float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "w string, n double")
    found = {r.w: (r.size, r.half) for r in Q.quantiles(df, ["w"], "n", {"half": 0.5}, bucket_rows=50, count_name="size").collect()}
    assert found["big"] == (900, 449.5) and found["g7"] == (1, 7.0) and len(found) == 101


def test_feature_labels():
    names = ["job_title_short_Data Analyst", "job_title_short_Unknown", "seniority_Mid", "job_country_grp_Other", "skill_power bi", "job_work_from_home"]
    assert [C.feature_label(name, ["Data Analyst"]) for name in names] == [
        "Job title: Data Analyst", "job_title_short_Unknown", "Seniority: Mid", "Location: Other", "Skill: POWER BI", "Remote / Work from home",
    ]


def test_input_state_follows_the_files(spark, tmp_path):
    for name in ("a", "b"):
        spark.range(3).write.parquet(f"{tmp_path}/{name}/postings.parquet")
    first = input_state(spark, f"{tmp_path}/a", ["postings"])
    assert first == input_state(spark, f"{tmp_path}/a", ["postings"]) != input_state(spark, f"{tmp_path}/b", ["postings"])
    assert new_run_id() < new_run_id()


def test_absent_survey_columns_are_not_present(spark):
    table = spark.createDataFrame([("x",)], "DevType string")
    present = {(r.source, r.column_name): r.present for r in survey_column_profile(table, table).collect()}
    assert present["2023", "DevType"] and not present["2023", "AIBen"]
