"""Advert features against each feature's own test, for few titles and for very many."""

from __future__ import annotations

import random
import tempfile

import pytest

from paylens.functions.columns import decode_one_hot
from paylens.ml import features as FT
from paylens.plans import models


def test_feature_table_with_case_variant_titles(spark):
    # Made-up adverts: two titles that differ only in case, a NULL title and a NULL country.
    rows = [
        (1, "Data Analyst", "Chile", "Mid", True, False, ["sql"], 70000.0),
        (2, "data analyst", None, "Senior", None, True, ["sql", "sql"], 90000.0),
        (3, None, "Chile", None, False, None, [], 50000.0),
    ]
    enriched = spark.createDataFrame(
        rows, "job_id long, job_title_short string, job_country string, seniority string, "
              "job_work_from_home boolean, job_no_degree_mention boolean, skills_list array<string>, "
              "salary_year_avg double")
    vocab = FT.fit_posting_vocabulary(enriched)
    names = vocab.names()
    assert "job_title_short_Data Analyst" in names and "job_title_short_data analyst" in names
    assert "job_title_short_Unknown" in names
    path = tempfile.mkdtemp(prefix="features-") + "/table"
    models.feature_table(enriched, vocab).write.parquet(path)
    stored = {r["job_id"]: dict(zip(names, r["features"])) for r in spark.read.parquet(path).collect()}
    assert stored[1]["job_title_short_Data Analyst"] == 1.0 and stored[1]["job_title_short_data analyst"] == 0.0
    assert stored[2]["job_title_short_data analyst"] == 1.0 and stored[2]["job_country_grp_Other"] == 1.0
    assert stored[3]["job_title_short_Unknown"] == 1.0 and stored[3]["job_work_from_home"] == 0.0
    assert stored[2]["skill_sql"] == 1.0 and stored[3]["skill_sql"] == 0.0


ADVERT = ("job_id long, job_title_short string, job_country string, seniority string, job_work_from_home boolean, "
          "job_no_degree_mention boolean, skills_list array<string>, salary_year_avg double")


def plain_features(vocab: FT.PostingVocabulary, title, country, level, flags, skills, profile: bool) -> list[float]:
    """The feature values of a row, one by one as each feature's own test states them."""
    values = []
    for _, kind, value in vocab.entries():
        if kind == "title":
            values.append((title if profile else title or "Unknown") == value)
        elif kind == "country" and value == "Other" and not profile:
            values.append(country not in vocab.countries)
        elif kind == "country":
            values.append(country == value)
        elif kind == "seniority":
            values.append(level == value)
        elif kind == "flag":
            values.append(bool(flags[value]))
        else:
            values.append(value in (skills or []))
    return [float(v) for v in values]


def test_sparse_rows_hold_what_each_feature_tests(spark):
    vocab = FT.PostingVocabulary(("Data Analyst", "Unknown", "data analyst"), ("Chile", "Peru"), ("Mid", "Senior"), ("go", "sql"))
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "Data Analyst", "data analyst", "Other"]), rng.choice([None, "Chile", "Peru", "Chad", "Other"]),
             rng.choice([None, "Mid", "Senior", "Lead"]), rng.choice([None, True, False]), rng.choice([None, True, False]),
             rng.choice([None, [], ["sql"], ["sql", "sql", None, "go"], ["job_work_from_home", "r"]]), 1.0) for i in range(200)]
    df = spark.createDataFrame(rows, ADVERT)
    for profile in (False, True):
        for row in vocab.encode(df, profile=profile).collect():
            flags = {name: row[name] for name in vocab.FLAGS}
            expected = plain_features(vocab, row.job_title_short, row.job_country, row.seniority, flags, row.skills_list, profile)
            assert row.features.toArray().tolist() == expected


def test_twenty_thousand_titles(spark):
    df = spark.range(40_000).selectExpr(
        "id as job_id", "concat('title ', id % 20000) as job_title_short", "'Peru' as job_country", "'Mid' as seniority",
        "true as job_work_from_home", "false as job_no_degree_mention", "array('sql') as skills_list",
        "double(if(id % 20000 < 10000, 50000, 90000)) as salary_year_avg")
    vocab = FT.fit_posting_vocabulary(df)
    assert len(vocab.titles) == 20_000
    encoded = FT.encode_postings(df, vocab)
    assert len(encoded._jdf.queryExecution().toString()) < 20_000
    row = encoded.where("job_id = 20007").first()
    assert len(row.features) == len(vocab.names()) and row.features.numNonzeros() == 5
    assert row.features[vocab.names().index("job_title_short_title 7")] == 1


def test_profile_predictions_name_their_strongest_features(spark):
    rows = [(i, ("Data Analyst", "Data Engineer")[i % 2], "Peru", ("Mid", "Senior")[i // 2 % 2], False, False, ["sql"] if i % 3 else [],
             50e3 + 40e3 * (i % 2) + 5e3 * (i // 2 % 2)) for i in range(120)]
    df = spark.createDataFrame(rows, ADVERT)
    vocab = FT.fit_posting_vocabulary(df)
    model = models.boosted(trees=3, depth=2).fit(FT.encode_postings(df, vocab))
    saved = models.SavedModel("", model, vocab.names(), vocab, 1e3, 0.9)
    profiles = spark.createDataFrame(
        [(1, "Data Engineer", "Peru", "Senior", False, ["sql"]), (2, "Pilot", "Mars", None, False, []), (3, "Data Analyst", "Mars", "Mid", False, None)],
        "request_id long, job_title_short string, job_country string, seniority string, remote boolean, skills array<string>")
    found = {row.request_id: row for row in models.predict_ranges(saved, profiles).collect()}
    weight = dict(zip(vocab.names(), model.featureImportances.toArray()))
    held = ["job_title_short_Data Engineer", "job_country_grp_Peru", "seniority_Senior", "skill_sql"]
    assert found[1].drivers == sorted(held, key=lambda name: (-weight[name], vocab.names().index(name)))[:3]
    assert found[1].prediction > found[3].prediction and found[1].high - found[1].low == pytest.approx(2e3)
    assert found[2].drivers == [] and found[2].prediction is None


def test_choice_comes_back_from_its_flags(spark):
    df = spark.createDataFrame([(0, 1, 0), (1, 1, 0), (None, 0, 0), (None, None, None)], "s_a int, s_b int, `s_c.d` int")
    assert [row[0] for row in df.select(decode_one_hot(["s_a", "s_b", "s_c.d"], "s_")).collect()] == ["b", "a", "b", None]


def test_fitting_partitions_take_many_rows_each(spark):
    rows = spark.range(1_000_000)
    assert models.spread_for_fitting(rows, "id").rdd.getNumPartitions() == models.LEAST_FITTING_PARTS


def test_adverts_are_stored_until_they_are_encoded(spark, monkeypatch):
    adverts = spark.createDataFrame(
        [(i, 1000.0 * i, "Data Analyst", "Sudan", "Mid", ["sql"], True, False, "not used") for i in range(20)],
        "job_id bigint, salary_year_avg double, job_title_short string, job_country string, seniority string, "
        "skills_list array<string>, job_work_from_home boolean, job_no_degree_mention boolean, company_name string")
    fit, seen = FT.fit_posting_vocabulary, []
    monkeypatch.setattr(models, "load_enriched", lambda *_: adverts)
    monkeypatch.setattr(FT, "fit_posting_vocabulary", lambda df: seen.append((df, df.storageLevel.useMemory)) or fit(df))
    data = models.posting_data(spark, "adverts")
    [(rows, stored)] = seen
    assert stored and not rows.storageLevel.useMemory
    assert data.rows.storageLevel.useMemory
    assert {(r.job_id, r.label) for r in data.rows.collect()} == {(i, 1000.0 * i) for i in range(20)}
    data.release()
