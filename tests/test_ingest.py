"""Workbooks, CSV exports and salary estimates on small files and rows made up for the tests."""

from __future__ import annotations

import io
import threading
import zipfile

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.ml.features import fit_posting_vocabulary
from paylens.plans import models as M
from paylens.plans.postings import add_posting_fields, benchmark_from_workbooks
from paylens.sources.tables import read_csv

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(rows: list[str], shared: list[str]) -> bytes:
    """An .xlsx file whose first sheet lies in the file of the second."""
    links = "".join(
        f'<Relationship Id="{name}" Type="http://x/{kind}" Target="{target}"/>'
        for name, kind, target in (
            ("r1", "worksheet", "worksheets/sheet2.xml"), ("r2", "worksheet", "/xl/worksheets/sheet1.xml"),
            ("r3", "sharedStrings", "sharedStrings.xml"))
    )
    parts = {
        "xl/workbook.xml": f'<workbook {NS} xmlns:r="http://r"><sheets><sheet name="a" sheetId="2" r:id="r1"/><sheet name="b" sheetId="1" r:id="r2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="http://p">{links}</Relationships>',
        "xl/sharedStrings.xml": f"<sst {NS}>{''.join(f'<si>{text}</si>' for text in shared)}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {NS}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {NS}><sheetData>{''.join(f'<row>{row}</row>' for row in rows)}</sheetData></worksheet>",
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return file.getvalue()


def test_benchmark_workbooks(spark):
    text = lambda value: f'<c t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    rows = [
        '<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c>' + text("A_MEDIAN") + text("A_PCT10"),
        text("11-1") + text(" Zoë ") + "<c/>" + text("*") + "<c><v>5.5E3</v></c>" + text(" 41.5 "),
        text("11-1") + text("later") + "<c/><c><v>7</v></c>",
        '<c r="A9" t="s"><v>3</v></c><c r="D9"><v>50000</v></c>' + text("1,234") + '<c t="b"><v>1</v></c>',
        '<c r="B5"><v>3</v></c>',
        "",
    ]
    book = workbook(rows, ["<t>OCC_CODE</t>", "<r><t>OCC_</t></r><r><t>TITLE</t></r>", "<t>A_MEAN</t>", "<t>22-2_x0009_</t>"])
    files = spark.createDataFrame([(1, 2013, book), (1, 2013, book), (2, 2014, None)], "workbook_id long, survey_year int, content binary")
    found = benchmark_from_workbooks(files).orderBy("OCC_CODE").collect()
    wages = [(r.OCC_CODE, r.OCC_TITLE, r.A_MEAN, r.A_MEDIAN, r.A_PCT10, r.A_PCT90) for r in found]
    assert wages == [("11-1", " Zoë ", None, 5500.0, 41.5, None), ("22-2\t", None, 50000.0, None, None, None)]


def test_csv_text_comes_back_exactly(spark, tmp_path):
    texts = [" a ", 'say "hi"', "back\\slash\\", "two\nlines\r\nand, more\r", "none", " NA", "é", '"', "\\", "N/A", "", None]
    rows = spark.createDataFrame([(i, text, i / 3) for i, text in enumerate(texts)], "i long, t string, x double")
    writer = rows.write.option("header", True).option("nullValue", "NA").option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/csv")
    schema = T.StructType.fromDDL("i long, t string, x double, absent int")
    found = sorted(read_csv(spark, f"{tmp_path}/csv", schema, multi_line=True).collect())
    assert [tuple(r) for r in found] == [(i, None if text in ("N/A", "") else text, i / 3, None) for i, text in enumerate(texts)]


def test_estimates_and_tuning_of_the_advert_model(spark, monkeypatch):
    titles, schema = ("Data Analyst", "Data Engineer"), (
        "job_id long, job_title_short string, job_title string, job_country string, job_posted_date string, job_skills string, "
        "job_work_from_home boolean, job_no_degree_mention boolean, salary_year_avg double")
    paid = [(i, titles[i % 2], "Senior" if i % 3 else "Jr", "Peru", None, "['sql']", None, False, 50e3 + 40e3 * (i % 2)) for i in range(90)]
    unpaid = [(1, titles[1], "x", "Chad", None, None, None, None, None)] * 2 + [(2, titles[0], None, None, None, "['r']", True, True, None), (3,) + (None,) * 8]
    adverts = spark.createDataFrame(paid + unpaid, schema)
    enriched = add_posting_fields(adverts.where("salary_year_avg is not null"))
    vocab = fit_posting_vocabulary(enriched)
    rows = vocab.encode(enriched).select("job_id", F.col("salary_year_avg").alias("label"), "features").persist()
    data = M.PostingData(vocab, rows.where("job_id % 5 > 0"), rows.where("job_id % 5 = 0"))
    saved = M.SavedModel("", M.boosted(trees=2, depth=1).fit(data.train), vocab.names(), vocab, 1e5, 0.5)
    found = M.impute_salaries(saved, adverts).orderBy("job_id").collect()
    assert [r.job_id for r in found] == [1, 1, 2, 3] and found[0] == found[1]
    assert found[0].imputed_salary > found[2].imputed_salary > 0
    assert all(r.low == 0 and r.high == r.imputed_salary + 1e5 for r in found)

    monkeypatch.setattr(M, "TUNED_DEPTHS", (1, 6))
    tuned = M.tune_boosted(data, trees=1).collect()
    best = min(tuned, key=lambda r: (r.cv_rmse, r.max_depth, r.learning_rate))
    assert [(r.max_depth, r.learning_rate) for r in tuned] == [(1, 0.1), (1, 0.3), (6, 0.1), (6, 0.3)]
    assert [r for r in tuned if r.is_best] == [best]
    assert all((r.test_rmse is not None) == (r.is_best or (r.max_depth, r.learning_rate) == (6, 0.3)) for r in tuned)


def test_tuning_fits_run_side_by_side_in_few_tasks(spark, monkeypatch):
    rows = spark.range(120).repartition(8).selectExpr("id AS job_id", "1e4 * (id % 7) AS label", "array(double(id % 2), double(id % 3 = 0)) AS flags")
    rows = rows.withColumn("features", array_to_vector("flags"))
    fit, parts, together = GBTRegressor.fit, [], threading.Barrier(len(M.TUNED_DEPTHS) * len(M.TUNED_RATES) * M.TUNING_FOLDS + 1)

    def fit_with_others(model, train, params=None):
        parts.append(train.rdd.getNumPartitions())
        if len(parts) <= together.parties:
            together.wait(60)  # breaks unless all of these fits are under way
        return fit(model, train, params)

    monkeypatch.setattr(GBTRegressor, "fit", fit_with_others)
    assert M.tune_boosted(M.PostingData(None, rows.where("job_id % 5 > 0"), rows.where("job_id % 5 = 0")), trees=1).count() == 4
    assert set(parts) == {1} and len(parts) - together.parties in (0, 1)
