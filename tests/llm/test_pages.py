"""URL verdicts, main text and archives of web pages; all pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from paylens.llm.main_text import extract_main_text
from paylens.llm.url_rules import judge_urls, site_rule
from paylens.llm.warc import page_of, read_archives, write_archives


def test_url_verdicts(spark):
    expected = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/27#a": ("example.org", "/en/27", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/fr/9": ("x.com", "/fr/9", "com/fr/", "allow"),
        "http://cheap-pills.example.net/": ("cheap-pills.example.net", "/", None, "block"),
        "http://notorg/": ("notorg", "/", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(url, "kept") for url in expected], "url string, extra string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows).collect()} == expected


def test_site_rules_with_capitals_in_their_path(spark):
    rows = spark.createDataFrame([("http://example.org/Docs/1",), ("http://example.org/docs/1",)], "url string")
    found = judge_urls(rows, (site_rule("block", "example.org/Docs/"),)).collect()
    assert [r.verdict for r in found] == ["block", "allow"]


def test_main_text(spark):
    page = (
        "<html><head><title>t</title><script>var t='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='ad'>Buy now.</div><article><h1>A &amp; B</h1><p>First  part\n of the <b>text</b>.<p>Second one.</article>"
        "<div class='comments'><p>I disagree with this.</p></div><footer>&copy; x</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div><<p")], "page_id long, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    assert found[1] == ("A & B\nFirst part of the text.\nSecond one.", 41) and found[2] == found[3] == ("", 0)


def test_archives_round_trip_in_small_splits(spark, tmp_path):
    random.seed(6)
    # Random letters barely compress, so magic numbers and split boundaries fall inside records.
    pages = [(i, f"http://x/{i}\n", "".join(random.choices("abcdefghé\x1f\x8b\x08", k=random.randint(0, 9000)))) for i in range(200)]
    pages += [(500, None, None), (501, "u", ""), (502, "u", pages[7][2])]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{tmp_path}/w")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_archives(spark, f"{tmp_path}/w").withColumn("page", page_of("record_id")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    texts = {i: (html or "").encode() for i, _, html in pages}
    assert sorted(r.page for r in rows) == sorted(texts)
    for row in rows:
        data = texts[row.page]
        first = min(i for i, other in texts.items() if other == data)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), digest)
        assert row.record_type == ("response" if first == row.page else "revisit")
        assert row.refers_to == (None if first == row.page else f"urn:page:{first}")
        assert row.payload is None if first != row.page else bytes(row.payload) == data


def test_pages_without_optional_tags(spark):
    article = "<article><h1>The bridge</h1><p>The river had risen during the night, and the lower meadows stood under water.</p></article>"
    heads = ["<head><title>x</title></head><body>", "<head><title>x</title><meta charset=utf-8>", "<title>x</title>", "<!doctype html><html><head><style>p {}</style>\n<nav><a href=/>Home</a></nav>"]
    rows = spark.createDataFrame([(i, head + article) for i, head in enumerate(heads)], "page_id long, html string")
    found = {r.text for r in extract_main_text(rows).collect()}
    assert found == {"The bridge\nThe river had risen during the night, and the lower meadows stood under water."}


def test_archives_that_spark_would_unpack_are_refused(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(b"")
    with pytest.raises(ValueError, match="rename"):
        read_archives(spark, str(tmp_path))
