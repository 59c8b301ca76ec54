"""Fingerprints against a plain version of winnowing, and each document's successor against a sorted list."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from paylens.llm.fingerprints import RUN, WINDOW, compare_with_edited, likeness, winnowed, with_next


def selected_places(hashes: list[int], window: int) -> list[int]:
    """Places that winnowing selects: the rightmost smallest hash of every window."""
    places = []
    for start in range(max(1, len(hashes) - window + 1)):
        part = hashes[start : start + window]
        place = start + max(i for i, h in enumerate(part) if h == min(part))
        if place not in places:
            places.append(place)
    return places


def test_selection_matches_plain_winnowing(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["a", "bb", "ccc", "é", "7"]) for _ in range(n)) for n in (5, 6, 8, 9, 40, 300)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", winnowed(F.col("text"), 1, 1).alias("every"), winnowed(F.col("text")).alias("found"))
    runs: dict[int, str] = {}
    for row in rows.collect():
        words = row.text.split()
        # A fingerprint with windows of one run shows every run's hash.
        single = spark.createDataFrame([(row.text,)], "text string").select(winnowed(F.col("text"), RUN, 1)).first()[0]
        hashes = [h for h, _ in single]
        assert [place for _, place in single] == list(range(len(words) - RUN + 1))
        for place, h in enumerate(hashes):
            assert runs.setdefault(h, " ".join(words[place : place + RUN])) == " ".join(words[place : place + RUN])
        assert [place for _, place in row.found] == selected_places(hashes, WINDOW)
        assert [h for h, _ in row.found] == [hashes[place] for _, place in row.found]


def test_shared_passages_are_always_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    pairs = []
    for _ in range(60):
        shared = [word() for _ in range(RUN + WINDOW - 1)]
        pairs.append(tuple(" ".join([word() for _ in range(rng.randint(0, 20))] + shared + [word() for _ in range(rng.randint(0, 20))]) for _ in "ab"))
    found = spark.createDataFrame(pairs, "a string, b string").select(likeness(winnowed(F.col("a")), winnowed(F.col("b"))).alias("x"))
    assert all(row.x > 0 for row in found.collect())


@pytest.mark.parametrize("size", [1, 2, 7, 500])
def test_every_document_meets_the_next_one(spark, size):
    ids = random.Random(size).sample(range(-10_000, 10_000), size)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(5)
    found = {row.doc_id: row.next.text for row in with_next(docs, ["text"]).collect()}
    ordered = sorted(ids)
    assert found == {i: f"text {j}" for i, j in zip(ordered, ordered[1:] + ordered[:1])}


def test_edited_texts(spark, odd_docs):
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    found = {row.doc_id: row for row in compare_with_edited(odd_docs).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[i], len(texts[i]) // 2
        assert found[i].n_chars == len(text)
        assert found[i].edited == text[: len(text) - half] + texts[following][:half]
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[0].fingerprint == found[1].fingerprint == [] and found[0].near_next == 1
    assert found[4].fingerprint == found[5].fingerprint and found[4].near_next == 1
    assert 0.3 < found[6].near_edited < 0.9 and found[6].near_next == 0
    assert re.fullmatch(r"\s+", texts[2]) and len(found[2].fingerprint) == 1


def test_odd_ids(spark):
    rows = [(None, "a b c"), (3, None), (3, "d"), (3, "d"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert compare_with_edited(docs).count() == 5
    assert compare_with_edited(docs.limit(0)).count() == 0
