"""Filters on rows whose ids are missing or repeat; all texts are made up for the tests."""

from __future__ import annotations

import random

from paylens.llm.decontaminate import drop_contaminated
from paylens.llm.exact_dedup import drop_exact_copies
from paylens.llm.toxicity import drop_toxic

SCHEMA = "doc_id long, text string, kept string, rows int"


def kept_rows(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_exact_copies_leave_one_row_of_every_text(spark):
    rows = [(1, "a", "x", 1), (1, "b", "x", 1), (2, "a", "x", 1), (2, "a", "y", 2), (None, "a", "x", 1), (None, "c", "x", 1), (None, "c", "x", 1), (3, None, "x", 1), (4, "", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept_rows(kept) == sorted([(1, "b"), (2, "a"), (None, "c"), (4, "")], key=repr)


def test_benchmark_items_go_whatever_their_id(spark):
    rng = random.Random(4)
    text = lambda size: " ".join(f"w{rng.randrange(4000)}" for _ in range(size))
    item, clean = text(40) + ".", text(60)
    held = f"{text(30)} {item} {text(30)}"
    docs = spark.createDataFrame([(1, held, "x", 1), (1, clean, "x", 1), (None, held, "x", 1), (None, clean, "x", 1), (2, None, "x", 1)], SCHEMA)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert kept_rows(drop_contaminated(docs, benchmark)) == sorted([(1, clean), (None, clean), (2, None)], key=repr)


def test_toxic_texts_go_whatever_their_id(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        rows.append((i, " ".join(rng.choices(words, k=20) + ["vilest"] * toxic), "x", 1))
        labels.append((i, int(toxic)))
    clean, toxic = rows[1][1], rows[0][1]
    rows += [(None, toxic, "x", 1), (None, clean, "x", 1), (1, toxic, "x", 1)]
    kept = drop_toxic(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"))
    texts = kept_rows(kept)
    assert not [row for row in texts if "vilest" in row[1]]
    assert (None, clean) in texts and (1, clean) in texts and len(texts) == 401
