"""Token ids, licences, toxicity and benchmark items in texts; all texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from paylens.llm.decontaminate import drop_contaminated, find_items
from paylens.llm.licences import NOTICES, scan_licences
from paylens.llm.tokenize import ByteBpe, encode_and_decode, read_ranks
from paylens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_token_ids_equal_those_of_the_public_library(tokenizer_dir):
    ranks = read_ranks(tokenizer_dir)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    signs = [*" \n\t\xa0　\x1c'sab1½²!é한", "\U00012000", "\U00010d40", "  ", "'re", " the"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 12))) for _ in range(4000)]
    texts += ["ab" * 20_000 + "c", "a" * 30_000, "<|endoftext|>"]
    codec = ByteBpe(ranks)
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_odd_rows_round_trip(odd_docs, tokenizer_dir):
    for row in encode_and_decode(odd_docs, read_ranks(tokenizer_dir)).collect():
        assert bytes(row.decoded) == (row.text or "").encode()


def test_licence_phrases_and_notices(spark, odd_docs):
    texts = [
        "MIT license mit License, CC-BY x",
        "see the GNU General\nPublic License",
        "Permission is hereby granted, free of charge, to any person obtaining one copy of this software",
        "the mit, the license",
    ]
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (3, 0, 4, "cc-by,mit"), (1, 2, 2, "gpl"), (0, None, None, ""), (0, None, None, ""),
    ]
    assert rows[2].labels == "mit" and 0.8 <= rows[2].score < 1 and rows[3].labels == ""
    odd = {r.doc_id: (r.n_words, r.words) for r in scan_licences(odd_docs).collect()}
    assert odd[0] == (0, "w") and odd[3] == (1, "w")


def test_notices_with_changed_words(spark):
    notice = next(notice for notice in NOTICES if notice.label == "isc")
    words, rows = notice.text.split(), []
    key = range(len(notice.key.split()))
    for changed in combinations([k for k in range(len(words)) if k not in key], 2):
        rows.append((" ".join("x" if k in changed else word for k, word in enumerate(words)),))
    rows = [("before " * (i % 3) + text,) for i, (text,) in enumerate(rows)]
    found = scan_licences(spark.createDataFrame(rows, "text string")).collect()
    assert all(row.labels == "isc" and 0.8 <= row.score < 1 for row in found)


def test_toxicity_on_held_out_rows(spark, odd_docs):
    random.seed(2)
    words, bad = [f"w{i}" for i in range(500)], ["vile", "rotten"]
    rows = [(i, " ".join(random.choices(words, k=40) + bad * (i % 4 == 0)), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.drop("text")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in scored) >= 590
    unlabelled = drop_toxic(odd_docs, labels.where("false"))
    assert unlabelled.count() == 10 and unlabelled.columns == odd_docs.columns


@pytest.mark.parametrize("answer", [False, True])
def test_benchmark_items_are_found_also_reworded(spark, odd_docs, answer):
    random.seed(4)
    words = [f"w{i}" for i in range(4000)]
    items = [random.choices(words, k=30) for _ in range(12)]
    docs = [random.choices(words, k=200) for _ in range(60)]
    docs[3][50:80] = items[5]
    reworded = list(items[7])
    reworded[4] = reworded[11] = "other"
    docs[9][120:150] = reworded
    bench = [(i, " ".join(item), " ".join(item[-3:])) for i, item in enumerate(items)] + [(90, None, None), (91, "", "")]
    benchmark = spark.createDataFrame(bench, "item_id long, text string, answer string")
    benchmark = benchmark if answer else benchmark.drop("answer")
    table = spark.createDataFrame([(i, " ".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(table, benchmark).collect()} == {(3, 5), (9, 7)}
    assert drop_contaminated(odd_docs, benchmark).count() == 10


def test_copies_of_a_large_benchmark_are_all_found(spark):
    random.seed(8)
    words = [f"w{i}" for i in range(6000)]
    items = [random.choices(words, k=38) for _ in range(700)]
    docs = [random.choices(words, k=90) + item + random.choices(words, k=90) for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(table, benchmark).collect()} == {(i, i) for i in range(700)}


def test_copies_of_long_benchmark_items_are_found(spark):
    random.seed(9)
    words = [f"w{i}" for i in range(6000)]
    items = [random.choices(words, k=size) for size in (65, 600, 1200, 3000)]
    docs = [random.choices(words, k=90) + item + random.choices(words, k=90) for item in items] + [random.choices(words, k=900)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(table, benchmark).collect()} == {(i, i) for i in range(4)}


def test_reworded_copies_of_one_sentence_are_found(spark):
    random.seed(10)
    words = [f"w{i}" for i in range(4000)]
    item, common = random.choices(words, k=30), ["and", "so", "it", "was"]
    item[::3] = [common[i % 4] for i in range(10)]
    reworded = [f"other{i}" if i % 3 == 0 else word for i, word in enumerate(item)]
    docs = [random.choices(words, k=80) + common for _ in range(40)]
    docs[6][20:50] = reworded
    benchmark = spark.createDataFrame([(1, " ".join(item) + ".")], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_items(table, benchmark).collect()] == [(6, 1)]
