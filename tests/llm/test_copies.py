"""Exact copies, near copies and repeated passages against brute force; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paylens.llm import near_dedup, substring_dedup
from paylens.llm.exact_dedup import drop_exact_copies, exact_copies


def test_exact_copies_with_a_dominant_text(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"t{i % 50}") for i in range(600)] + [(1000, None), (1001, "")]
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for row in found:
        group = groups[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))


def test_odd_rows(spark, odd_docs):
    kept = drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 5, 6, 7, 8, 9}
    classes = {r.doc_id: r.class_id for r in near_dedup.near_copies(odd_docs).collect()}
    assert len(classes) == 10 and classes[0] == classes[1] == 0 and classes[4] == classes[5] and classes[2] == 2
    removed = {r.doc_id: (r.n_bytes, r.n_removed) for r in substring_dedup.remove_repeats(odd_docs).collect()}
    assert removed[0] == (0, 0) and removed[5][0] == removed[5][1] > 100 and removed[7] == (20_000, 19_999)  # only the first letter is in no string that starts earlier


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(none).isEmpty() and near_dedup.near_copies(none).isEmpty()
    assert substring_dedup.remove_repeats(none).isEmpty()


def test_near_copies_are_linked_and_others_are_not(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(3000)]
    base = random.choices(words, k=300)
    docs, edited = [" ".join(random.choices(words, k=200)) for _ in range(40)], []
    for place in range(25):
        copy = list(base)
        copy[place * 10] = "changed"
        edited.append(" ".join(copy))
    rows = list(enumerate(docs + edited))
    classes = {r.doc_id: r.class_id for r in near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(classes[i] == i for i in range(40)) and {classes[i] for i in range(40, 65)} == {40}


def test_no_link_is_lost_in_families_on_one_template(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(5000)}"
    rows = []
    for family in range(8):
        base = [word() for _ in range(200)]
        for _ in range(50):  # most pairs are a little below the threshold, some above it
            text = list(base)
            for place in rng.sample(range(40), rng.randint(1, 3)):
                text[place * 5] = word()
            rows.append((len(rows), " ".join(text)))
    shingles = [set(zip(*(text.split()[k:] for k in range(5)))) for _, text in rows]
    classes = {r.doc_id: r.class_id for r in near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    close = [(i, j) for i in range(len(rows)) for j in range(i) if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])]
    assert len(close) > 1000 and all(classes[i] == classes[j] for i, j in close)


def test_a_repeated_sentence_does_not_hide_a_near_copy(spark):
    rng = random.Random(21)
    rows = []
    for _ in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        refrain = [f"w{rng.randrange(10**6)}" for _ in range(12)]
        rows += [(len(rows), " ".join(base)), (len(rows) + 1, " ".join(base + refrain * 300))]
    classes = {r.doc_id: r.class_id for r in near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert classes == {i: i - i % 2 for i in range(120)}


def test_texts_are_compared_only_if_their_rare_shingles_allow_it(monkeypatch):
    rng = random.Random(22)
    words = lambda size: [f"w{rng.randrange(10**6)}" for _ in range(size)]
    notice, looked_up = words(60), []
    texts = [" ".join(notice + words(40)) for _ in range(300)]  # all share a notice, none is like another
    texts += [" ".join(notice + words(4)) for _ in range(2)]
    bincount = near_dedup.np.bincount
    monkeypatch.setattr(near_dedup.np, "bincount", lambda x, *more, **named: looked_up.append(len(x)) or bincount(x, *more, **named))
    labels = near_dedup.joined_labels(texts, near_dedup.np.arange(302))
    assert len(set(labels)) == 301 and labels[300] == labels[301]
    assert sum(looked_up) < 20 * sum(len(text.split()) for text in texts)


def test_texts_of_a_bucket_are_linked_through_any_of_them(spark, monkeypatch):
    words = [f"w{i}" for i in range(130)]
    chain = [(i, " ".join(words[8 * i : 8 * i + 100])) for i in range(4)]  # only neighbours are similar enough
    rows = chain + [(9, "a text of its own with nothing in common")]
    texts = spark.createDataFrame(rows, "id long, text string")
    members = texts.selectExpr("7L as bucket", "id", "100L as size")
    for shingles in (500_000, 200, 50):
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", shingles)
        classes = near_dedup.connected_classes(near_dedup.bucket_links(members, texts)).collect()
        assert sorted((r.id, r.class_id) for r in classes) == [(i, 0) for i in range(4)]


def without_repeats(rows):
    """What remains of each text, by looking up every string among all earlier ones."""
    seen, expected = set(), {}
    for i, text in rows:
        data, gone = text.encode(), bytearray(len(text.encode()))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    return expected


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SORTED_PIECES", 40)
    random.seed(3)
    passages = ["".join(random.choices("abcdef gh", k=random.choice((90, 130, 400)))) for _ in range(8)]
    noise = lambda: "".join(random.choices("xyz w", k=random.randint(1, 150)))
    rows = [(i, "".join(random.choice(passages) if random.random() < 0.6 else noise() for _ in range(5))) for i in range(80)]
    rows += [(100, "ab" * 900), (101, "abc" * 400 + "ab" * 200), (102, ("x" * 70 + "y") * 30)]
    expected = without_repeats(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()} == expected


def test_short_lines_repeated_in_a_row_match_brute_force(spark):
    random.seed(12)
    letters = "abcdefghijklmnopqrstuvwxyz "
    line = lambda size: "".join(random.choices(letters, k=size))
    rows = [(i, line(random.randint(0, 150)) + line(30 + i % 39) * (3 + i % 3) + line(random.randint(0, 150))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()} == without_repeats(rows)


def test_pieces_around_a_frequent_line_are_compared_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "KEY_PIECES", 20, raising=False)
    monkeypatch.setattr(substring_dedup, "GATHERED_STRINGS", 20_000, raising=False)
    monkeypatch.setattr(substring_dedup, "SORTED_PIECES", 40)
    large_groups, compared = spark.sparkContext.accumulator(0), substring_dedup.repeats_among

    def counted(pieces):
        large_groups.add(int((pieces.groupby("key").size() > 100).sum()))
        return compared(pieces)

    monkeypatch.setattr(substring_dedup, "repeats_among", counted)
    random.seed(13)
    letters = "abcdefghijklmnopqrstuvwxyz "
    noise = lambda: "".join(random.choices(letters, k=120))
    lines = ["".join(random.choices(letters, k=size)) for size in (60, 130)]
    rows = [(i, noise() + lines[i % 2] + noise()) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()} == without_repeats(rows)
    assert large_groups.value == 0


def test_leaders_are_broadcast_or_shuffled_with_the_same_links(spark, monkeypatch):
    rng = random.Random(9)
    rows = []
    for _ in range(10):
        base = [f"w{rng.randrange(5000)}" for _ in range(150)]
        for _ in range(8):
            text = list(base)
            text[rng.randrange(150)] = "changed"
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = lambda: sorted((r.doc_id, r.class_id) for r in near_dedup.near_copies(docs).collect())
    broadcast = classes()
    monkeypatch.setattr(near_dedup, "BROADCAST_BYTES", -1)
    assert classes() == broadcast == [(i, i - i % 8) for i in range(80)]
