"""Licence notices in texts, found through an index of rare licence words and their positions.

Every licence phrase is indexed by its rarest words, measured over the whole corpus, and by where in the
phrase they stand. A text is searched for those words only. Each hit, less its position in the phrase,
gives the place where the phrase would have to start; the other words are then compared at their places.
Short phrases must match whole. A long notice is laid around its key phrase, which must stand whole; some of its
other words may differ.
All of it is column expressions over each row's own words: nothing is shuffled but the word counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import read_corpus

#: A word: a run of digits, lower-case letters a-z and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence, each with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """A licence's standard wording, its label and the key phrase that must stand in it."""

    label: str
    text: str
    key: str


NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "the gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("apache", "licensed under the apache license version 2 0", "the apache license"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "permission to use copy modify"),
)
#: The share of a notice's weight that must be in place.
LEAST_SHARE = 0.8


def rarity(docs: DataFrame, words_col: str, vocabulary: set[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over all rows of ``docs``."""
    # The empty word stands for the row itself, so one pass gives the number of rows too.
    held = F.array_append(F.array_intersect(words_col, F.array(*map(F.lit, sorted(vocabulary)))), "")
    counts = {row.word: row["count"] for row in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {word: math.log((1 + total) / (1 + counts.get(word, 0))) + 1 for word in vocabulary}


def hits_of(words: Column, hits: Column, word: str) -> Column:
    """The places among ``hits`` where ``word`` stands."""
    return F.filter(hits, lambda hit: F.get(words, hit) == word)


def starts_of(words: Column, hits: Column, phrase: list[str], anchor: int) -> Column:
    """Places where all words of ``phrase`` stand, given the places ``hits`` of rare words."""

    def stands(hit: Column) -> Column:
        checks = [F.get(words, hit + (k - anchor)) == word for k, word in enumerate(phrase)]
        whole = hit >= anchor
        for check in checks:
            whole = whole & F.coalesce(check, F.lit(False))
        return whole

    return F.transform(F.filter(hits, stands), lambda hit: hit - anchor)


def notice_share(words: Column, key_starts: Column, notice: list[str], key: list[str], weight: dict[str, float]) -> Column:
    """The largest share of the notice's weight that stands in place around any place of its key phrase."""
    total = sum(weight[word] for word in notice)
    before = next(k for k in range(len(notice)) if notice[k : k + len(key)] == key)

    def share(start: Column) -> Column:
        found = F.lit(0.0)
        for k, word in enumerate(notice):
            place = start + (k - before)
            found = found + F.when((place >= 0) & (F.get(words, place) == word), weight[word]).otherwise(0.0)
        return found / total

    return F.coalesce(F.array_max(F.transform(key_starts, share)), F.lit(0.0))


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the licence findings of each text to ``docs``.

    ``n_words`` counts words; ``n_base`` the places where a phrase of ``PHRASES`` stands, ``first_word``
    and ``last_word`` are the smallest and largest of them (words from 0) and ``base_labels`` their labels.
    ``labels`` adds those of notices that stand in the text, perhaps with some words changed. ``score`` is
    1 for a whole phrase, else the best notice's share in place. NULL and empty texts have no words, no
    places, empty labels and score 0.
    """
    notices = [(notice, notice.text.split(), notice.key.split()) for notice in NOTICES]
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    vocabulary = {w for _, text, key in notices for w in text + key} | {w for phrase, _ in phrases for w in phrase}
    words = F.regexp_extract_all(F.translate(F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0)
    weight = rarity(docs.select(words.alias("words")), "words", vocabulary)

    rarest = lambda phrase: max(range(len(phrase)), key=lambda k: (weight[phrase[k]], -k))
    looked_up = {phrase[rarest(phrase)] for phrase, _ in phrases} | {key[rarest(key)] for *_, key in notices}
    place = F.transform("words", lambda word, i: F.when(word.isin(*sorted(looked_up)), i))
    # The row travels as one struct, so its own column names cannot clash with the working columns.
    found = docs.select(F.struct("*").alias("row"), words.alias("words")).withColumn("hits", F.array_compact(place))

    w, hits = F.col("words"), F.col("hits")
    places = [starts_of(w, hits_of(w, hits, phrase[rarest(phrase)]), phrase, rarest(phrase)) for phrase, _ in phrases]
    found = found.withColumn("places", F.array(*places)).withColumn("all_places", F.flatten("places"))
    shares = [
        notice_share(w, starts_of(w, hits_of(w, hits, key[rarest(key)]), key, rarest(key)), text, key, weight)
        for _, text, key in notices
    ]
    none = F.array(*[F.lit(0.0) for _ in notices])
    found = found.withColumn("shares", F.when(F.size(hits) > 0, F.array(*shares)).otherwise(none))
    base = [F.when(F.size(F.get("places", F.lit(i))) > 0, label) for i, (_, label) in enumerate(phrases)]
    noticed = [F.when(F.get("shares", F.lit(i)) >= LEAST_SHARE, notice.label) for i, (notice, *_) in enumerate(notices)]
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    findings = {
        "n_words": F.size("words").cast("long"),
        "n_base": F.size("all_places").cast("long"),
        "first_word": F.array_min("all_places").cast("long"),
        "last_word": F.array_max("all_places").cast("long"),
        "base_labels": joined(base),
        "labels": joined(base + noticed),
        "score": F.when(F.size("all_places") > 0, 1.0).otherwise(F.least(F.array_max("shares"), F.lit(1.0))),
    }
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in findings]
    return found.select(*kept, *(column.alias(name) for name, column in findings.items()))


def licence_findings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
