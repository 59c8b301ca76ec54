"""Benchmark passages in a corpus, also reworded ones, by latent semantic retrieval.

Benchmark items are cut into passages. A randomised singular value decomposition of the passages' TF-IDF
vectors, computed on executors, gives every group of passages a latent space of its own. A group has no more
passages than its space has dimensions, so none loses a part in it. Windows of every document are placed in
these spaces, and those that hold enough of a passage's weight make its item a candidate. A candidate is
confirmed by the longest common subsequence of its words with the item's; where that leaves doubt, the item's
answer must be there too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import WORD, read_corpus, text_digest

#: Dimensions of a latent space, which is also the number of passages in it, and rounds of subspace iteration.
RANK, ROUNDS = 64, 3
#: Letters of benchmark items searched at a time; a longer benchmark is worked off in blocks.
BLOCK_LETTERS = 1_000_000
#: Words per passage at most, and per half window; windows overlap by half. Two windows cover a whole passage.
PASSAGE_WORDS, HALF_WINDOW = 64, 24
#: Least part of a passage's weight in a candidate window. One window of a full copy has half of it or more.
COVERAGE = 0.3
#: Words of documents placed in the latent spaces at a time.
BATCH_WORDS = 30_000
#: Share of an item's words found in order: sure from the first value, with its answer from the second.
SURE_SHARE, LEAST_SHARE = 0.8, 0.6
#: Rarest words that stand for the answer of an item whose answer would be the item itself.
RARE_WORDS = 3


def word_places(texts: list[str | None], vocabulary: dict[str, int]) -> list[np.ndarray]:
    """Each text's words as places in the vocabulary; words outside it get the place after the last."""
    places = []
    for text in texts:
        words = WORD.findall(text.lower()) if text else []
        places.append(np.fromiter(map(vocabulary.get, words, repeat(len(vocabulary))), np.int64, len(words)))
    return places


def passage_vectors(passages: list[np.ndarray], idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Sparse TF-IDF vectors: places in the vocabulary, values scaled to unit length, and the length before."""
    vectors = []
    for passage in passages:
        places, counts = np.unique(passage, return_counts=True)
        values = (1 + np.log(counts)) * idf[places]
        length = max(float(np.linalg.norm(values)), 1e-12)
        vectors.append((places, values / length, length))
    return vectors


def document_counts(docs: DataFrame, vocabulary: dict[str, int], text_col: str) -> tuple[dict[str, int], int]:
    """In how many of all documents each word of the benchmark occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = shared.value, Counter()
        for batch in batches:
            counts[""] += len(batch)
            for text in batch["text"]:
                if text:
                    counts.update(known.keys() & set(WORD.findall(text.lower())))
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    sums = docs.select(F.col(text_col).alias("text")).mapInPandas(counted, "word string, n long")
    counts = {row.word: row.n for row in sums.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return counts, counts.pop("", 0)


def orthonormal(basis: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """``basis`` with orthonormal columns in each group of rows; ``edges`` are the groups' bounds."""
    result = np.zeros_like(basis)
    for start, stop in zip(edges[:-1], edges[1:]):
        columns = np.linalg.qr(basis[start:stop])[0]
        result[start:stop, : columns.shape[1]] = columns
    return result


def latent_terms(spark: SparkSession, vectors: list[tuple[np.ndarray, np.ndarray]], edges: np.ndarray) -> np.ndarray:
    """Right singular vectors of every group's TF-IDF matrix, as an array of all groups' terms by dimensions.

    Randomised subspace iteration: executors multiply their rows of the matrix with the current basis and
    back, and add the products up; only arrays of terms by dimensions pass through the driver.
    """
    rows = spark.createDataFrame([(places.tolist(), values.tolist()) for places, values in vectors], "places array<long>, weights array<double>")
    basis = np.random.default_rng(7).standard_normal((edges[-1], RANK))
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(orthonormal(basis, edges))

        def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            product = np.zeros_like(shared.value)
            for batch in batches:
                for places, values in zip(batch["places"], batch["weights"]):
                    product[places] += np.outer(values, values @ shared.value[places])
            used = np.flatnonzero(product.any(axis=1))
            if len(used):
                yield pd.DataFrame({"place": used, "part": list(product[used])})

        parts = rows.mapInPandas(multiplied, "place long, part array<double>")
        sums = parts.select("place", F.posexplode("part").alias("k", "x")).groupBy("place", "k").agg(F.sum("x").alias("x"))
        summed = sums.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("k", "x"))).alias("row"))
        basis = np.zeros_like(shared.value)
        for row in summed.select("place", "row.x").collect():
            basis[row.place] = row.x
    return orthonormal(basis, edges)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences, with one bit per item word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = row = (1 << len(item)) - 1
    for word in words.tolist():
        if hit := places.get(word):
            matched = row & hit
            row = (row + matched | row - matched) & every
    return len(item) - row.bit_count()


class ItemSearch:
    """Finds benchmark items in documents, given as places of their words in the items' vocabulary."""

    def __init__(self, spark: SparkSession, ids: list[int], items: list[np.ndarray], answers: list[np.ndarray], idf: np.ndarray) -> None:
        self.ids, self.items, self.answers = ids, items, answers
        self.counts = [Counter(item.tolist()) for item in items]
        cut = [np.array_split(item, math.ceil(len(item) / PASSAGE_WORDS)) for item in items]
        owners = np.repeat(np.arange(len(items)), [len(passages) for passages in cut])
        vectors = passage_vectors([passage for passages in cut for passage in passages], idf)
        groups = [slice(start, start + RANK) for start in range(0, len(vectors), RANK)]
        terms = [np.unique(np.concatenate([places for places, _, _ in vectors[group]])) for group in groups]
        edges = np.cumsum([0, *map(len, terms)])
        rows = [
            [(edge + np.searchsorted(own, places), values) for places, values, _ in vectors[group]]
            for group, own, edge in zip(groups, terms, edges)
        ]
        latent = latent_terms(spark, [row for group in rows for row in group], edges)
        #: Per group: its passages' items, each word's row (-1: none) and what a word adds to the passages' coverage.
        self.groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for k, (group, own) in enumerate(zip(groups, terms)):
            placed = np.array([values @ latent[places] for places, values in rows[k]])
            placed /= (placed**2).sum(axis=1, keepdims=True) * np.array([[length] for _, _, length in vectors[group]])
            row_of = np.full(len(idf) + 1, -1, dtype=np.int32)
            row_of[own] = np.arange(len(own))
            gains = (latent[edges[k] : edges[k + 1]] * idf[own, None]) @ placed.T
            self.groups.append((owners[group], row_of, gains.astype(np.float32)))

    def candidates(self, texts: list[np.ndarray]) -> list[set[tuple[int, int]]]:
        """Per text: items with the first word of each window that holds enough of one of their passages."""
        # Every text ends with an empty half window, so that no window reaches into the next text.
        halves = np.array([math.ceil(len(words) / HALF_WINDOW) + 1 for words in texts])
        firsts = np.cumsum(halves) - halves
        half = np.concatenate([first + np.arange(len(words)) // HALF_WINDOW for first, words in zip(firsts, texts)])
        joined = np.concatenate(texts)
        found: list[set[tuple[int, int]]] = [set() for _ in texts]
        for owners, row_of, gains in self.groups:
            places = row_of[joined]
            known = np.flatnonzero(places >= 0)
            if not len(known):
                continue
            starts = np.flatnonzero(np.append(True, np.diff(half[known]) > 0))
            held = np.zeros((halves.sum() + 1, len(owners)), dtype=np.float32)
            held[half[known[starts]]] = np.add.reduceat(gains[places[known]], starts, axis=0)
            windows, passages = np.nonzero(held[:-1] + held[1:] >= COVERAGE)
            holders = np.searchsorted(firsts, windows, side="right") - 1
            for text, item, start in zip(holders.tolist(), owners[passages].tolist(), ((windows - firsts[holders]) * HALF_WINDOW).tolist()):
                found[text].add((item, start))
        return found

    def matches(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, float]]:
        """Place of a text, id of a confirmed item and the largest share of the item's words found in order."""
        for text, (words, candidates) in enumerate(zip(texts, self.candidates(texts))):
            best: dict[int, float] = {}
            for item, start in candidates:
                target, answer, held = self.items[item], self.answers[item], self.counts[item]
                span = words[max(0, start - len(target)) : start + 2 * HALF_WINDOW + len(target)]
                if sum(map(held.__getitem__, held.keys() & set(span.tolist()))) < LEAST_SHARE * len(target):
                    continue  # too few of the item's words in any order
                share = common_subsequence(target, span) / len(target)
                if share >= SURE_SHARE or share >= LEAST_SHARE and common_subsequence(answer, span) == len(answer):
                    best[item] = max(share, best.get(item, 0.0))
            for item, share in best.items():
                yield text, self.ids[item], share


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with every benchmark item it holds: id, ``item_id`` and ``share``.

    ``share`` is the part of the item's words that the document has in the same order nearby: at least 0.8,
    or at least 0.6 if the answer is there word for word. The answer is the benchmark's ``answer`` column
    if it has one, else the last sentence of the item, or its rarest words if it has only one sentence. Items without words are left out; NULL and empty
    documents hold none.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    last = F.regexp_extract(F.rtrim("text"), r"([^.!?\n]+)[.!?]*$", 1)
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(answer, last).alias("answer"))
    sizes = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.sum(F.length("text")).alias("letters"))
    blocks: dict[int, list[int]] = {}
    letters = 0
    for row in sizes.orderBy("item_id").collect():
        blocks.setdefault(letters // BLOCK_LETTERS, []).append(row.item_id)
        letters += row.letters
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id long, share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids in blocks.values():
        block = items.where(F.col("item_id").isin(ids)).dropDuplicates(["item_id", "text"])
        rows = block.orderBy("item_id", "text").collect()
        spoken = {word for row in rows for text in (row.text, row.answer) for word in WORD.findall((text or "").lower())}
        vocabulary = {word: i for i, word in enumerate(sorted(spoken))}
        passages = word_places([row.text for row in rows], vocabulary)
        answers = word_places([row.answer for row in rows], vocabulary)
        kept = [i for i, passage in enumerate(passages) if len(passage)]
        if not kept:
            continue
        counts, documents = document_counts(docs, vocabulary, text_col)
        idf = np.array([math.log((1 + documents) / (1 + counts.get(word, 0))) + 0.1 for word in vocabulary])
        for i in kept:
            if np.array_equal(answers[i], passages[i]):
                answers[i] = passages[i][np.sort(np.argsort(-idf[passages[i]], kind="stable")[:RARE_WORDS])]
        search = ItemSearch(
            docs.sparkSession, [rows[i].item_id for i in kept], [passages[i] for i in kept], [answers[i] for i in kept], idf
        )
        shared = docs.sparkSession.sparkContext.broadcast((search, vocabulary))

        def searched(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            engine, known = shared.value
            for batch in batches:
                texts = word_places(batch["text"].tolist(), known)
                parts = np.cumsum([len(words) for words in texts]) // BATCH_WORDS
                for part in np.unique(parts):
                    first, stop = np.searchsorted(parts, [part, part + 1])
                    hits = [(batch["id"].iloc[first + i], item, share) for i, item, share in engine.matches(texts[first:stop])]
                    if hits:
                        yield pd.DataFrame(hits, columns=["id", "item_id", "share"])

        found = found.unionByName(texts.mapInPandas(searched, schema))
    return found.groupBy("id", "item_id").agg(F.max("share").alias("share")).withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Documents are told apart by a digest of their text, so a NULL or repeated id changes nothing.
    """
    texts = docs.select(text_digest("text").alias("digest"), "text")
    found = find_items(texts, benchmark, "digest").select("digest").distinct()
    return docs.join(found, text_digest("text") == F.col("digest"), "left_anti")


def benchmark_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, over all documents."""
    return find_items(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
