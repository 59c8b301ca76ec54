"""Near-duplicate documents by ProbMinHash sketches of weighted word shingles.

Each distinct shingle of five words arrives at random registers in a Poisson process whose rate is its
weight; a register keeps the first arrival, and a text stops once no later arrival can win. Two sketches
agree in a register with the probability Jaccard similarity of their texts. Texts that agree in a whole
band of registers meet in a bucket. There every two of them are compared by all their shingles, unless other
texts already connect them, so that a large family of copies stays cheap. The links are joined into classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import drop_ids, hashed_words, mixed, read_corpus, stored
from paylens.llm.exact_dedup import copy_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold shares no band with a probability of 0.00003.
BANDS, BAND_REGISTERS = 20, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Bytes of ids and buckets that are still broadcast to the texts, and bytes that a row takes; beyond, both are shuffled.
BROADCAST_BYTES, ROW_BYTES = 16 << 20, 80
#: Shingles that a task compares at a time; the texts of a larger bucket are dealt to several blocks.
BLOCK_SHINGLES = 500_000


def weighted_shingles(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, sorted, and their weights.

    A shingle's weight is 1 plus the logarithm of its count. A text of fewer than five words is one
    shingle; one without any word is its own characters.
    """
    words, offsets = hashed_words(texts)
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:]):
        size = stop - start
        if size == 0:
            own = hashlib.blake2b((text or "").encode("utf-8", "replace"), digest_size=8).digest()
            yield np.frombuffer(own, np.uint64), np.ones(1)
            continue
        width = min(size, SHINGLE_WORDS)
        shingles = np.full(size - width + 1, width, dtype=np.uint64)
        for k in range(width):
            shingles = mixed(shingles + words[start + k : stop - width + 1 + k])
        distinct, counts = np.unique(shingles, return_counts=True)
        yield distinct, 1 + np.log(counts)


def sketches(shingles: np.ndarray, weights: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that came first at each register, as an array of texts by registers."""
    first = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, dtype=np.uint64)
    times, turn = np.zeros(len(shingles)), 0
    while len(shingles):
        turn += 1
        draw = mixed(shingles ^ mixed(np.full(1, turn, np.uint64)))
        times = times - np.log(((draw >> np.uint64(11)) + np.uint64(1)).astype(float) * 2.0**-53) / weights
        places = owners * REGISTERS + (mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, places, times)
        won = first[places] == times
        winner[places[won]] = shingles[won]
        waiting = np.unique(owners)
        latest = np.zeros(texts)
        latest[waiting] = first.reshape(texts, REGISTERS)[waiting].max(axis=1)
        open_ = times < latest[owners]
        shingles, weights, owners, times = shingles[open_], weights[open_], owners[open_], times[open_]
    return winner.reshape(texts, REGISTERS)


def sketch_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: its id, the number of its shingles, a digest of them with their weights and the hashes of its bands."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = list(weighted_shingles(part["text"].tolist()))
                owners = np.repeat(np.arange(len(found)), [len(s) for s, _ in found])
                shingles, weights = (np.concatenate(x) for x in zip(*found))
                # A text that repeats shingles is also sketched without their weights, as it can be like others in either way.
                plain = np.flatnonzero([w.max() > 1 for _, w in found])
                again = np.isin(owners, plain)
                shingles = np.append(shingles, shingles[again])
                weights = np.append(weights, np.ones(again.sum()))
                owners = np.append(owners, len(found) + np.searchsorted(plain, owners[again]))
                rows = len(found) + len(plain)
                registers = sketches(shingles, weights, owners, rows).reshape(rows, BANDS, BAND_REGISTERS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS))
                for k in range(BAND_REGISTERS):
                    bands = mixed(bands + registers[:, :, k])
                digests = [hashlib.blake2b(s.tobytes() + w.tobytes(), digest_size=16).digest() for s, w in found]
                sizes = [len(s) for s, _ in found]
                buckets = list(bands.view(np.int64))
                for i, more in zip(plain, buckets[len(found) :]):
                    buckets[i] = np.union1d(buckets[i], more)
                yield pd.DataFrame({"id": part["id"].values, "size": sizes, "digest": digests, "bands": buckets[: len(found)]})

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInPandas(sketched, "id long, size long, digest binary, bands array<long>")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The larger of the probability Jaccard and the plain Jaccard similarity of two shingle sets."""
    every = np.union1d(a[0], b[0])
    pairs = np.zeros((len(every), 2))
    pairs[np.searchsorted(every, a[0]), 0] = a[1]
    pairs[np.searchsorted(every, b[0]), 1] = b[1]
    kinds, counts = np.unique(pairs, axis=0, return_counts=True)
    shared = kinds.min(axis=1) > 0
    if not shared.any():
        return 0.0
    ratios = np.maximum(kinds[None, :, 0] / kinds[shared, 0][:, None], kinds[None, :, 1] / kinds[shared, 1][:, None])
    return max(float((counts[shared] / (ratios * counts).sum(axis=1)).sum()), counts[shared].sum() / len(every))


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to, from a table of links ``a``, ``b``.

    Every round gives each id the smallest label among its neighbours and that label's own label, until
    nothing changes. All rounds run on executors; each is stored in the shared folder.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")))
    while True:
        named = labels.select(F.col("a").alias("b"), F.col("label").alias("near"))
        nearest = both.join(named, "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = labels.join(nearest, "a").select("a", "label", F.least("label", "near").alias("low"))
        jump = labels.select(F.col("a").alias("low"), F.col("label").alias("further"))
        moved = stored(lower.join(jump, "low", "left").select("a", "label", F.least("low", "further").alias("next")))
        labels = moved.select("a", F.col("next").alias("label"))
        if moved.where("next < label").isEmpty():
            return labels.select(F.col("a").alias("id"), F.col("label").alias("class_id"))


def joined_labels(texts: list[str | None], labels: np.ndarray, visitors: int = 0) -> np.ndarray:
    """``labels`` after texts with a similarity of 0.8 or more have been given the same one.

    Texts are compared unless their labels are already the same or their rarest shingles rule the similarity out. So
    a text that is like no other costs little, however many others share its frequent shingles. If the first
    ``visitors`` texts come from elsewhere, only they are compared, and only with the others.
    """
    found = list(weighted_shingles(texts))
    sizes, totals = np.array([len(s) for s, _ in found]), np.array([w.sum() for _, w in found])
    starts, owners = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(found)), sizes)
    codes, counts = np.unique(np.concatenate([s for s, _ in found]), return_inverse=True, return_counts=True)[1:]
    codes = np.argsort(np.argsort(counts, kind="stable"))[codes]
    rarest_first = np.argsort(owners * len(counts) + codes)
    codes, weights = codes[rarest_first], np.concatenate([w for _, w in found])[rarest_first]

    # The first shingle that two texts share lies behind a part of each that they do not share. These parts, by number or
    # by weight, bound the similarity; so shingles behind more than a fifth of their text need not be looked up.
    passed = np.cumsum(weights) - weights
    behind = np.minimum((np.arange(len(codes)) - starts[owners]) / sizes[owners], (passed - passed[starts][owners]) / totals[owners])
    leading = np.flatnonzero(behind <= 1 - SIMILARITY + 1e-9)
    stops = np.searchsorted(leading, starts + sizes)
    postings = leading[np.argsort(codes[leading], kind="stable")]
    ends = np.cumsum(np.bincount(codes[leading], minlength=len(counts)))
    lengths = np.diff(ends, prepend=0)
    once = totals == sizes

    def possible(i: int) -> np.ndarray:
        """Texts that can be similar to a text and do not have its label."""
        mine = leading[stops[i - 1] if i else 0 : stops[i]]
        mine = mine[lengths[codes[mine]] > 1]
        there = lengths[codes[mine]]
        places = postings[np.arange(there.sum()) + np.repeat(ends[codes[mine]] - np.cumsum(there), there)]
        others, a, b = owners[places], np.repeat(behind[mine], there), behind[places]
        fits = waiting[others] & (labels[others] != labels[i]) & ((1 - a) * (1 - b) >= SIMILARITY * (1 - a * b) - 1e-9)
        most = np.minimum(sizes[i] * (1 - a), sizes[others] * (1 - b))
        fits &= ~(once[i] & once[others]) | (most * (1 + SIMILARITY) >= SIMILARITY * (sizes[i] + sizes[others]) - 1e-6)
        return np.unique(others[fits])

    names, labels = np.unique(labels, return_inverse=True)
    members = np.bincount(labels)
    own = np.zeros(len(counts))
    waiting = np.arange(len(texts)) >= visitors
    queue = np.arange(visitors or len(texts))
    while len(queue):
        for i in queue:
            # Texts of the largest class wait, as all others are compared with them.
            if not visitors and labels[i] == members.argmax():
                continue
            waiting[i] = False
            others = possible(i)
            if not len(others):
                continue
            mine = slice(starts[i], starts[i] + sizes[i])
            own[codes[mine]] = weights[mine]
            lasting = sizes[others]
            places = np.arange(lasting.sum()) + np.repeat(starts[others] - (np.cumsum(lasting) - lasting), lasting)
            a = own[codes[places]]
            own[codes[mine]] = 0
            shared = np.flatnonzero(a)
            sharers, a, b = np.repeat(np.arange(len(others)), lasting)[shared], a[shared], weights[places[shared]]
            per_other = lambda values=None: np.bincount(sharers, values, len(others))
            like = per_other() / (sizes[i] + lasting - per_other()) >= SIMILARITY
            if max(weights[mine].max(), b.max()) > 1:
                # Repeated shingles can lift the probability Jaccard similarity above the plain one, up to this bound.
                only_a, only_b = totals[i] - per_other(a), totals[others] - per_other(b)
                most = np.minimum(1 / (totals[i] / a + only_b[sharers] / b), 1 / (totals[others][sharers] / b + only_a[sharers] / a))
                for k in np.flatnonzero(~like & (per_other(most) >= SIMILARITY - 1e-9)):
                    like[k] = similarity(found[i], found[others[k]]) >= SIMILARITY
            if like.any():
                labels[np.isin(labels, labels[others[like]])] = labels[i]
                members = np.bincount(labels, minlength=len(names))
        queue = np.flatnonzero(waiting & (labels != members.argmax())) if not visitors else queue[:0]
    return names[labels]


def links_in_block(block: pa.Table) -> pa.Table:
    """Links that connect those classes of a block which have similar texts: the smallest one with each other."""
    block = block.sort_by([("visitor", "descending"), ("own", "ascending")])
    own = block["own"].to_numpy()
    labels = joined_labels(block["text"].to_pylist(), own, int(np.sum(block["visitor"].to_numpy())))
    links = pd.DataFrame({"a": pd.Series(own).groupby(labels).transform("min"), "b": own}).query("a < b")
    return pa.Table.from_pandas(links.drop_duplicates(), preserve_index=False)


def links_of(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links within all blocks of ``members``, which has the columns ``bucket``, ``block``, ``party``, ``visitor``, ``id`` and ``own``."""
    few = members.count() * ROW_BYTES <= BROADCAST_BYTES
    held = texts.join(F.broadcast(members) if few else members, "id")
    return stored(held.groupBy("bucket", "block", "party").applyInArrow(links_in_block, "a long, b long"))


def bucket_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar texts which share a bucket, from a table of ``bucket``, ``id`` and ``size``.

    A bucket with many texts is dealt to blocks, and the texts of each block are compared. Most texts of the bucket
    are then in one class; those that are not visit all its blocks. So any two texts of a bucket are connected or compared.
    """
    hashed = F.xxhash64("id")
    blocks = F.ceil(F.sum("size") / BLOCK_SHINGLES)
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), blocks.alias("blocks"),
        F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned(hashed, 32)).alias("high"),
    )
    # Buckets that hold the same texts are compared once.
    buckets = buckets.where("first < last").groupBy("first", "last", "blocks", "low", "high").agg(F.min("bucket").alias("bucket"))
    met = stored(members.join(buckets.select("bucket", "blocks"), "bucket").withColumn("block", F.pmod(hashed, "blocks")))
    links = links_of(met.select("bucket", "block", F.lit(0).alias("party"), F.lit(0).alias("visitor"), "id", F.col("id").alias("own")), texts)

    split = met.where("blocks > 1")
    if split.isEmpty():
        return links
    split = split.join(connected_classes(links), "id", "left").withColumn("own", F.coalesce("class_id", "id"))
    split = stored(split.drop("class_id"))
    largest = split.groupBy("bucket", "own").count().groupBy("bucket").agg(F.max_by("own", "count").alias("largest"))
    strays = stored(split.join(largest, "bucket").where("own != largest"))
    parties = strays.groupBy("bucket").agg(blocks.alias("parties"))
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    visitors = strays.drop("block").join(parties, "bucket").select(
        "bucket", numbers("blocks").alias("block"), F.pmod(hashed, "parties").alias("party"), F.lit(1).alias("visitor"), "id", "own"
    )
    hosts = split.join(parties, "bucket").select("bucket", "block", numbers("parties").alias("party"), F.lit(0).alias("visitor"), "id", "own")
    return links.unionByName(links_of(visitors.unionByName(hosts), texts))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its class of near-duplicates: ``class_id`` is the smallest id in it, which is ``kept``.

    Documents are linked when their shingles of five words have a similarity of 0.8 or more; classes are
    the connected documents. NULL and empty texts form one class, as do texts with the same words. Rows
    that repeat an id and its text are one document.
    """
    sketched = stored(sketch_texts(docs, id_col, text_col))
    same = stored(copy_groups(sketched, "id", "digest", keep="smallest").select("id", "keep_id").distinct())
    distinct = sketched.join(same.where("id = keep_id").select("id"), "id", "left_semi")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    links = bucket_links(distinct.select("id", "size", F.explode("bands").alias("bucket")), texts)

    classes = connected_classes(links).withColumnRenamed("id", "keep_id")
    class_id = F.coalesce("class_id", "keep_id")
    return same.join(classes, "keep_id", "left").select(
        F.col("id").alias(id_col), class_id.alias("class_id"), F.col("id").eqNullSafe(class_id).alias("kept")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every class of near-duplicates."""
    return drop_ids(docs, near_copies(docs, id_col, text_col).where(~F.col("kept")), id_col)


def near_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_copies(read_corpus(spark, data_dir, "documents"))
