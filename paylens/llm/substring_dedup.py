"""Removes passages that a corpus repeats: every byte inside a 100-byte string that starts earlier too.

Comparing all strings of all documents in one suffix array would take one sequential pass over the corpus
per byte of the longest document. Here three steps leave little to sort, and bound its rounds:

1. Every 100-byte string is filed under the smallest hash of its 32-byte parts. Neighbouring strings mostly
   share it and form one piece, so equal strings always lie in pieces of the same key. A piece equal to an
   earlier one is removed whole, without looking at its bytes.
2. Only pieces whose key has other, different pieces (the edges of repeated passages) are cut out. Where a
   key has very many, as around a line that most texts hold, each of their strings is filed under its own hash.
3. Their strings are put in order column by column: each of 100 rounds puts one symbol in front of every
   suffix, updates the collection's order and marks where neighbours still share their whole prefix. Strings
   that share all 100 symbols are equal; the earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.common import mixed, read_corpus, stored

#: Length of the strings that must not repeat, and of the parts whose smallest hash files them.
LENGTH, PART = 100, 32
PARTS = LENGTH - PART + 1
#: Strings per piece at most; only text that repeats itself at once has longer runs.
PIECE_STRINGS = 256
#: Pieces put in order together, if their keys allow: sets the memory a task needs.
SORTED_PIECES = 20_000
#: Different pieces of one key that are still put in order together; beyond, their strings are filed singly.
KEY_PIECES = 1_000
#: Single strings that a task gathers before it passes on the earliest of equal ones.
GATHERED_STRINGS = 100_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def joined_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` symbols, a power of two, from those of single symbols."""
    factor, step = FACTOR, 1
    while step < width:
        hashes = hashes[:-step] * factor + hashes[step:]
        factor, step = factor * factor, step * 2
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_pieces(data: bytes) -> tuple[np.ndarray, ...] | None:
    """Keys, content hashes, first strings, numbers of strings and self-repeats of a text's pieces.

    ``None`` for texts shorter than one string.
    """
    if len(data) < LENGTH:
        return None
    symbols = mixed(np.frombuffer(data, np.uint8).astype(np.uint64))
    with np.errstate(over="ignore"):
        parts = mixed(joined_hashes(symbols, PART)) >> np.uint64(1)
        smallest = sliding_minimum(parts, PARTS)
        change = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
        starts, stops = np.append(0, change), np.append(change, len(smallest))
        if (stops - starts).max() > PIECE_STRINGS:
            cuts = [np.arange(a, b, PIECE_STRINGS) for a, b in zip(starts, stops)]
            starts = np.concatenate(cuts)
            stops = np.append(starts[1:], len(smallest))
        keys, counts = smallest[starts], stops - starts
        powers = np.cumprod(np.full(len(data), FACTOR))
        sums = np.append(np.uint64(0), np.cumsum(symbols * powers))
        inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
        down = np.cumprod(np.full(len(data), inverse))
        contents = mixed((sums[stops - 1 + LENGTH] - sums[starts]) * down[starts] + counts.astype(np.uint64))
    # Equal strings inside one piece need the key's part twice among the parts of all its strings.
    ahead = np.arange(2 * PARTS - 1)
    near = np.minimum(starts[:, None] + ahead, len(parts) - 1)
    held = (parts[near] == keys[:, None]) & (ahead < counts[:, None] + (PARTS - 1))
    repeats = (held.sum(axis=1) > 1) | (counts > PARTS)
    return keys.view(np.int64), contents.view(np.int64), starts, counts, repeats


def merged_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as sorted spans that neither overlap nor touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.append(True, starts[1:] > reach[:-1])
    return starts[first], reach[np.append(first[1:], True)]


def equal_strings(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, offset and class of every 100-byte string in ``pieces``; equal strings have equal classes.

    Works column by column from the last symbol to the first. ``order`` sorts the suffixes seen so far, and
    ``differs`` marks each that is not equal to the one before it.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(piece) for piece in pieces])
    counts = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (np.cumsum(lengths) - lengths)[owner] + offset
    order, differs = np.arange(len(owner)), np.zeros(len(owner), dtype=bool)
    for column in range(LENGTH - 1, -1, -1):
        symbols = data[place[order] + column]
        step = np.argsort(symbols, kind="stable")
        classes = np.cumsum(differs)[step]
        order, symbols = order[step], symbols[step]
        differs[1:] = (symbols[1:] != symbols[:-1]) | (classes[1:] != classes[:-1])
    result = np.empty(len(owner), dtype=np.int64)
    result[order] = np.cumsum(differs)
    return owner, offset, result


def joined_spans(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pd.DataFrame:
    """The spans of each document, joined where they overlap or touch; later starts must not stop earlier."""
    order = np.lexsort((starts, ids))
    ids, starts, stops = ids[order], starts[order], stops[order]
    first = np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > stops[:-1]))[: len(ids)]
    last = np.append(first[1:], True)[: len(ids)]
    return pd.DataFrame({"id": ids[first], "start": starts[first], "stop": stops[last]})


def repeats_among(pieces: pd.DataFrame) -> pd.DataFrame:
    """Spans of the strings in ``pieces`` that start earlier too."""
    owner, offset, classes = equal_strings(pieces["data"].tolist())
    ids, starts = pieces["id"].to_numpy()[owner], pieces["start"].to_numpy()[owner] + offset
    order = np.lexsort((starts, ids, classes))
    ids, starts, classes = ids[order], starts[order], classes[order]
    later = np.flatnonzero((classes[1:] == classes[:-1]) & ((ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1]))) + 1
    return joined_spans(ids[later], starts[later], starts[later] + LENGTH)


def single_strings(strings: list[tuple[int, int, bytes]]) -> Iterator[pd.DataFrame]:
    """Strings as pieces of their own, keyed by their hash, from tuples of id, start and bytes.

    Of equal strings only the earliest is passed on to be compared. The others are certain to repeat: they
    come joined, with ``stop`` set.
    """
    first: dict[bytes, tuple[int, int]] = {}
    gone = []
    for doc_id, start, data in sorted(strings, key=lambda string: string[:2]):
        if first.setdefault(data, (doc_id, start)) != (doc_id, start):
            gone.append((doc_id, start))
    keys = pd.util.hash_array(np.array(list(first), dtype=object), categorize=False).view(np.int64)
    ids, starts = zip(*first.values())
    yield pd.DataFrame({"key": keys, "id": ids, "start": starts, "data": list(first), "stop": 0})
    if gone:
        ids, starts = np.array(gone, dtype=np.int64).T
        spans = joined_spans(ids, starts, starts + LENGTH)
        yield spans.assign(key=mixed(spans["id"].to_numpy().astype(np.uint64)).view(np.int64), data=b"")


def piece_table(docs: DataFrame) -> DataFrame:
    """The pieces of all texts, from a table of ``id`` and ``text``.

    Of equal pieces in one batch only the first is passed on to be compared. The others are certain to repeat:
    they come joined, with ``stop`` set and a negative key of their own. So a passage that very many documents
    share costs the shuffle one row per batch.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_pieces((text or "").encode("utf-8", "replace")) for text in batch["text"]]
            sizes = [len(pieces[0]) if pieces else 0 for pieces in found]
            if not any(sizes):
                continue
            ids = np.repeat(batch["id"].to_numpy(), sizes)
            keys, contents, starts, counts, within = map(np.concatenate, zip(*filter(None, found)))
            order = np.lexsort((starts, ids, contents, keys))
            here, before = order[1:], order[:-1]
            gone = here[
                (keys[here] == keys[before])
                & (contents[here] == contents[before])
                & ((ids[here] != ids[before]) | (starts[here] != starts[before]))
            ]
            left = np.ones(len(ids), dtype=bool)
            left[gone] = False
            columns = {"key": keys, "content": contents, "id": ids, "start": starts, "strings": counts, "within": within}
            yield pd.DataFrame({name: values[left] for name, values in columns.items()} | {"stop": 0})
            if len(gone):
                spans = joined_spans(ids[gone], starts[gone], starts[gone] + counts[gone] + LENGTH - 1)
                own = mixed(spans["id"].to_numpy().astype(np.uint64) + mixed(spans["start"].to_numpy().astype(np.uint64)))
                spans["key"] = (own | np.uint64(1 << 63)).view(np.int64)
                yield spans.assign(content=0, strings=0, within=False)

    schema = "key long, content long, id long, start int, strings int, within boolean, stop int"
    return docs.mapInPandas(cut, schema)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of every document that lie in strings which start earlier too: ``id``, ``start``, ``stop``."""
    same = Window.partitionBy("key", "content").orderBy("id", "start")
    filed = Window.partitionBy("key")
    pieces = (
        piece_table(docs)
        .repartition("key")
        .withColumn("place", F.rank().over(same))
        .withColumn("differ", F.min("content").over(filed) != F.max("content").over(filed))
        .withColumn("crowded", F.count(F.when(F.col("place") == 1, 1)).over(filed) > KEY_PIECES)
    )
    repeated = (F.col("stop") > 0) | (F.col("place") > 1)
    stop = F.when(F.col("stop") > 0, F.col("stop")).when(F.col("place") > 1, F.col("start") + F.col("strings") + (LENGTH - 1))
    marks = stored(pieces.where(repeated | F.col("differ") | F.col("within")).select("id", "start", stop.alias("stop"), "strings", "key", "crowded"))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        single: list[tuple[int, int, bytes]] = []
        for batch in batches:
            for doc_id, text, starts, strings, keys, crowded in batch.itertuples(index=False):
                data = (text or "").encode("utf-8", "replace")
                for a, n in zip(starts[crowded].tolist(), strings[crowded].tolist()):
                    single += [(doc_id, k, data[k : k + LENGTH]) for k in range(a, a + n)]
                starts, strings, keys = starts[~crowded], strings[~crowded], keys[~crowded]
                parts = [data[a : a + n + LENGTH - 1] for a, n in zip(starts, strings)]
                yield pd.DataFrame({"key": keys, "id": doc_id, "start": starts, "data": parts, "stop": 0})
                if len(single) >= GATHERED_STRINGS:
                    yield from single_strings(single)
                    single = []
        if single:
            yield from single_strings(single)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for batch in batches:
            certain = batch["stop"] > 0
            yield batch.loc[certain, ["id", "start", "stop"]]
            waiting = pd.concat([waiting, batch[~certain]], ignore_index=True)
            if len(waiting) >= SORTED_PIECES:
                whole = waiting["key"] != waiting["key"].iloc[-1]  # the last key may go on in the next batch
                if whole.any():
                    yield repeats_among(waiting[whole])
                    waiting = waiting[~whole]
        if len(waiting):
            yield repeats_among(waiting)

    wanted = marks.where("stop is null").groupBy("id").agg(*(F.collect_list(name).alias(name) for name in ("start", "strings", "key", "crowded")))
    cut_pieces = docs.join(wanted, "id").select("id", "text", "start", "strings", "key", "crowded")
    edges = cut_pieces.mapInPandas(cut_out, "key long, id long, start int, data binary, stop int").repartition("key").sortWithinPartitions("key")
    compared = edges.mapInPandas(compare, "id long, start int, stop int")
    return marks.where("stop is not null").select("id", "start", "stop").unionByName(compared)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain.

    Texts are compared as UTF-8 bytes, within and across documents; a string stays where it starts first, in
    the order of ids and places. NULL and empty texts, and those below 100 bytes, stay as they are. Rows that
    repeat an id must repeat its text too; they are one document. A NULL id counts as the smallest.
    """
    smallest = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), smallest).alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def without(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, end in zip(texts, starts, stops):
            data = (text or "").encode("utf-8", "replace")
            size = len(data)
            if begin is None or not len(begin):
                rows.append((size, 0, 0, data))
                continue
            begin, end = merged_spans(np.asarray(begin), np.asarray(end))
            edges = [0, *np.column_stack([begin, end]).ravel().tolist(), size]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((size, size - len(kept), len(begin), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    found = texts.join(spans, "id", "left").select("id", without("text", "starts", "stops").alias("found"))
    return found.select(F.nullif("id", smallest).alias(id_col), "found.*")


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what remains."""
    kept = remove_repeats(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
