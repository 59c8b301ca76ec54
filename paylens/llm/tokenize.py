"""Byte-level BPE: encode whole texts to token ids and decode them again.

Merging uses a rank queue: one bucket of positions per merge rank, and a bitmap in two levels that
finds the lowest rank in use by find-first-set. Positions that a merge has made stale are skipped when
they come up. A merge costs the same in a short word as in a run of a million letters, where scanning
for the lowest pair each time would take quadratic time.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from functools import lru_cache
from itertools import accumulate
from struct import pack

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import read_corpus

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Code points that became letters or numbers in Unicode 16, for Python versions with older tables.
NEW_LETTERS = (
    r"Ᲊ-ᲊꟋ-ꟍꟚ-Ƛ\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
    r"\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1"
    r"\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    r"\U0001e5d0-\U0001e5ed\U0001e5f0"
)
NEW_NUMBERS = (
    r"\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139\U00016d70-\U00016d79"
    r"\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa"
)
#: White space as Unicode defines it; Python's ``\s`` has four control characters more.
SPACES = "\t\n\x0b\x0c\r \x85\xa0                　"
RARE_SPACES = SPACES.replace("\n", "").replace(" ", "")
#: Texts encoded together, words and parts kept per Python worker, and the longest part kept.
TEXTS, KEPT, KEPT_LENGTH = 200, 500_000, 60


def category_ranges(initial: str, last: int) -> str:
    """All code points up to ``last`` of a general category, as ranges for a character class."""
    held = np.array([unicodedata.category(chr(c))[0] == initial for c in range(last + 1)])
    edges = np.flatnonzero(np.diff(np.concatenate(([False], held, [False])).astype(np.int8)))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))


@lru_cache(maxsize=2)
def split_pattern(last: int) -> re.Pattern:
    """The vocabulary's split into words, numbers, signs and white space, with one leading space each.

    It holds for texts without code points above ``last``. Classes with only the first 65,536 are much
    faster, and few texts need more.
    """
    letters, numbers = category_ranges("L", last), category_ranges("N", last)
    new_letters, new_numbers = (re.findall(r"\\[uU][^\\]+(?:-\\[uU][^\\]+)?", x) for x in (NEW_LETTERS, NEW_NUMBERS))
    added = lambda ranges: "".join(x for x in ranges if int(x.partition("-")[0][2:], 16) <= last)
    letters, numbers = letters + added(new_letters), numbers + added(new_numbers)
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def split_words(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    return split_pattern(0xFFFF if max(text) <= "￿" else 0x10FFFF).findall(text)


def merge_words(words: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Token ids of each word, packed: the lowest-ranked adjacent pair merges first, the leftmost of equals.

    All words lie in one linked list, with no pair across their edges. Waiting pairs lie in one bucket per rank.
    ``groups`` has a bit for each group of 256 ranks in use and ``used[group]`` a bit for each rank, so two
    find-first-set steps give the lowest rank, and its bucket is worked off from left to right.
    """
    data, size, find = b"".join(words), sum(map(len, words)), ranks.get
    edge = bytearray(size + 1)  # 1 where a word starts or ends
    edge[0] = 1
    for stop in accumulate(map(len, words)):
        edge[stop] = 1
    end = list(range(1, size + 1))  # where the token that starts here ends
    before = list(range(-1, size))  # start of the token before the one that starts here
    # Rank of the pair of tokens that starts here, or -1.
    waiting = [-1 if edge[i + 1] else find(data[i : i + 2], -1) for i in range(size)]
    buckets: dict[int, list[int]] = {}
    used: dict[int, int] = {}
    groups = 0
    created = [i for i, rank in enumerate(waiting) if rank >= 0]
    while True:
        for start in created:
            rank = waiting[start]
            if rank < 0:
                continue  # merged away in the meantime
            bucket = buckets.get(rank)
            if bucket:
                bucket.append(start)
            else:
                buckets[rank] = [start]
                group = rank >> 8
                used[group] = used.get(group, 0) | 1 << (rank & 255)
                groups |= 1 << group
        if not groups:
            break
        group = (groups & -groups).bit_length() - 1
        word = used[group]
        lowest = group << 8 | (word & -word).bit_length() - 1
        bucket = buckets.pop(lowest)
        used[group] = word = word & (word - 1)
        if not word:
            groups &= groups - 1
        bucket.sort(reverse=True)
        created = []
        lower = False
        while bucket and not lower:
            start = bucket.pop()
            if waiting[start] != lowest:
                continue  # stale: one of the two tokens has been merged since
            middle = end[start]
            stop = end[start] = end[middle]
            waiting[middle] = waiting[start] = -1
            if not edge[stop]:
                before[stop] = start
                rank = find(data[start : end[stop]])
                if rank is not None:
                    waiting[start] = rank
                    created.append(start)
                    lower = rank < lowest
            if not edge[start]:
                left = before[start]
                rank = find(data[left:stop])
                if rank is None:
                    waiting[left] = -1
                else:
                    waiting[left] = rank
                    created.append(left)
                    lower = lower or rank < lowest
        created += [start for start in bucket if waiting[start] == lowest]  # a lower rank has come up first
    packed, start = [], 0
    for word in words:
        ids, stop = [], start + len(word)
        while start < stop:
            ids.append(ranks[data[start : end[start]]])
            start = end[start]
        packed.append(pack(f"<{len(ids)}I", *ids))
    return packed


class ByteBpe:
    """Encoder and decoder for one vocabulary; keeps the ids of words it has seen."""

    def __init__(self, ranks: dict[bytes, int], kept: int = KEPT) -> None:
        self.ranks, self.kept = ranks, kept
        self.tokens = {i: token for token, i in ranks.items()}
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}  # by what follows a space, up to the next space

    def learn(self, words: set[str]) -> None:
        """Adds the ids of words that are not kept yet."""
        whole, rest = {}, []
        for word in words.difference(self.words):
            data = word.encode("utf-8", "replace")
            if data in self.ranks:
                whole[word] = pack("<I", self.ranks[data])
            else:
                rest.append((word, data))
        self.words.update(whole)
        self.words.update(zip((word for word, _ in rest), merge_words([data for _, data in rest], self.ranks)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as packed little-endian 32-bit integers; NULL is the empty text."""
        for kept in (self.words, self.parts):
            if len(kept) > self.kept:
                kept.clear()
        heads, tails = [], []
        for text in texts:
            if not text:
                head, tail = [], []
            elif "  " in text or " \n" in text or text[-1] == " " or any(map(text.__contains__, RARE_SPACES)):
                head, tail = split_words(text), []
            else:
                # Outside runs of white space, a space always starts a piece: what lies between spaces is independent.
                first, *tail = text.split(" ")
                head = split_words(first) if first else []
            heads.append(head)
            tails.append(tail)
        divided = {part: split_words(" " + part) for part in set().union(*tails).difference(self.parts)}
        self.learn(set().union(*heads, *divided.values()))
        find = self.words.__getitem__
        self.parts.update((part, b"".join(map(find, words))) for part, words in divided.items())
        find_part = self.parts.__getitem__
        packed = [b"".join(map(find, head)) + b"".join(map(find_part, tail)) for head, tail in zip(heads, tails)]
        for kept in (self.words, self.parts):
            for long in [text for text in divided if len(text) > KEPT_LENGTH]:
                kept.pop(long, None)
        return packed

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """Token bytes to merge rank, from a rank file of base64 tokens; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@lru_cache(maxsize=1)
def codec(vocabulary: Broadcast, kept: int) -> ByteBpe:
    """The codec of a vocabulary, kept by each Python worker from task to task; only the latest, as its words fill memory."""
    return ByteBpe(vocabulary.value, kept)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", kept_words: int = KEPT) -> DataFrame:
    """Adds ``token_ids`` and ``decoded`` to every row.

    ``token_ids`` holds the ids as packed little-endian unsigned 32-bit integers, the form in which token
    files for training are stored; ``decoded`` the bytes they stand for. NULL and empty texts have no ids.
    Columns of these names in the input are replaced. Each Python worker keeps the ids of ``kept_words`` words, in
    about 300 bytes each; fewer take less memory and more time.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("token_ids binary, decoded binary")
    def coded(texts: pd.Series) -> pd.DataFrame:
        bpe = codec(vocabulary, kept_words)
        ids = [packed for i in range(0, len(texts), TEXTS) for packed in bpe.encode(texts.iloc[i : i + TEXTS].tolist())]
        return pd.DataFrame({"token_ids": ids, "decoded": [bpe.decode(x) for x in ids]})

    others = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("token_ids", "decoded")]
    return docs.withColumn("coded text", coded(text_col)).select(*others, "coded text.*")


def token_digests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document: number of tokens and digests of the ids and the decoded bytes."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, read_ranks()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
