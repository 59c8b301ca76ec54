"""Helpers shared by the corpus operators: table access, stored tables and word hashing."""

from __future__ import annotations

import re
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with the columns its files have."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: the session's checkpoint folder.

    On a local master without that setting a folder in the SQL warehouse is used and set.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        folder = f"{warehouse}/corpus-checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder, not yet made, for one run's files in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder; later steps read it instead of its sources."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def text_digest(text_col: str) -> Column:
    """A 256-bit digest of a text; a NULL text has that of the empty one."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def drop_ids(docs: DataFrame, removed: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``removed``; rows with a NULL id stay."""
    return docs.join(removed.select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, and the offsets where each text starts.

    ``offsets`` has one entry more than ``texts``; a NULL text has no words.
    """
    words: list[str] = []
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    for i, text in enumerate(texts):
        if text:
            words += WORD.findall(text.lower())
        offsets[i + 1] = len(words)
    if not words:
        return np.zeros(0, dtype=np.uint64), offsets
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False), offsets


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers (the SplitMix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
