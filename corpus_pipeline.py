"""The corpus pipeline: from raw documents to token ids, one stored table per stage.

Each stage takes the documents that the stage before it kept and returns those that it keeps; the last
returns them with their token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paylens.llm.common import new_folder, read_corpus
from paylens.llm.decontaminate import drop_contaminated
from paylens.llm.exact_dedup import drop_exact_copies
from paylens.llm.near_dedup import drop_near_copies
from paylens.llm.tokenize import encode_and_decode, read_ranks
from paylens.llm.toxicity import drop_toxic

#: Words whose ids a Python worker keeps; few, as the workers of earlier stages still hold their own memory.
KEPT_WORDS = 100_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, accepts."""
    return drop_toxic(docs, read_corpus(spark, data_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return drop_near_copies(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def with_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids, and the text as decoded from them."""
    coded = encode_and_decode(docs, read_ranks(), kept_words=KEPT_WORDS)
    return coded.withColumn("decoded", coded["decoded"].cast("string"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("token ids", with_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder; each result is stored and read again."""
    docs = read_corpus(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
