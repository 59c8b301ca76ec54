"""Rows that every corpus operator must cope with; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

PROSE = (
    "the river had risen during the night and the lower meadows stood under water when the first boats came "
    "down from the hills with news of the broken bridge and of the people who were waiting on the other bank"
)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """NULL, empty, short, long and repeated texts, with extra columns whose names operators use themselves."""
    texts = [None, "", "   ", "one", PROSE, PROSE, PROSE.replace("boats", "ships"), "a" * 20_000, "é½ \U0001f600\n\n  x ", PROSE * 50]
    rows = [(i, text, "en", None if i % 2 else "s", i, -1.5, "w", i) for i, text in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, words string, id long"
    return spark.createDataFrame(rows, columns).repartition(3)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
