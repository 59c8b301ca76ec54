"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The weights are learnt by FTRL-proximal steps: every coordinate has its own learning rate, and an L1
penalty leaves all but the telling features at exactly zero. So the model is a short list of weights that
is broadcast to score any number of texts where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import WORD, mixed, read_corpus

#: Features are hashed into this many coordinates.
BITS = 22
#: Letters of a word's stem, so that endings never seen in training still count.
STEM = 4
#: Labelled documents used for fitting at most, chosen by a hash of their id.
TRAINING_ROWS = 8_000
PASSES, RATE, SMOOTHING = 4, 0.3, 1.0
#: L1 penalty per training text: evidence grows with their number, and so must the bar for a feature.
PENALTY = 0.004
#: Toxic documents are the rarer class; each counts as this many clean ones.
POSITIVE = 3.0
BIAS = -1


def hashed_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all features and the number of the text each belongs to, repeats included.

    Features are words, word stems, pairs of neighbouring words and pairs with one word between them.
    """
    words, counts = [], []
    for text in texts:
        found = WORD.findall(text.lower()) if text else []
        words += found
        counts.append(len(found))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = np.repeat(np.arange(len(texts)), counts)
    whole = pd.util.hash_array(np.array(words, dtype=object))
    stems = pd.util.hash_array(np.array([word[:STEM] for word in words], dtype=object))
    features, owners = [mixed(whole), mixed(stems + np.uint64(1))], [rows, rows]
    for gap in (1, 2):
        together = rows[gap:] == rows[:-gap]
        pair = whole[:-gap] * np.uint64(2 * gap + 1) + whole[gap:]
        features.append(mixed(pair[together]))
        owners.append(rows[gap:][together])
    return (np.concatenate(features) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def fit_weights(texts: list[str | None], labels: list[int]) -> dict[int, float]:
    """Non-zero weights by coordinate, with the bias at ``BIAS``, from FTRL-proximal steps over the texts."""
    size = 1 << BITS
    sums, squares = np.zeros(size + 1), np.zeros(size + 1)
    examples = []
    for text in texts:
        features, _ = hashed_features([text])
        examples.append(np.append(np.unique(features), size).astype(np.int32))
    penalty = PENALTY * len(examples)

    def weights_at(at: np.ndarray) -> np.ndarray:
        z = sums[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - penalty * (at != size), 0.0)
        return -shrunk * RATE / (SMOOTHING + np.sqrt(squares[at]))

    for _ in range(PASSES):
        for at, label in zip(examples, labels):
            weights = weights_at(at)
            error = (1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label) * (POSITIVE if label else 1.0)
            root = np.sqrt(squares[at])
            squares[at] += error * error
            sums[at] += error - (np.sqrt(squares[at]) - root) / RATE * weights
    used = np.flatnonzero(squares)
    weights = weights_at(used)
    return {BIAS if i == size else int(i): float(w) for i, w in zip(used, weights) if w or i == size}


class ToxicityModel:
    """Scores texts with a sparse list of weights."""

    def __init__(self, weights: dict[int, float]) -> None:
        self.bias = weights.get(BIAS, 0.0)
        kept = sorted((i, w) for i, w in weights.items() if i != BIAS)
        self.places = np.array([i for i, _ in kept], dtype=np.int64)
        self.weights = np.array([w for _, w in kept])
        self.trained = bool(weights)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the label per text; 0 throughout for a model without training rows."""
        if not self.trained:
            return np.zeros(len(texts))
        features, owners = hashed_features(texts)
        held = np.zeros(1 << BITS, dtype=bool)
        held[self.places] = True
        telling = held[features]
        seen = np.unique(owners[telling] << BITS | features[telling])
        weights = self.weights[np.searchsorted(self.places, seen & ((1 << BITS) - 1))]
        total = np.bincount(seen >> BITS, weights, minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fits the model on at most ``rows`` labelled documents that are not held out.

    Rows without a label are left out. The sample is the same for the same labels, wherever they lie.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["place", "doc_id"])
        weights = fit_weights(sample.text.tolist(), sample.toxic.tolist())
        return pd.DataFrame({"place": list(weights), "weight": list(weights.values())})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("place", F.xxhash64("doc_id"))
    fitted = sample.groupBy().applyInPandas(fit, "place long, weight double")
    return ToxicityModel({row.place: row.weight for row in fitted.collect()})


def text_scorer(spark: SparkSession, model: ToxicityModel) -> Callable[..., Column]:
    """A column function that gives the score of a text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts.iloc[i : i + 500].tolist() for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate([shared.value.scores(part) for part in parts] or [np.zeros(0)]))

    return scored


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Adds ``score``, from 0 to 1, and ``predicted``, 1 for scores of 0.5 or more.

    NULL and empty texts get the score of a text without any feature. Columns of these names are replaced.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("score", "predicted")]
    found = docs.withColumn("toxicity of the text", text_scorer(docs.sparkSession, model)(text_col))
    score = F.col("toxicity of the text")
    return found.select(*kept, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a model fitted on ``labels`` finds toxic.

    Every row is judged by its own text, so rows with a NULL or repeated id are no exception.
    """
    return docs.where(text_scorer(docs.sparkSession, fit_toxicity(docs, labels))("text") < 0.5)


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labelled documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
