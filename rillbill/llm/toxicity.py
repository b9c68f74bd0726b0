"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Each n-gram's feature is its log-count ratio: how much more often toxic texts hold it than clean ones (Wang
and Manning, "Baselines and Bigrams", ACL 2012). A logistic regression learns the weights of these features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillbill.llm.ngrams import Distinct, document_frequencies, ngram_features
from rillbill.llm.sampling import about
from rillbill.llm.storage import stored

#: Texts with at least this score count as toxic.
TOXIC = 0.7
SIZES = (3, 4, 5)
BITS = 18
#: N-grams that are about as common in both classes say nothing and are left out.
LEAST_RATIO = 1.5
#: N-grams in fewer sampled texts are left out too.
LEAST_TEXTS = 4
EPOCHS = 8
RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """`weights` has a weight for each n-gram feature, already multiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        margin = float(self.weights[features].sum(dtype=np.float64)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _log_count_ratios(sample: DataFrame) -> np.ndarray:
    """Log-count ratio of each feature, at most 2**BITS of them; 0 for features left out."""
    counts = np.zeros((2, 2 ** BITS + 1))
    found = document_frequencies(sample, SIZES, BITS).toPandas()
    counts[found["label"], found["feature"]] = found["texts"]
    clean, toxic = (counts + 1) / (counts[:, -1:] + 2)
    ratios = np.log(toxic / clean)[:-1]
    ratios[(np.abs(ratios) < LEAST_RATIO) | (counts.sum(axis=0)[:-1] < LEAST_TEXTS)] = 0
    return ratios


def _active_features(sample: DataFrame, ratios: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Label and features with a ratio of every sampled text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = Distinct(BITS)
        for batch in batches:
            features = (distinct(ngram_features(text.as_py(), SIZES, BITS)) for text in batch["text"])
            kept = [found[ratios[found] != 0].tobytes() for found in features]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "features": pa.array(kept, pa.binary())})

    rows = sample.select("label", "text").mapInArrow(find, "label int, features binary").collect()
    found = sorted((row["label"], bytes(row["features"])) for row in rows)
    return [(label, np.frombuffer(features, np.uint32)) for label, features in found]


def fit_toxicity(texts: DataFrame, labels: DataFrame, max_texts: int = 12_000) -> ToxicityModel:
    """Learn from the texts whose `doc_id` has a label.

    texts: `doc_id`, `text`; labels: `doc_id`, `toxic` (0, 1 or null for not labelled). About `max_texts`
    labelled rows, chosen by a hash of their id, are used for the ratios and the weights; this bounds
    what is broadcast and what reaches the driver. Without labels of both classes every score is the
    share of toxic labels, 0 if there is none.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = known.where(about(max_texts, known.count(), "doc_id"))
    sample = stored(texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text"),
                    "toxicity-sample")
    ratios = _log_count_ratios(sample)
    rows = _active_features(sample, ratios)
    toxic = sum(label for label, _ in rows)
    if toxic in (0, len(rows)):
        return ToxicityModel(np.zeros(2 ** BITS, np.float32), 500.0 if toxic else -500.0)

    weights, slopes = np.zeros(2 ** BITS), np.ones(2 ** BITS)
    bias, bias_slope = 0.0, 1.0
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            label, features = rows[i]
            values = ratios[features]
            margin = np.clip(weights[features] @ values + bias, -30, 30)
            error = 1 / (1 + np.exp(-margin)) - label
            slope = error * values + 1e-5 * weights[features]
            slopes[features] += slope * slope
            weights[features] -= RATE * slope / np.sqrt(slopes[features])
            bias_slope += error * error
            bias -= RATE * error / np.sqrt(bias_slope)
    return ToxicityModel((weights * ratios).astype(np.float32), float(bias))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text, from 0 (clean) to 1 (toxic).

    A null or empty text, or one without letters, gets the score of no features.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        distinct = Distinct(BITS)
        return pd.Series([model.score(distinct(ngram_features(each, SIZES, BITS))) for each in texts], dtype="float64")

    return score(text)
