"""Language of a text from a sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with follow-the-regularised-leader (McMahan et al., "Ad Click Prediction", KDD 2013),
whose L1 part of the elastic net keeps most of them at zero. A temperature, fitted on texts set aside,
makes the scores match how often the prediction is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.llm.ngrams import document_frequencies, ngram_features
from rillbill.llm.sampling import PARTS, about
from rillbill.llm.storage import stored

UNDETERMINED = "und"
SIZES = (1, 2, 3)
BITS = 16
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 500.0, 1.0, 1e-4, 1e-4
#: Texts of each language that the sample has at least, or all where there are fewer.
LEAST_TEXTS = 100
TEMPERATURES = np.geomspace(0.02, 20, 61)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, the n-grams' inverse document frequencies and a weight row for each n-gram."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The n-grams' TF-IDF values, which sum to one, times their weights."""
        values = counts * self.idf[features]
        return values @ self.weights[features] / max(float(values.sum()), 1e-9) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        features, counts = counted_features(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0
        chances = _softmax(self.logits(features, counts) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def counted_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and how often each occurs."""
    counts = np.bincount(ngram_features(text, SIZES, BITS), minlength=2 ** BITS)
    features = np.flatnonzero(counts)
    return features.astype(np.uint32), counts[features].astype(np.uint32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _follow_the_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], idf: np.ndarray,
                       classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (n-grams by classes) and bias after EPOCHS passes over rows of (class, features, counts)."""
    sums, squares = np.zeros((2 ** BITS, classes)), np.zeros((2 ** BITS, classes))
    bias = np.zeros(classes)

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            label, features, counts = rows[i]
            values = counts * idf[features]
            values /= max(values.sum(), 1e-9)
            z, n = sums[features], squares[features]
            weights = leader(z, n)
            error = _softmax(values @ weights + bias)
            error[label] -= 1
            slope = values[:, None] * error
            step = (np.sqrt(n + slope * slope) - np.sqrt(n)) / RATE
            sums[features] = z + slope - step * weights
            squares[features] = n + slope * slope
            bias -= 0.01 * error
    return leader(sums, squares), bias


def fit_language(texts: DataFrame, max_texts: int = 6_000) -> LanguageModel:
    """Learn from `texts`: `doc_id`, `text` and `lang`, where a null `lang` is not learned from.

    Document frequencies are counted over all these texts. The weights are learned from about `max_texts`
    of them, chosen by a hash of their id, and for rare languages from more: about LEAST_TEXTS of each language, or
    all where there are fewer. Every fifth of a language's texts is set aside for the temperature.
    Without any such text the model predicts nothing but "und".
    """
    known = texts.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    counted = document_frequencies(known.select(F.lit(0).alias("label"), "text"), SIZES, BITS).toPandas()
    frequencies = np.zeros(2 ** BITS + 1)
    frequencies[counted["feature"]] = counted["texts"]
    total = frequencies[-1]
    idf = np.log((total + 1) / (frequencies[:-1] + 1)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counted_features(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "lang": batch["lang"], "features": pa.array([f.tobytes() for f, _ in found], pa.binary()),
                "counts": pa.array([c.tobytes() for _, c in found], pa.binary())})

    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    rare = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) * F.col("size") < PARTS * LEAST_TEXTS
    chosen = known.join(F.broadcast(sizes), "lang").where(about(max_texts, int(total), "doc_id") | rare).select("lang", "text")
    sample = stored(chosen.mapInArrow(features, "lang string, features binary, counts binary"), "language-sample")
    found = sorted((row["lang"], bytes(row["features"]), bytes(row["counts"])) for row in sample.collect())
    found = [row for row in found if row[1]]
    languages = sorted({lang for lang, _, _ in found})
    rows = [(languages.index(lang), np.frombuffer(f, np.uint32), np.frombuffer(c, np.uint32))
            for lang, f, c in found]
    if not rows:
        return LanguageModel([], idf, np.zeros((2 ** BITS, 0)), np.zeros(0), 1.0)

    firsts = {label: i for i, (label, _, _) in reversed([*enumerate(rows)])}
    fifth = [len(rows) >= 50 and (i - firsts[row[0]]) % 5 == 4 for i, row in enumerate(rows)]
    aside, learned = ([row for row, is_fifth in zip(rows, fifth) if is_fifth == wanted] for wanted in (True, False))
    weights, bias = _follow_the_leader(learned, idf, len(languages))
    model = LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32), bias, 1.0)
    if not aside:
        return model
    logits = np.stack([model.logits(f, c) for _, f, c in aside])
    labels = np.array([label for label, _, _ in aside])
    losses = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in TEMPERATURES]
    return LanguageModel(languages, model.idf, model.weights, bias, float(TEMPERATURES[int(np.argmin(losses))]))


def predict_language(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each input row: `doc_id`, `lang_pred` and its `score` from 0 to 1.

    Whole texts are read. A null text or one without letters is "und" with score 0. Repeated rows each get
    the same prediction; other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([score for _, score in found], pa.float64())})

    rows = texts.select("doc_id", "text")
    return rows.mapInArrow(predict, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")
