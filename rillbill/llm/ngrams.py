"""Character n-grams of a text as hashed feature numbers, for the text classifiers."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = 32
#: Unicode has no letters from here on.
NO_LETTERS = 0x33480
MULTIPLIER = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)


@functools.cache
def _letters() -> np.ndarray:
    """For each code point up to NO_LETTERS its lower-case letter, or a space if it is no letter."""
    lower = (character.lower()[0] if character.isalpha() else " " for character in map(chr, range(NO_LETTERS + 1)))
    return np.fromiter(map(ord, lower), np.uint32, NO_LETTERS + 1)


def words_only(text: str | None) -> np.ndarray:
    """The code points of the text's lower-cased letters, with one space around and between words.

    A null or a text without letters gives an empty array.
    """
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[np.minimum(codes, NO_LETTERS)]
    between = codes == SPACE
    if between.all():
        return codes[:0]
    return codes[np.concatenate(([True], ~(between[1:] & between[:-1])))]


def ngram_features(text: str | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Feature numbers below 2**bits of all n-grams of the text, one for each occurrence."""
    rolling = codes = words_only(text)
    found = [np.empty(0, np.uint32)]
    for size in range(1, min(max(sizes), len(codes)) + 1):
        if size > 1:
            rolling = rolling[:-1] * MULTIPLIER + codes[size - 1:]
        if size in sizes:
            found.append((rolling + np.uint32(size)) * SPREAD >> np.uint32(32 - bits))
    return np.concatenate(found)


class Distinct:
    """Keeps one occurrence of each feature, in time linear in the text."""

    def __init__(self, bits: int):
        self._last = np.zeros(2 ** bits, np.int32)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        order = np.arange(len(features), dtype=np.int32)
        self._last[features] = order
        return features[self._last[features] == order]


def document_frequencies(texts: DataFrame, sizes: tuple[int, ...], bits: int) -> DataFrame:
    """For each label and feature, the number of texts that hold the feature.

    `texts` has the columns `label` (int) and `text`. Every task adds up its own texts first, so that at most
    2**bits rows of a label leave it, however many texts it reads. Returns `label`, `feature`, `texts`;
    feature -1 counts the texts themselves.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct, totals = Distinct(bits), {}
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                total = totals.setdefault(label, np.zeros(2 ** bits + 1, np.int64))
                total[distinct(ngram_features(text.as_py(), sizes, bits))] += 1
                total[-1] += 1
        for label, total in totals.items():
            features = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "label": np.full(len(features), label, np.int32),
                "feature": np.where(features == 2 ** bits, -1, features), "texts": total[features]})

    counted = (texts.where(F.col("label").isNotNull()).select(F.col("label").cast("int"), "text")
               .mapInArrow(count, "label int, feature long, texts long"))
    return counted.groupBy("label", "feature").agg(F.sum("texts").alias("texts"))
