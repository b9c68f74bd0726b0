"""Counts the byte-level BPE tokens of texts without listing them, by merging many words at a time.

The symbols of all new words lie in one array. In every round each word merges its pair of lowest rank, wherever that pair
stands in the word, and words without a pair that merges are done. A merge only ever leads to pairs of higher rank, so this
leaves the same symbols as merging one pair after the other. Words seen before are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.llm.bpe import WORDS, Vocabulary

NEVER = 2 ** 40
#: Words whose counts a worker remembers before it starts anew, and their greatest length; this bounds its memory.
REMEMBERED = 1_000_000
LONG = 100
#: Texts that are counted together, so that their new words are merged together.
TOGETHER = 500


class TokenCounter:
    """Counts the tokens that one vocabulary gives texts."""

    def __init__(self, vocabulary: Vocabulary):
        merges, self.size = vocabulary.merges, len(vocabulary.tokens)
        keys = merges[:, 0] * self.size + merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], NEVER), np.append(order, NEVER)
        self.merged = merges[:, 2]
        single = {token: i for i, token in enumerate(vocabulary.tokens) if len(token) == 1}
        self.byte_symbol = np.array([single.get(bytes([byte]), -1) for byte in range(256)])
        self.words = regex.compile(WORDS)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of symbols, NEVER where there is none."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER)

    def symbols_left(self, words: list[bytes]) -> np.ndarray:
        """How many symbols each word has when nothing in it merges any more."""
        left = np.array([len(word) for word in words], np.int64)
        going = np.flatnonzero(left)
        symbols = self.byte_symbol[np.frombuffer(b"".join(words), np.uint8)]
        last = np.zeros(len(symbols), bool)  # the last symbol of each word
        last[np.cumsum(left[going]) - 1] = True
        ranks = np.append(np.where(last[:-1], NEVER, self._rank(symbols[:-1], symbols[1:])), NEVER)[:len(symbols)]
        while len(going):
            lengths = left[going]
            lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            if (lowest == NEVER).any():
                stay = np.repeat(lowest != NEVER, lengths)
                symbols, last, ranks = symbols[stay], last[stay], ranks[stay]
                going, lowest = going[lowest != NEVER], lowest[lowest != NEVER]
                lengths = left[going]
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # Of neighbouring pairs, which share a symbol, every second one merges: aaaa has two pairs aa.
            order = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - run) % 2 == 0]
            left[going] -= np.bincount(np.searchsorted(np.cumsum(lengths), at, "right"), minlength=len(going))
            symbols[at], last[at] = self.merged[ranks[at]], last[at + 1]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, last, ranks = symbols[stay], last[stay], ranks[stay]
            at -= np.arange(len(at))
            ranks[at] = NEVER
            for first in (at[~last[at]], at[at > 0] - 1):
                first = first[~last[first]]
                ranks[first] = self._rank(symbols[first], symbols[first + 1])
        return left

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text. A special token's text in it counts as that token."""
        pieces, found = [[text] for text in texts], [0] * len(texts)
        if self.special is not None:
            pieces = [self.special.split(text) for text in texts]
            found = [len(each) - 1 for each in pieces]
        words = [[word for piece in each for word in self.words.findall(piece)] for each in pieces]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [*set().union(*words).difference(self.known)]
        self.known.update(zip(new, self.symbols_left([word.encode() for word in new]).tolist()))
        found = [special + sum(map(self.known.__getitem__, each)) for special, each in zip(found, words)]
        for word in new:
            if len(word) > LONG:
                del self.known[word]
        return found


def count_tokens(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`doc_id`, `n_bytes` (in UTF-8) and `n_tokens` of each row's whole `text`.

    A null or empty text has no bytes and no tokens. Repeated rows each get their counts; other columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), TOGETHER):
                batch = whole.slice(first, TOGETHER)
                counts = shared.value.counts([text or "" for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(counts, pa.int64())})

    rows = texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, n_tokens long")
