"""Byte-level BPE encoding by speculation: guess the tokens of a word, verify them, merge only on failure.

Greedy longest match proposes the tokens of every new word at once. The proposal is the true encoding exactly
if no merge would have crossed the border between two neighbouring tokens, and that can be decided for each
distinct pair of tokens by itself, with array operations. Words with a pair that fails are merged step by
step. Words seen before are looked up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How the byte-level tokenizers split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a worker remembers before it starts anew; this bounds its memory.
REMEMBERED = 400_000
#: Words of at most so many bytes are merged together, longer ones by themselves.
SHORT = 24
NEVER = 2 ** 40
#: Stands in a word for a token that was merged into the one before it.
GONE = -2


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass(frozen=True)
class Vocabulary:
    """Bytes of each token, the merges as (left, right, merged) in order of rank, and the special tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    vocab, letters = content["model"]["vocab"], byte_letters()
    tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for text, token in vocab.items():
        tokens[token] = bytes(letters[letter] for letter in text) if text not in special else b""
    for text, token in special.items():
        tokens[token] = text.encode()
    pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in content["model"]["merges"])
    merges = np.array([(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs], np.int64)
    return Vocabulary(tokens, merges.reshape(-1, 3), special)


class _Numbers(dict):
    """Gives each new key the next number and lists it in `new`."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number


class Encoder:
    """Encodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.size = len(vocabulary.tokens)
        self.merge_of = {(left, right): (rank, merged)
                         for rank, (left, right, merged) in reversed([*enumerate(vocabulary.merges.tolist())])}
        single = {token: i for i, token in enumerate(vocabulary.tokens) if len(token) == 1}
        self.byte_token = [single.get(bytes([byte]), -1) for byte in range(256)]
        self._prepare_pairs()
        self._prepare_matches()
        self.words = regex.compile(WORDS)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._forget()

    def _prepare_pairs(self) -> None:
        """Sorted merge keys, and for each token its rank and the tokens it was merged from."""
        merges = self.vocabulary.merges
        keys = merges[:, 0] * self.size + merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.merge_keys, self.merge_ranks = np.append(keys[order], NEVER), np.append(order, NEVER)
        self.rank, self.left, self.right = (np.full(self.size, -1) for _ in range(3))
        ranks = np.arange(len(merges))[::-1]
        self.rank[merges[::-1, 2]], self.left[merges[::-1, 2]] = ranks, merges[::-1, 0]
        self.right[merges[::-1, 2]] = merges[::-1, 1]

    def _prepare_matches(self) -> None:
        """A trie of the tokens that merging their own bytes gives, as sorted (node, byte) keys."""
        nodes: dict[int, int] = {}
        ends = [-1]
        for token, text in enumerate(self.vocabulary.tokens):
            if token in self.vocabulary.special.values() or not text or self.merge(text) != [token]:
                continue
            node = 0
            for byte in text:
                node = nodes.setdefault(node * 256 + byte, len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = token
        keys = np.fromiter(nodes, np.int64, len(nodes))
        order = np.argsort(keys)
        self.step_keys = np.append(keys[order], NEVER)
        self.step_nodes = np.append(np.fromiter(nodes.values(), np.int64, len(nodes))[order], 0)
        self.node_token = np.array(ends)

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: apply the merge of lowest rank, the leftmost first, until none is left.

        Merges wait in a heap, and each token knows its neighbours, so a long word takes little longer than its length.
        """
        tokens = [self.byte_token[byte] for byte in word]
        after, before = [*range(1, len(tokens) + 1)], [*range(-1, len(tokens) - 1)]
        waiting = [(self.merge_of[pair], at, pair) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merge_of]
        heapify(waiting)
        while waiting:
            (_, merged), at, pair = heappop(waiting)
            right = after[at]
            if right == len(tokens) or (tokens[at], tokens[right]) != pair:
                continue  # one of the two has been merged with another token since
            tokens[at], tokens[right], after[at] = merged, GONE, after[right]
            if after[at] < len(tokens):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(tokens):
                    pair = tokens[left], tokens[after[left]]
                    if pair in self.merge_of:
                        heappush(waiting, (self.merge_of[pair], left, pair))
        return [token for token in tokens if token != GONE]

    def _merge_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge that joins each pair of tokens, or NEVER. Token -1 joins with nothing."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.searchsorted(self.merge_keys, keys)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NEVER)

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """`merge` for many words of at most SHORT bytes, one merge of each word at a time."""
        tokens = np.full((len(words), SHORT + 1), -1)
        lengths = np.array([len(word) for word in words], np.int64)
        columns = np.arange(SHORT + 1)
        tokens[columns < lengths[:, None]] = np.array(self.byte_token)[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self._merge_of_pairs(tokens[:, :-1], tokens[:, 1:])
        going = np.arange(len(words))
        while len(going):
            at = ranks[going].argmin(axis=1)
            rank = ranks[going, at]
            going, at, rank = (each[rank != NEVER] for each in (going, at, rank))
            moved = columns[:-1] > at[:, None]
            tokens[going, :-1] = np.where(moved, tokens[going, 1:], tokens[going, :-1])
            tokens[going, at] = self.vocabulary.merges[rank, 2]
            ranks[going, :-1] = np.where(moved[:, :-1], ranks[going, 1:], ranks[going, :-1])
            ranks[going, at] = self._merge_of_pairs(tokens[going, at], tokens[going, at + 1])
            before, row = at[at > 0] - 1, going[at > 0]
            ranks[row, before] = self._merge_of_pairs(tokens[row, before], tokens[row, before + 1])
            lengths[going] -= 1
        return [row[:length] for row, length in zip(tokens.tolist(), lengths.tolist())]

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether no merge would have joined bytes across their border.

        Goes back in time from the finished tokens: undoes whichever of the two pieces at the border was
        merged last, and looks each time whether the pieces would have been merged with each other first.
        """
        good = np.ones(len(first), bool)
        pairs, left, right = np.arange(len(first)), first.astype(np.int64), second.astype(np.int64)
        left_until, right_until = np.full(len(first), NEVER), np.full(len(first), NEVER)
        while len(pairs):
            rank = self._merge_of_pairs(left, right)
            crossed = (rank < left_until) & (rank <= right_until) & (rank != NEVER)
            good[pairs[crossed]] = False
            undo_left = self.rank[left] > self.rank[right]
            going = ~crossed & (np.maximum(self.rank[left], self.rank[right]) >= 0)
            left_until = np.where(undo_left, self.rank[left], left_until)[going]
            right_until = np.where(undo_left, right_until, self.rank[right])[going]
            left, right = (np.where(undo_left, self.right[left], left)[going],
                           np.where(undo_left, right, self.left[right])[going])
            pairs = pairs[going]
        return good

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match: the tokens of all words in a row, and the number of the word of each."""
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        lengths = np.array([len(word) for word in words])
        word_ends = np.cumsum(lengths)
        ends = np.repeat(word_ends, lengths)
        token, length = np.full(len(text), -1), np.ones(len(text), np.int64)
        at, node, depth = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        while len(at):
            keys = node * 256 + text[at + depth]
            step = np.searchsorted(self.step_keys, keys)
            known = self.step_keys[step] == keys
            at, node, depth = at[known], self.step_nodes[step[known]], depth + 1
            full = self.node_token[node] >= 0
            token[at[full]], length[at[full]] = self.node_token[node[full]], depth
            inside = at + depth < ends[at]
            at, node = at[inside], node[inside]
        found, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        word = np.flatnonzero(lengths)
        at = (word_ends - lengths)[word]
        while len(word):
            found.append(at)
            owners.append(word)
            at = at + length[at]
            inside = at < word_ends[word]
            at, word = at[inside], word[inside]
        starts, owner = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(starts)
        return token[starts[order]], owner[order]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The tokens of each word."""
        tokens, owner = self.propose(words)
        keys, place = np.unique(tokens[:-1] * self.size + tokens[1:], return_inverse=True)
        good = self.compatible(keys // self.size, keys % self.size)[place] if len(keys) else np.ones(0, bool)
        failed = np.zeros(len(words), bool)
        failed[owner[:-1][~good & (owner[:-1] == owner[1:])]] = True
        failed[owner[tokens < 0]] = True
        counts = np.bincount(owner, minlength=len(words))
        ends = np.cumsum(counts).tolist()
        flat = tokens.tolist()
        merged = iter(self.merge_all([word for word, bad in zip(words, failed) if bad and len(word) <= SHORT]))
        return [flat[end - count:end] if not bad else next(merged) if len(word) <= SHORT else self.merge(word)
                for word, bad, end, count in zip(words, failed.tolist(), ends, counts.tolist())]

    def _forget(self) -> None:
        self.known = _Numbers()
        self.flat, self.used = np.empty(2 ** 16, np.uint32), 0
        self.starts, self.lengths = (np.zeros(2 ** 16, np.int64) for _ in range(2))

    def _learn(self) -> None:
        """Store the tokens of the words that have a number but no tokens yet."""
        words, self.known.new = self.known.new, []
        found = self.encode_words([word.encode() for word in words])
        lengths = np.array([len(tokens) for tokens in found])
        first, tokens = len(self.known) - len(words), np.fromiter((x for each in found for x in each), np.uint32)
        for store in ("starts", "lengths"):
            if len(self.known) > len(getattr(self, store)):
                setattr(self, store, np.resize(getattr(self, store), 2 * len(self.known)))
        if self.used + len(tokens) > len(self.flat):
            self.flat = np.resize(self.flat, 2 * (self.used + len(tokens)))
        self.lengths[first:first + len(words)] = lengths
        self.starts[first:first + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.flat[self.used:self.used + len(tokens)] = tokens
        self.used += len(tokens)

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self._forget()
        number = self.known.__getitem__
        split = [np.fromiter(map(number, self.words.findall(text)), np.int64) for text in texts]
        if self.known.new:
            self._learn()
        return [self.flat[expand(self.starts[words], self.lengths[words])] for words in split]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token numbers of each text. A special token's text in it becomes that token."""
        if self.special is None or not any(name in text for name in self.vocabulary.special for text in texts):
            return self._encode_plain(texts)
        parts = [self.special.split(text) for text in texts]
        plain = iter(self._encode_plain([part for each in parts for part in each[::2]]))
        return [np.concatenate([next(plain) if i % 2 == 0 else np.array([self.vocabulary.special[part]], np.uint32)
                                for i, part in enumerate(each)]) for each in parts]


class Decoder:
    """Turns tokens back into text."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, tokens: np.ndarray) -> str:
        """The text of the tokens; bytes that are not valid UTF-8 become replacement characters."""
        places = expand(self.starts[tokens], self.lengths[tokens])
        return self.bytes[places].tobytes().decode("utf-8", "replace")


#: Texts that are encoded together, so that their new words are verified together.
TOGETHER = 500


def encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row for each input row: `doc_id` and `ids`, the tokens as packed little-endian 32-bit numbers.

    Whole texts are encoded; a null or empty text has no tokens. Repeated rows each get their tokens; other
    columns are ignored.
    """
    # A worker keeps the encoder, and the words it has seen, from one task to the next.
    shared = texts.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for whole in batches:
            for first in range(0, len(whole), TOGETHER):
                batch = whole.slice(first, TOGETHER)
                tokens = encoder.encode([text or "" for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"],
                    "ids": pa.array([found.astype("<u4").tobytes() for found in tokens], pa.binary())})

    rows = texts.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary")


def decode_tokens(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of `encode_texts` with the `text` that their tokens stand for. Null tokens give no text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for whole in batches:
            for first in range(0, len(whole), TOGETHER):
                batch = whole.slice(first, TOGETHER)
                texts = [None if ids is None else decoder.decode(np.frombuffer(ids, "<u4"))
                         for ids in batch["ids"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"], "ids": batch["ids"], "text": pa.array(texts, pa.string())})

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary, text string")
