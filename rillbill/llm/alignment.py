"""Aligns the tokens that two tokenizers give the same texts, and counts which tokens stand for each other.

Both tokenizers cover the same bytes. Every token points to the token of the other side that holds its last byte and, where
both end there, the first side's token points to itself. Following the pointers leads to the last token of the shortest
stretch that both sides divide off: doubling them (each pointer takes over the pointer of the token it points to) finds it
for all tokens at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rillbill.llm.bpe import Encoder, Vocabulary, expand
from rillbill.llm.storage import stored

#: Characters of text that are encoded and aligned together.
TOGETHER = 250_000
#: Characters of text whose linked tokens are listed together; larger chunks repeat fewer pairs but take more memory.
CHUNK = 4_000_000
SPACE = "▁"
#: Words whose pieces a worker remembers before it starts anew, and their greatest length; this bounds its memory.
REMEMBERED = 500_000
LONG = 100


class TokenBytes:
    """The bytes of a vocabulary's tokens in one row."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def joined(self, tokens: np.ndarray) -> bytes:
        return self.bytes[expand(self.starts[tokens], self.lengths[tokens])].tobytes()


class PieceEncoder:
    """Encodes texts that begin with a space with a SentencePiece model, each different word once.

    Pieces hold spaces only at their start, so none reaches from one word into the space before the next. Were there one
    that does, whole texts would be encoded instead.
    """

    def __init__(self, model: SentencePieceProcessor):
        names = [model.id_to_piece(token) for token in range(len(model))]
        self.tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(token) else name.replace(SPACE, " ").encode()
                       for token, name in enumerate(names)]
        separate = not any(SPACE in name.lstrip(SPACE) for name in names)
        self.model, self.words = model, re.compile(" +[^ ]*" if separate else "(?s).+")
        self._forget()

    def _forget(self) -> None:
        # A space that ends a text has nothing left to encode without its first space.
        self.known: dict[str, list[int]] = {" ": [self.model.piece_to_id(SPACE)]}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The tokens of each text. The model puts a space before what it encodes, so words go without their first one."""
        words = [self.words.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [*set().union(*words).difference(self.known)]
        self.known.update(zip(new, self.model.encode([word[1:] for word in new], num_threads=1)))
        found = [[*chain.from_iterable(map(self.known.__getitem__, each))] for each in words]
        for word in new:
            if len(word) > LONG:
                del self.known[word]
        return found


class Tokenizers:
    """A byte-level BPE vocabulary, whose special tokens are plain text here, and a SentencePiece model with byte fallback.

    A worker keeps both, with the words it has seen, from one task to the next.
    """

    def __init__(self, vocabulary: Vocabulary, piece_model: bytes):
        self.encoder, self.piece_model = Encoder(replace(vocabulary, special={})), piece_model

    @cached_property
    def pieces(self) -> PieceEncoder:
        return PieceEncoder(SentencePieceProcessor(model_proto=self.piece_model))

    @cached_property
    def token_bytes(self) -> tuple[TokenBytes, TokenBytes]:
        return TokenBytes(self.encoder.vocabulary.tokens), TokenBytes(self.pieces.tokens)

    @cached_property
    def written(self) -> list[str]:
        """Each token's number followed by a comma, then each followed by a bar, then each followed by a semicolon."""
        return [f"{token}{separator}" for separator in ",|;" for token in range(self.most)]

    @cached_property
    def most(self) -> int:
        return max(len(each.lengths) for each in self.token_bytes)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' tokens of each text with a space before it; none where one side doesn't give it back unchanged."""
        spaced = [" " + text if text else "" for text in texts]
        sides = ([tokens.astype(np.int64) for tokens in self.encoder.encode(spaced)],
                 [np.array(tokens, np.int64) for tokens in self.pieces.encode(spaced)])
        for row, text in enumerate(spaced):
            if any(known.joined(side[row]) != text.encode() for known, side in zip(self.token_bytes, sides)):
                sides[0][row] = sides[1][row] = np.empty(0, np.int64)
        return sides


@dataclass
class Aligned:
    """Tokens of both sides for some texts, the end of each in all texts' bytes, and the group of each."""

    tokens: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens of each pair of both sides that share bytes."""
        (ends, others) = self.ends
        low = np.searchsorted(others, np.concatenate(([0], ends[:-1])), "right")
        counts = np.searchsorted(others, ends, "left") - low + 1
        return np.repeat(np.arange(len(ends)), counts), expand(low, counts)


def aligned(tokens: tuple[np.ndarray, np.ndarray], lengths: tuple[np.ndarray, np.ndarray]) -> Aligned:
    """Group the tokens of two sides, whose `lengths` in bytes add up to the same, at the bytes where both end a token."""
    ends = tuple(np.cumsum(each) for each in lengths)
    size = len(ends[0])
    last = [np.searchsorted(ends[1], ends[0]), np.searchsorted(ends[0], ends[1])]
    both = ends[1][last[0]] == ends[0]
    points = np.concatenate([np.where(both, np.arange(size), last[0] + size), last[1]])
    while True:
        further = points[points]
        if (further == points).all():
            break
        points = further
    number = np.cumsum(both) - 1  # groups are numbered by their last tokens
    return Aligned(tokens, ends, (number[points[:size]], number[points[size:]]))


def written_groups(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in the order group, side, place, and the number of the separator after each: `,`, `|` or `;`."""
    (first, second), (group, other) = found.tokens, found.groups
    order = np.argsort(np.concatenate([2 * group, 2 * other + 1]), kind="stable")
    key = np.concatenate([2 * group, 2 * other + 1])[order]
    return np.concatenate([first, second])[order], np.where(np.diff(key, append=-1) == 0, 0, 1 + key % 2)


def place_type(pairs: int) -> str:
    """The narrowest numbers that tell so many pairs apart."""
    return "<u2" if pairs <= 2 ** 16 else "<u4"


class Chunk:
    """The texts of a chunk: a row for each, and the pairs of tokens linked in any of them."""

    def __init__(self, number: int):
        self.number, self.rows, self.links, self.size = number, [], [], 0

    def add(self, ids: list, texts: list[str | None], tokenizers: Tokenizers) -> None:
        """Encode and align some texts."""
        self.size += sum(len(text or "") for text in texts)
        sides = tokenizers.encode(texts)
        tokens = tuple(np.concatenate(side) for side in sides)
        found = aligned(tokens, tuple(known.lengths[side] for known, side in zip(tokenizers.token_bytes, tokens)))
        left, right = found.links()
        self.links.append(np.unique(tokens[0][left] << 32 | tokens[1][right], return_inverse=True, return_counts=True))
        written, separators = written_groups(found)
        written = (written + separators * tokenizers.most).tolist()
        counts = [np.array([len(each) for each in side]) for side in sides]
        ends = [np.cumsum(each) for each in counts]
        link_ends, place = np.searchsorted(left, ends[0]), 0
        for row, doc_id in enumerate(ids):
            n_a, n_b = int(counts[0][row]), int(counts[1][row])
            listed = "".join(map(tokenizers.written.__getitem__, written[place:place + n_a + n_b]))[:-1]
            place += n_a + n_b
            groups = int(found.groups[0][ends[0][row] - 1] - found.groups[0][ends[0][row] - n_a]) + 1 if n_a else 0
            links = int(link_ends[row] - (link_ends[row - 1] if row else 0))
            digest = hashlib.sha256(listed.encode()).hexdigest() if n_a else ""
            self.rows.append((doc_id, n_a, n_b, groups, links, digest))

    def table(self, key: pa.DataType) -> pa.RecordBatch:
        """A row for each text. `links` holds the places of its pairs in the chunk's `pairs`, which its first row lists."""
        pairs, place = np.unique(np.concatenate([some for some, _, _ in self.links]), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, np.concatenate([some for _, _, some in self.links]))
        firsts = np.cumsum([0, *(len(some) for some, _, _ in self.links)])
        packed = np.concatenate([place.astype(place_type(len(pairs)))[first + some] for first, (_, some, _) in zip(firsts, self.links)])
        columns = list(zip(*self.rows))
        ends = np.cumsum(columns[4])
        links = [packed[end - count:end].tobytes() for end, count in zip(ends, columns[4])]
        rest = [None] * (len(links) - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], key), *(pa.array(each, pa.int64()) for each in columns[1:5]), pa.array(columns[5], pa.string()),
             pa.array([self.number] * len(links), pa.int64()), pa.array(links, pa.binary()),
             pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([times, *rest], pa.list_(pa.int64()))],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "chunk", "links", "pairs", "times"])


def align_texts(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how often its linked tokens are linked in all texts.

    Returns for each row `doc_id`, the numbers of tokens `n_a` and `n_b`, of groups `n_groups` and of linked pairs
    `n_links`; `groups_sha256`, the digest of the groups' tokens; `n_best`, the links whose pair is the most frequent one of
    its second token in all texts, and `count_sum`, the frequencies of all its links together. Texts that are null, empty or
    not given back unchanged by both tokenizers have no tokens, zeros and an empty digest. Other columns are ignored.

    Pairs are counted by chunks of texts, so that a pair's frequency is sent once to each chunk and not to each link.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tokenizers)
    key = dict(texts.dtypes)["doc_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        chunk = Chunk(made)
        for batch in batches:
            sizes = np.cumsum([len(text or "") for text in batch["text"].to_pylist()]) // TOGETHER
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for first, end in zip(bounds, bounds[1:]):
                some = batch.slice(first, end - first)
                if len(some):
                    chunk.add(some["doc_id"].to_pylist(), some["text"].to_pylist(), shared.value)
                if chunk.size >= CHUNK:
                    yield chunk.table(batch.schema.field("doc_id").type)
                    chunk = Chunk(chunk.number + 1)
        if chunk.rows:
            yield chunk.table(batch.schema.field("doc_id").type)

    encoded = stored(texts.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, chunk long, links binary, "
                "pairs array<long>, times array<long>"), "aligned")
    pairs = encoded.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "times"))).select(
        "chunk", F.col("pos").alias("place"), "col.*").withColumnRenamed("pairs", "pair")
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("token", F.col("pair").bitwiseAND(2 ** 32 - 1))
    highest = counts.groupBy("token").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "token").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    found = pairs.join(judged, "pair").select(F.col("chunk").alias("holder"), "place", "count", "best")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        count, best = (np.zeros(len(known), np.int64) for _ in range(2))
        places = known["place"].to_numpy()
        count[places], best[places] = known["count"].to_numpy(), known["best"].to_numpy()
        links = [np.frombuffer(each, place_type(len(known))) for each in rows["links"].to_pylist()]
        for name, values in (("n_best", best), ("count_sum", count)):
            rows = rows.append_column(name, pa.array([int(values[each].sum()) for each in links], pa.int64()))
        return rows.drop_columns(["chunk", "links"])

    return (encoded.drop("pairs", "times").groupBy("chunk").cogroup(found.groupBy("holder"))
            .applyInArrow(add_up, f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                  "n_best long, count_sum long"))
