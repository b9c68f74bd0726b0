"""Draws texts that resemble a target collection, by importance resampling over hashed words and word pairs.

Texts are cut into lines. In a block of texts the words and word pairs of each distinct line are worked out once, however
often the line occurs, and pairs that reach across a line end are added separately. Blocks are a task's own, because frequent
lines recur in every block: finding the equal lines of all blocks would shuffle all texts to save little.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillbill.llm.bpe import expand
from rillbill.llm.storage import stored

#: Characters of text whose distinct lines are kept together; this bounds the memory of a task.
BLOCK = 4_000_000
#: Words of more bytes are hashed one by one, shorter ones together.
SHORT = 32
SPACE = 32
#: Crosses from the rows of one partition to the next in Spark's increasing row numbers.
PARTITION_BITS = 33


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()
#: Upper-case ASCII letters become lower case, and bytes that belong to no word become spaces.
FOLDED = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else SPACE
               for byte in range(256))


class Words:
    """The words of some texts' bytes (after FOLDED), with the CRC-32 of words and of pairs of words."""

    def __init__(self, text: bytes):
        self.text, codes = text, np.frombuffer(text, np.uint8)
        inside = np.pad(codes != SPACE, 1)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.codes, self.starts, self.lengths = codes, edges[::2], edges[1::2] - edges[::2]
        self.crc = self.added(np.zeros(len(self.starts), np.uint32), np.arange(len(self.starts)))

    def added(self, crc: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The CRC-32 of what each `crc` stands for with the word after it."""
        state, starts, lengths = ~crc, self.starts[words], self.lengths[words]
        going = np.flatnonzero(lengths <= SHORT)
        for place in range(SHORT):
            going = going[lengths[going] > place]
            state[going] = CRC[(state[going] ^ self.codes[starts[going] + place]) & 0xFF] ^ state[going] >> 8
        state = ~state
        for word in np.flatnonzero(lengths > SHORT).tolist():
            state[word] = zlib.crc32(self.text[starts[word]:starts[word] + lengths[word]], int(crc[word]))
        return state

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The CRC-32 of each two words with a space between them."""
        state = ~self.crc[left]
        return self.added(~(CRC[(state ^ SPACE) & 0xFF] ^ state >> 8), right)


def text_features(texts: list[str], buckets: int) -> list[tuple[int, np.ndarray]]:
    """For each text its number of words and the buckets of its words and word pairs, one for each occurrence."""
    numbers: dict[str, int] = {}
    lines = [[numbers.setdefault(line, len(numbers)) for line in text.split("\n")] for text in texts]
    folded = [line.encode().translate(FOLDED) for line in numbers]
    words = Words(b" ".join(folded))
    ends = np.cumsum([len(line) + 1 for line in folded])
    line_ends = np.searchsorted(words.starts, ends)
    line_starts = np.concatenate(([0], line_ends[:-1]))
    size = len(words.starts)
    single = (words.crc % buckets).astype(np.uint32)
    # The pair that each word but a line's last makes with the next one.
    paired, inner = np.zeros(size, np.uint32), np.ones(size + 1, bool)
    inner[line_ends - 1] = inner[size - 1:] = False
    inner = np.flatnonzero(inner)
    paired[inner] = words.pairs(inner, inner + 1) % buckets

    filled = [np.array(each)[line_ends[each] > line_starts[each]] for each in lines]
    in_order = np.concatenate(filled)
    follows = np.diff(np.repeat(np.arange(len(filled)), [len(each) for each in filled])) == 0
    last, first = line_ends[in_order[:-1]][follows] - 1, line_starts[in_order[1:]][follows]
    keys, place = np.unique(last * size + first, return_inverse=True)
    across = (words.pairs(keys // max(size, 1), keys % max(size, 1)) % buckets).astype(np.uint32)[place]

    found, used = [], 0
    for own in filled:
        lengths = line_ends[own] - line_starts[own]
        seen = expand(line_starts[own], lengths)
        ends_here = np.cumsum(lengths) - 1
        within = np.ones(len(seen), bool)
        within[ends_here] = False
        borders = max(len(own) - 1, 0)
        found.append((len(seen), np.concatenate([single[seen], paired[seen[within]], across[used:used + borders]])))
        used += borders
    return found


def with_features(texts: DataFrame, buckets: int) -> DataFrame:
    """`doc_id`, `n_words` and the packed `features` of each row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [text or "" for text in batch["text"].to_pylist()]
            blocks = np.cumsum([len(text) for text in whole]) // BLOCK
            bounds = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(whole)]
            for first, end in zip(bounds, bounds[1:]):
                found = text_features(whole[first:end], buckets)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, end - first), "n_words": pa.array([n for n, _ in found], pa.int64()),
                    "features": pa.array([each.astype("<u4").tobytes() for _, each in found], pa.binary())})

    rows = texts.select("doc_id", "text")
    return rows.mapInArrow(work, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, features binary")


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task adds up its own, so at most `buckets` rows leave it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features.as_buffer(), "<u4"), minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "count": total})

    counted = featured.select("features").mapInArrow(count, "bucket long, count long")
    found = np.zeros(buckets, np.int64)
    for bucket, total in counted.groupBy("bucket").agg(F.sum("count")).collect():
        found[bucket] = total
    return found


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the source: 1000 times the log ratio, rounded down."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resampled(texts: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int, buckets: int = 10_000) -> DataFrame:
    """Draw `percent` of the texts of `least_words` words or more without replacement, those like `target` more likely.

    Returns for every row `doc_id`, `n_features`, `weight` (the mean gain of its features), `score` (weight plus Gumbel noise
    from a hash of `seed` and `doc_id`) and `rank`, its place among the drawn texts, null for the others. The texts with the
    highest scores are drawn, which is the same as drawing one after the other by weight. A null or empty text has no
    features and weight 0. Other columns are ignored; `target` needs a column `text`.
    """
    featured = stored(with_features(texts, buckets), "features")
    goal = with_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets)
    shared = texts.sparkSession.sparkContext.broadcast(gains(bucket_counts(featured, buckets), bucket_counts(goal, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(features.as_buffer(), "<u4") for features in batch["features"]]
            weights = [int(shared.value[each].sum()) // len(each) if len(each) else 0 for each in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": batch["n_words"], "n_features": pa.array(map(len, found), pa.int64()),
                "weight": pa.array(weights, pa.int64())})

    key = dict(featured.dtypes)["doc_id"]
    weighed = featured.mapInArrow(weigh, f"doc_id {key}, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + _gumbel(seed)).withColumn("able", F.col("n_words") >= least_words)
    return _drawn(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _gumbel(seed: int) -> Column:
    """Noise that depends on `doc_id` alone, in thousandths."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def _drawn(scored: DataFrame, percent: int) -> DataFrame:
    """The rows with their `rank` by score; null for rows that aren't able or rank below `percent` of those that are.

    Rows are sorted over all tasks, and each sorted part is numbered on from the rows before it.
    """
    ordered = stored(scored.orderBy(F.desc("able"), F.desc("score"), "doc_id").withColumn("number", F.monotonically_increasing_id()),
                     "ranked")
    part = F.shiftright("number", PARTITION_BITS)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("able").alias("able_rows"))
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    able = parts.agg(F.sum("able_rows")).first()[0] or 0
    place = F.col("number").bitwiseAND(2 ** PARTITION_BITS - 1) + F.col("before") + 1
    rank = F.when(place <= percent * able // 100, place)
    return ordered.withColumn("part", part).join(before, "part").withColumn("rank", rank)
