"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are split into blocks. A pair that differs in few bits agrees on some of the blocks (the pigeonhole
principle), so a join on choices of blocks finds every such pair, and only those pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillbill.llm.storage import stored
from rillbill.operators.graph import component_labels

SEED = 42
#: Shingles whose bits are counted together, which bounds the memory that a very long text needs.
TOGETHER = 16_384


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number.

    Words are separated by ASCII white space and compared without regard to the case of A to Z. A text of
    fewer words is one shingle, one without words has fingerprint zero. A bit is set if more than half of
    the shingles' hashes, repeats included, have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    count = max(len(words) - shingle_words + 1, 1)
    lasts = ends[-count:].tolist()
    firsts = [0, *(ends[:count - 1] + 1).tolist()]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, count, TOGETHER):
        hashes = np.array([digest(joined[first:last], SEED) for first, last
                           in zip(firsts[start:start + TOGETHER], lasts[start:start + TOGETHER])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > count, bitorder="little").view(np.int64)[0])


def fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """`doc_id` and `fingerprint` (long) of every input row, from its whole text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": pa.array(found, pa.int64())})

    rows = texts.select("doc_id", "text")
    return rows.mapInArrow(find, f"doc_id {dict(rows.dtypes)['doc_id']}, fingerprint long")


def _block_count(distinct: int, bits: int) -> int:
    """Blocks to split fingerprints into: more for larger corpora, whose blocks must tell more texts apart.

    Any number above `bits` finds the same pairs; a larger one costs more rows for each fingerprint.
    """
    blocks = bits + 2
    while 64 * (blocks - bits) / blocks < math.log2(max(distinct, 1)) - 3 and blocks < bits + 4:
        blocks += 1
    return blocks


def _blocks(bits: int, blocks: int) -> Column:
    """Keys of which two fingerprints share at least one if they differ in at most `bits` bits.

    Of `blocks` blocks that many bits can change `bits` at most, so the other blocks agree. Each key holds the
    hash of one choice of that many blocks.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    pieces = [F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit(2 ** (end - start) - 1))
              for start, end in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), *[pieces[k] for k in chosen])
                     for i, chosen in enumerate(combinations(range(blocks), blocks - bits))])


def near_pairs(prints: DataFrame, bits: int, blocks: int) -> DataFrame:
    """Pairs `src`, `dst` of the `first` values of distinct fingerprints at most `bits` bits apart."""
    keyed = prints.select("first", "fingerprint", F.explode(_blocks(bits, blocks)).alias("block"))
    left, right = (keyed.select("block", F.col("first").alias(side), F.col("fingerprint").alias(f"{side}_print"))
                   for side in ("src", "dst"))
    apart = F.bit_count(F.col("src_print").bitwiseXOR(F.col("dst_print")))
    return (left.join(right, "block").where((F.col("src_print") < F.col("dst_print")) & (apart <= bits))
            .select("src", "dst").distinct())


def near_duplicates(texts: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """Group texts whose fingerprints link them, directly or through others.

    Fingerprints link if at most `bits` of their 64 bits differ. Returns for every input row `doc_id`,
    `fingerprint` (long) and `component_id`, the smallest `doc_id` reachable by links, its own included.
    Texts without words share fingerprint zero and so belong together, null and empty ones too. Equal
    fingerprints become one row before any pairs are formed, so groups of copies cost no pairs. Rows with a
    null `doc_id` take part but name no group; other columns are ignored.
    """
    prints = stored(fingerprints(texts, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                      .where(F.col("first").isNotNull()), "distinct-fingerprints")
    links = near_pairs(distinct, bits, _block_count(distinct.count(), bits))
    labels = component_labels(links).withColumnRenamed("node", "first")
    groups = (distinct.join(labels, "first", "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
