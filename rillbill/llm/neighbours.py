"""Nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

A rotation learned from the data (iterative quantization, Gong and Lazebnik, CVPR 2011) turns each vector into a
binary code whose bits lose little of its direction. Codes are split into substrings, each with its own index. If
two codes differ in few bits, some substring differs in very few, so probing each index around the query's
substring finds every code within a radius. Only those are compared as vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillbill.llm.sampling import about
from rillbill.llm.storage import stored
from rillbill.llm.vectors import for_each_block, matrix, usable_vectors

ROUNDS = 30
PART_BITS = 8
#: Share of true neighbours in the sample that the search radius must cover.
COVERED = 0.97
#: A task indexes about so many vectors, and there are at least LEAST_SHARDS tasks.
SHARD_ROWS = 100_000
LEAST_SHARDS = 6
BLOCK_ROWS = 50_000
BIT_COUNTS = np.array([bin(value).count("1") for value in range(256)], np.uint8)


@dataclass(frozen=True)
class BinaryCodes:
    """A projection whose signs are the code's bits, and the radius within which neighbours lie."""

    centre: np.ndarray
    projection: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1)


def fit_codes(vectors: np.ndarray, nearest: int, audits: int = 300) -> BinaryCodes:
    """Learn the rotation, and the radius that covers the `nearest` neighbours of some audited vectors."""
    size = vectors.shape[1]
    bits = -(-size // PART_BITS) * PART_BITS
    centre = vectors.mean(axis=0)
    spread = vectors - centre
    axes = np.linalg.eigh(spread.T @ spread)[1]
    lifted = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0][:size]
    flat = spread @ axes
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ lifted), full_matrices=False)
        lifted = left @ right
    codes = BinaryCodes(centre, axes @ lifted, bits)
    chosen = np.linspace(0, len(vectors) - 1, min(audits, len(vectors))).astype(int)
    closeness = vectors[chosen] @ vectors.T
    closeness[np.arange(len(chosen)), chosen] = -np.inf
    best = np.argsort(-closeness, axis=1)[:, :min(nearest, len(vectors) - 1)]
    packed = codes.encode(vectors)
    apart = BIT_COUNTS[packed[chosen][:, None] ^ packed[best]].sum(axis=2, dtype=int)
    radius = int(np.quantile(apart, COVERED, method="higher")) if apart.size else bits
    return BinaryCodes(centre, codes.projection, radius)


class MultiIndex:
    """An index for each byte of the codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes.T)
        self.order = np.argsort(self.codes, axis=1, kind="stable")
        ends = [np.cumsum(np.bincount(part, minlength=256))[:-1] for part in self.codes]
        self.lists = [np.split(order, end) for order, end in zip(self.order, ends)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every position whose code differs in at most `radius` bits.

        Were the first `extra` + 1 parts to differ in more than `reach` bits each and the others in more than
        `reach` - 1, all together would differ in more than `radius`.
        """
        reach, extra = divmod(radius, len(code))
        found = np.zeros(self.codes.shape[1], bool)
        for part, value in enumerate(code):
            near = np.flatnonzero(BIT_COUNTS[np.arange(256) ^ value] <= (reach if part <= extra else reach - 1))
            found[np.concatenate([self.lists[part][value] for value in near.tolist()] or [self.order[part][:0]])] = True
        candidates = np.flatnonzero(found)
        apart = np.zeros(len(candidates), np.int64)
        for part, value in enumerate(code):
            apart += BIT_COUNTS[self.codes[part][candidates] ^ value]
        return candidates[apart <= radius]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int, max_fit: int = 20_000) -> DataFrame:
    """The `nearest` vectors of largest inner product found for each query.

    Both tables have `vec_id` and `embedding`. Returns `query_id`, `rank` from 1, `vec_id` and `score`, the inner
    product in double precision; ties go to the smaller `vec_id`, and a vector is no neighbour of its own id.
    The codes are learned from about `max_fit` vectors; every vector is indexed. The radius grows for a query
    until enough candidates are found, so fewer than `nearest` rows mean that there are no more vectors.
    Vectors that can't be compared (see `usable_vectors`) take no part.
    """
    schema = "query_id long, vec_id long, score double"
    indexed = stored(usable_vectors(vectors), "vectors")
    total = indexed.count()
    sample = matrix(indexed.where(about(max_fit, total, "vec_id")).toArrow())
    if len(sample) < 2:
        sample = matrix(indexed.limit(2).toArrow())
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = fit_codes(sample, nearest)
    n_shards = max(LEAST_SHARDS, math.ceil(total / SHARD_ROWS))
    shards = indexed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int"))

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        ids, points = shard["vec_id"].to_numpy(), matrix(shard)
        rough = points.astype(np.float32)
        longest = float(np.sqrt((points * points).sum(axis=1).max(initial=0)))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and len(asked):
            index, wanted = MultiIndex(codes.encode(points)), matrix(asked)
            for query, vector, code in zip(asked["vec_id"].to_numpy(), wanted, codes.encode(wanted)):
                radius, near = codes.radius, index.within(code, codes.radius)
                while len(near) <= nearest and radius < 8 * len(code):
                    radius += len(code)
                    near = index.within(code, radius)
                near = near[ids[near] != query]
                if len(near) > nearest:
                    scores = rough[near] @ vector.astype(np.float32)
                    rounding = 1e-5 * longest * float(np.linalg.norm(vector))
                    near = near[scores >= np.partition(scores, -nearest)[-nearest] - rounding]
                scores = (points[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:nearest]
                found.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(each) for each in zip(*found)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    asked = usable_vectors(queries)
    found = for_each_block(shards, asked, n_shards, BLOCK_ROWS, search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
