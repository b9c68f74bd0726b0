"""What the operators on embedding vectors share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """`vec_id`, `embedding` of the rows whose vector can be compared.

    Left out are null vectors, zero vectors and those with null or non-finite components, vectors of another length
    than most, and rows without an id.
    """
    sound = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)")
    lengths = sound.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size("embedding") == (usual["length"] if usual else 0))


def matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    """The vectors of an Arrow table as rows."""
    values = table[column].combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1) if len(values) else np.empty((0, 0))


def for_each_block(shards: DataFrame, queries: DataFrame, n_shards: int, block_rows: int,
                   search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """`search` applied to every shard and every block of queries.

    `shards` has a column `shard` from 0 to `n_shards` - 1. Each task holds one shard and at most about `block_rows`
    queries, however many there are.
    """
    blocks = -(-max(queries.count(), 1) // block_rows)
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard")
    left = shards.select("*", every_block).groupBy("shard", "block")
    right = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
             .select("*", every_shard).groupBy("shard", "block"))
    return left.cogroup(right).applyInArrow(search, schema)
