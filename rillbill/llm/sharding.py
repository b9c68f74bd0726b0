"""Shuffling a corpus into training shards of equal size, in two passes that need little memory.

The first pass scatters rows by a seeded hash into buckets that fit in memory. The second shuffles each bucket by
itself (Spark's `shuffle` is a Fisher-Yates shuffle) and writes it. As rows reach the buckets at random, the
whole is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 * 2 ** 20


def shuffled(rows: DataFrame, shards: int, key: str, size: str, seed: int = 0) -> DataFrame:
    """`row`, `shard` and `slot` for every input row, in random order and in shards of equal size.

    `row` is a struct of the input's columns, whatever their names. `key` names the column that tells rows
    apart (rows that repeat it share a bucket), `size` is an SQL expression for a row's bytes. Shards 0 to
    `shards` - 1 differ by at most one row, and each has the slots 0, 1, 2 and so on without a gap. An
    empty table gives no rows.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.expr(size)), F.lit(0))).first()
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(least, math.ceil(total[1] / BUCKET_BYTES))
    scattered = rows.select(F.struct("*").alias("row"), order.alias("order"),
                            F.pmod(order, F.lit(buckets)).alias("bucket"))
    counts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")
    starts = counts.select("bucket", before.alias("start"))

    gathered = (scattered.repartition(buckets, "bucket").sortWithinPartitions("bucket", "order")
                .groupBy("bucket").agg(F.collect_list("row").alias("rows")))
    placed = (gathered.join(F.broadcast(starts), "bucket")
              .select("start", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "row")))
    position = F.col("start") + F.col("place")
    shard = F.expr(f"cast(position * {shards} div {max(total[0], 1)} as int)")
    first = F.expr(f"(cast(shard as bigint) * {total[0]} + {shards - 1}) div {shards}")
    return (placed.select("row", position.alias("position")).withColumn("shard", shard)
            .select("row", "shard", (F.col("position") - first).alias("slot")))


def write_shards(rows: DataFrame, folder: str, shards: int, key: str, size: str, seed: int = 0) -> DataFrame:
    """Write the rows of `shuffled` as Parquet to a new folder, with a subfolder for each shard, and read them back."""
    placed = shuffled(rows, shards, key, size, seed)
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(placed.schema).parquet(folder)
