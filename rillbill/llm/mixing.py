"""Mixing sources in fixed proportions with a Pfair schedule (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's rows form blocks. A source with weight w must have its k-th block between the times k / w and
(k + 1) / w; among the blocks released, the one with the earliest deadline comes next. At any point each source is
then less than one block away from its share. When a source runs out, the others keep their proportions.
The schedule is made on the driver, one step for each block; the rows stay on the executors.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_right
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 100
ROUNDING = 1e-9
#: Share of all weights that a source has at least, so that none is left out.
LEAST_SHARE = 1e-9


def earliest_deadline_first(weights: list[float], blocks: list[int]) -> tuple[array, array]:
    """For each slot of the mix the number of the source that it goes to, and which of that source's blocks it holds.

    Source i has `blocks[i]` blocks. Time runs so that a source with weight w has its share of w blocks in each unit
    of time until it runs out; the fewer sources are left, the less of them all fits into a unit. A block may come
    from the slot on in which its time begins. Ties go to the source listed first.
    """
    ends = sorted((count / weight, weight) for weight, count in zip(weights, blocks) if count)
    times = [0.0, *(end for end, _ in ends)]
    rates = [*accumulate(weight for _, weight in reversed(ends))][::-1]
    slots = [0.0, *accumulate((end - start) * rate for start, end, rate in zip(times, times[1:], rates))]

    def released(source: int, block: int) -> int:
        time = block / weights[source]
        phase = min(bisect_right(times, time), len(rates)) - 1
        return int((slots[phase] + (time - times[phase]) * rates[phase]) * (1 + ROUNDING / 1000) + ROUNDING)

    waiting = [(0, source) for source, count in enumerate(blocks) if count]
    heapify(waiting)
    ready: list[tuple[float, int]] = []
    given, order, places = [0] * len(blocks), array("i"), array("q")
    for slot in range(sum(blocks)):
        while waiting and (waiting[0][0] <= slot or not ready):
            source = heappop(waiting)[1]
            heappush(ready, ((given[source] + 1) / weights[source], source))
        source = heappop(ready)[1]
        order.append(source)
        places.append(given[source])
        given[source] += 1
        if given[source] < blocks[source]:
            heappush(waiting, (released(source, given[source]), source))
    return order, places


def mixed(rows: DataFrame, source: str, key: str, weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """`row`, `slot` and `place` for every input row: its block's slot in the mix and its place in the block.

    `row` is a struct of the input's columns, whatever their names. Rows of one `source` (null counts as one) are
    taken in an order given by a hash of `key`, in blocks of BLOCK_ROWS rows of which only the last may be
    shorter. `weights` are relative and by source; sources not named get the smallest weight named. Without
    weights each source counts by the square root of its size, which lifts small sources. Sorting by `slot`
    and `place` gives the mix. No row is left out or repeated.
    """
    spark = rows.sparkSession
    order = F.xxhash64(F.lit(seed), F.col(key))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("source"), order.alias("order"))
    dealt = dealt.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    dealt = dealt.withColumn("part", F.floor((F.col("order") / 2.0 ** 64 + 0.5) * parts).cast("int"))
    counts = dealt.groupBy("source", "part").agg(F.count(F.lit(1)).alias("rows"))
    running = F.sum("rows").over(Window.partitionBy("source").orderBy("part")) - F.col("rows")
    starts = counts.select("source", "part", running.alias("before"))

    totals = sorted(tuple(each) for each in dealt.groupBy("source").count().collect())
    if weights:
        named = {f"={name}": float(weight) for name, weight in weights.items()}
        shares = [named.get(name, min(named.values())) for name, _ in totals]
    else:
        shares = [math.sqrt(count) for _, count in totals]
    least = LEAST_SHARE * sum(shares) or 1.0
    numbers, places = earliest_deadline_first([max(share, least) for share in shares],
                                              [-(-count // BLOCK_ROWS) for _, count in totals])
    schedule = spark.createDataFrame(pa.table({
        "number": np.frombuffer(numbers, np.int32), "block": np.frombuffer(places, np.int64),
        "slot": np.arange(len(numbers), dtype=np.int64)}))
    sources = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(totals)], "source string, number int")

    rank = F.row_number().over(Window.partitionBy("source", "part").orderBy("order")) - 1 + F.col("before")
    blocks = (dealt.join(starts, ["source", "part"]).withColumn("rank", rank).join(sources, "source")
              .withColumn("block", F.floor(F.col("rank") / BLOCK_ROWS)))
    return blocks.join(schedule, ["number", "block"]).select(
        "row", "slot", (F.col("rank") % BLOCK_ROWS).cast("int").alias("place"))


def in_mixed_order(rows: DataFrame, source: str, key: str, weights: dict[str, float] | None = None) -> DataFrame:
    """The input's rows and columns, sorted into the mix."""
    return mixed(rows, source, key, weights).orderBy("slot", "place").select("row.*")
