"""Lasting changes in an account's water use, found by dividing its monthly totals into runs of steady use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.operators.services import ACCOUNT
from rillbill.plans.consumption import month_index, monthly_totals
from rillbill.sources.tables import BillingTables

#: Months that a change must last to count.
SHORTEST_RUN = 12
#: What each boundary costs, as a share of the squared differences from the overall mean.
CHARGE = 0.2
#: Divisions whose costs differ by less are equal, and the one with fewer boundaries wins.
TIE = 1e-9
#: Accounts that are worked on together; this bounds the memory of a task.
TOGETHER = 500


def run_starts(totals: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
    """For each row of `totals`, of which the first `lengths` values count, where the runs after the first one begin.

    Dynamic programming over all divisions into runs of at least SHORTEST_RUN values, for all rows at once: the cheapest
    division of the first `end` values extends the cheapest one of the first `start` values by one run.
    """
    inside = np.arange(totals.shape[1]) < lengths[:, None]
    centred = np.where(inside, totals * lengths[:, None] - np.where(inside, totals, 0).sum(axis=1, keepdims=True), 0.0)
    spread = np.sqrt((centred ** 2).sum(axis=1, keepdims=True))
    scaled = np.divide(centred, spread, out=np.zeros_like(centred), where=spread > 0)
    sums, squares = (np.pad(np.cumsum(each, axis=1), ((0, 0), (1, 0))) for each in (scaled, scaled ** 2))
    cost = np.full(sums.shape, np.inf)
    cost[:, 0] = -(CHARGE + TIE)  # the first run has no boundary before it
    previous = np.zeros(sums.shape, int)
    for end in range(SHORTEST_RUN, sums.shape[1]):
        start = np.arange(end - SHORTEST_RUN + 1)
        within = squares[:, end, None] - squares[:, start] - (sums[:, end, None] - sums[:, start]) ** 2 / (end - start)
        whole = cost[:, start] + within + CHARGE + TIE
        previous[:, end] = whole.argmin(axis=1)
        cost[:, end] = whole.min(axis=1)
    found = []
    for row, end in enumerate(lengths.tolist()):
        starts = []
        while end := int(previous[row, end]):
            starts.append(end)
        found.append(starts[::-1])
    return found


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, len(whole), TOGETHER):
            batch = whole.slice(first, TOGETHER)
            lengths = np.array([len(each) for each in batch["months"].to_pylist()])
            inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
            totals, months = np.zeros(inside.shape), np.zeros(inside.shape, int)
            totals[inside] = batch["totals"].flatten().to_numpy()
            months[inside] = batch["months"].flatten().to_numpy()
            rows = []
            for row, starts in enumerate(run_starts(totals, lengths)):
                ends = [0, *starts, int(lengths[row])]
                means = [totals[row, a:b].mean() / 100 for a, b in zip(ends, ends[1:])]
                rows += [(row, int(months[row, at]), before, after) for at, before, after in zip(starts, means, means[1:])]
            row, month, before, after = zip(*rows) if rows else ((),) * 4
            keys = batch.select(ACCOUNT).take(pa.array(row, pa.int64()))
            month = np.array(month, int)
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(month // 12, pa.int32()), pa.array(month % 12 + 1, pa.int32()),
                 pa.array(before, pa.float64()), pa.array(after, pa.float64())],
                [*ACCOUNT, "year", "month", "mean_before", "mean_after"])


def usage_shifts(tables: BillingTables) -> DataFrame:
    """The months from which each account's use changed for a year or longer, with its mean use before and after.

    An account's months are divided into runs so that the squared differences from each run's mean, plus a charge for each
    boundary, are least. Months without a total are skipped. An account has at most one row for each calendar month, so
    its history is a short list however many meters it has.
    """
    month = F.struct(month_index().alias("month"), (F.col("total") * 100).cast("bigint").alias("cents"))
    history = (monthly_totals(tables.meter_reads).where(F.col("total").isNotNull())
               .groupBy(*ACCOUNT).agg(F.array_sort(F.collect_list(month)).alias("history"))
               .where(F.size("history") >= 2 * SHORTEST_RUN))
    rows = history.select(*ACCOUNT, F.col("history.month").cast("array<int>").alias("months"),
                          F.col("history.cents").cast("array<double>").alias("totals"))
    return rows.mapInArrow(_shifts, "cust_no bigint, cust_sequence int, year int, month int, mean_before double, mean_after double")
