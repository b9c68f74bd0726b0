"""Meters, usage shifts and missing codes on hand-worked rows and against brute force. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from rillbill.plans import approx, codes, meters, shifts
from rillbill.sources.tables import load_tables
from tests.golden import golden_tables


def day(number: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=number)


def reads(*rows):
    """Reads from (account, meter, day, consumption, register, days until posted)."""
    return [(no, 1, meter, when and day(when), 1, 2024, None if used is None else Decimal(used), dial, "A", None, day((when or 0) + late))
            for no, meter, when, used, dial, late in rows]


def test_register_epochs(spark):
    rows = reads((1, 7, 10, 5, None, 1), (1, 7, 20, 5, 100, 1), (1, 7, 30, 6, 106, 1), (1, 7, 40, 4, None, 1), (1, 7, 50, 3, 115, 1),
                 (1, 7, 60, 9, None, 1), (1, 7, 70, 2, 3, 1), (1, 7, 80, None, 3, 1), (1, 7, 80, 8, 11, 2), (1, 7, None, 8, 1, 1),
                 (2, 7, 10, 5, None, 1))
    found = meters.register_epochs(golden_tables(spark, meter_reads=rows + rows)).orderBy("epoch").collect()
    # The usage of days 60 and 70 is on neither dial; day 80 was posted again with other values.
    assert [(r.cust_no, r.epoch, r.first_read_dt, r.last_read_dt, r.dial_usage, r.billed_usage, r.difference) for r in found] == [
        (1, 1, day(20), day(50), 15, 13, -2), (1, 2, day(70), day(80), 8, 8, 0)]


def test_doubly_assigned_meters(spark):
    rows = reads((1, 7, 10, 1, 0, 1), (1, 7, 400, 2, 0, 1), (2, 7, 400, 4, 0, 1), (2, 7, 500, 8, 0, 1),  # handed over on day 400
                 (3, 7, 390, None, 0, 1),                                                               # one read within account 1's time
                 (4, 8, 10, 1, 0, 1), (4, 8, 800, 2, 0, 1), (5, 8, 5, 4, 0, 1), (5, 8, 790, 8, 0, 1), (5, 8, 790, 8, 0, 1))
    found = meters.doubly_assigned_meters(golden_tables(spark, meter_reads=rows)).orderBy("a_cust_no").collect()
    assert [tuple(r) for r in found] == [(7, 1, 1, 3, 1, day(390), day(390), None, None), (8, 4, 1, 5, 1, day(10), day(790), 1, 8)]


def test_final_bill_usage(spark):
    closed = day(20).date()
    rates = [(no, 1, code, end) for no, code, end in (
        (1, "WA1", closed), (2, "WA1", closed), (3, "WA1", closed), (4, "WA1", closed), (4, "wb1", None), (5, "SW1", closed), (6, "WF1", closed))]
    rows = reads((1, 7, 1, 9, 0, 1), (1, 7, 11, 3, 0, 1), (1, 7, 31, 10, 0, 1),  # half of the time from day 11 to day 31
                 (2, 7, 1, 9, 0, 1), (2, 7, 11, 3, 0, 1),                        # goes on at 3 in 10 days
                 (3, 7, 11, 3, 0, 1), (3, 8, 1, 9, 0, 1), (3, 8, 11, 3, 0, 1), (3, 8, 21, -1, 0, 1),
                 (4, 7, 1, 9, 0, 1), (5, 7, 1, 9, 0, 1), (6, 7, 21, 9, 0, 1))
    found = meters.final_bill_usage(golden_tables(spark, service_rates=rates, meter_reads=rows)).orderBy("cust_no", "ub_meter_con_id").collect()
    assert [(r.cust_no, r.ub_meter_con_id, r.last_read_dt, r.next_read_dt, r.closing_usage, r.basis) for r in found] == [
        (1, 7, day(11), day(31), 5.0, "BETWEEN READS"), (2, 7, day(11), None, 3.0, "CARRIED FORWARD"),
        (3, 7, day(11), None, None, "UNKNOWN"), (3, 8, day(11), day(21), None, "UNKNOWN")]


def best_division(values: list[int]) -> tuple[Fraction, int]:
    """Least cost of all divisions, and the fewest boundaries with it."""
    def spread(run):
        return sum(Fraction(v * v) for v in run) - Fraction(sum(run) ** 2, len(run))

    charge, size = spread(values) / 5, len(values)
    return min((sum(spread(values[a:b]) for a, b in itertools.pairwise((0, *cuts, size))) + charge * len(cuts), len(cuts))
               for n in range(size // 12) for cuts in itertools.combinations(range(12, size - 11), n)
               if all(b - a >= 12 for a, b in itertools.pairwise((0, *cuts, size))))


def test_run_starts_are_the_best_division():
    pick = random.Random(0)
    rows = [[pick.choice((10, 40)) * (i >= 12) + 25 * (i >= 30) + pick.randrange(20) for i in range(pick.randrange(24, 44))] for _ in range(40)]
    rows += [[7] * 30, [0] * 12 + [5] * 12, [3] * 12 + [9] * 12 + [3] * 12]
    lengths = np.array([len(row) for row in rows])
    padded = np.array([row + [99] * (50 - len(row)) for row in rows], float)
    found = shifts.run_starts(padded, lengths)
    assert found[-3:] == [[], [12], [12, 24]] and found == shifts.run_starts(padded * 1000.1, lengths)
    for row, starts in zip(rows, found):
        ends = [0, *starts, len(row)]
        runs = [row[a:b] for a, b in itertools.pairwise(ends)]
        spread = [sum(Fraction(v * v) for v in run) - Fraction(sum(run) ** 2, len(run)) for run in (*runs, row)]
        assert (sum(spread[:-1]) + spread[-1] / 5 * len(starts), len(starts)) == best_division(row)


def test_usage_shifts_names_the_first_month_after_a_change(spark):
    months = [(2022 + i // 12, i % 12 + 1) for i in range(30) if i != 3]
    rows = [(no, 1, 7, dt.datetime(y, m, 5), m, y, Decimal(30 if no == 1 and (y, m) >= (2023, 6) else 10), 0, "A", None, dt.datetime(y, m, 6))
            for no in (1, 2) for y, m in months]
    found = shifts.usage_shifts(golden_tables(spark, meter_reads=rows)).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2023, 6, 10.0, 30.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_codes_against_all_sets(spark, data_dir, folder):
    tables = load_tables(spark, f"{data_dir}/{folder}")
    held = {(r.cust_no, r.cust_sequence): frozenset(r.codes) for r in codes.open_codes(tables).collect()}
    holders = Counter(subset for own in held.values() for n in range(1, len(own) + 1) for subset in map(frozenset, itertools.combinations(own, n)))
    wanted = {}
    for account, own in held.items():
        for common, size in holders.items():
            if common <= own and size / len(held) >= 0.01:
                for code in {c for each in held.values() for c in each} - own:
                    share = holders[common | {code}] / size
                    if share >= 0.8:
                        wanted[*account, code] = max(share, wanted.get((*account, code), 0))
    found = codes.missing_rate_codes(tables).collect()
    assert wanted and {(r.cust_no, r.cust_sequence, r.missing_code): r.expected_share for r in found} == wanted
    assert len(found) == len(wanted)
    for row in found:
        evidence = frozenset(row.evidence)
        assert row.evidence == sorted(evidence) and evidence <= held[row.cust_no, row.cust_sequence]
        assert holders[evidence | {row.missing_code}] / holders[evidence] == row.expected_share


def test_no_codes_give_no_missing_ones(spark):
    assert codes.missing_rate_codes(golden_tables(spark, service_rates=[])).count() == 0


def test_served_accounts_answers_any_span_from_the_summaries(spark, scratch):
    rows = reads((1, 1, 5, 1, 0, 1), (1, 2, 6, 1, 0, 1), (2, 1, 40, 1, 0, 1), (1, 1, 70, 1, 0, 1), (999, 1, 5, 1, 0, 1))
    approx.write_served_accounts(golden_tables(spark, meter_reads=rows), f"{scratch}/served")
    counts = {span: [r.approx_accounts for r in approx.served_accounts(spark, f"{scratch}/served", span).orderBy("month").collect()]
              for span in (1, 2, 12)}
    assert counts == {1: [1, 1, 1], 2: [1, 2, 2], 12: [1, 2, 2]}
