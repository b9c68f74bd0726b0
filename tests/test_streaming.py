"""Streaming jobs fed arriving read files, stopped and restarted, against batch answers.

All accounts, reads and dates are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

from rillbill.params import ReportParams
from rillbill.plans import report
from rillbill.plans.stages import latest_meter_reads
from rillbill.sources.schemas import METER_READS, SCHEMAS
from rillbill.sources.tables import load_tables
from rillbill.streaming import late, latest, upsert
from tests.compare import bag
from tests.golden import golden_rows


def day(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def read(cust, meter, when, cons, posted, reading=None):
    c = None if cons is None else Decimal(cons).quantize(Decimal("0.01"))
    return (cust, 1, meter, when, when.month if when else None, when.year if when else None, c, reading,
            "A", None, posted)


# Three files posted in order. File two brings a newer read for account 4 and a late, older one for
# account 5; file three ties account 4's latest instant with another value and adds an undated read.
FILES = [
    [read(4, 41, day(2024, 7, 15), 30, day(2024, 7, 16), 100),
     read(4, 42, day(2024, 7, 15), 5, day(2024, 7, 16), 200),
     read(5, 51, day(2023, 12, 15), 7, day(2023, 12, 16), 10),
     read(11, 111, day(2024, 8, 15), 9, day(2024, 8, 16), 50)],
    [read(4, 41, day(2024, 8, 15), 10, day(2024, 8, 16), 110),
     read(5, 51, day(2023, 11, 15), 3, day(2024, 8, 17), 5),
     read(5, 51, day(2023, 11, 15), 4, day(2024, 8, 17), 6),
     read(18, 181, day(2024, 8, 15), 0, day(2024, 8, 18), 0)],
    [read(4, 42, day(2024, 8, 15), 4, day(2024, 8, 20), 204),
     read(4, 41, day(2024, 8, 15), 11, day(2024, 8, 20), 111),
     read(11, 111, None, 1, day(2024, 8, 21)),
     read(11, 111, day(2024, 6, 15), 2, day(2024, 8, 22), 40)],
]


def write_tables(spark, root):
    rows = golden_rows()
    for name in SCHEMAS:
        data = rows[name] if name != "meter_reads" else [r for f in FILES for r in f]
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def land(spark, landing, files):
    for rows in files:
        spark.createDataFrame(rows, METER_READS).coalesce(1).write.mode("append").parquet(landing)


def run_twice(spark, run):
    """Land two files and run, then land the third and run again on the same checkpoint."""
    root = tempfile.mkdtemp(prefix="run-stream-")
    write_tables(spark, f"{root}/tables")
    land(spark, f"{root}/landing", FILES[:2])
    run(f"{root}/tables", f"{root}/landing", f"{root}/out", f"{root}/ckpt")
    land(spark, f"{root}/landing", FILES[2:])
    return root, run(f"{root}/tables", f"{root}/landing", f"{root}/out", f"{root}/ckpt")


def test_latest_read_stream_equals_batch_after_restart(spark):
    root, got = run_twice(spark, lambda t, l, o, c: latest.latest_read_stream(spark, t, l, o, c))
    want = latest_meter_reads(load_tables(spark, f"{root}/tables"))
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in want.collect())
    rows = {(r.acct_num, r.consumption) for r in got.collect()}
    assert ("000004-001", Decimal("11.00")) in rows and ("000004-001", Decimal("4.00")) in rows
    assert not any(a == "000004-001" and c == Decimal("30.00") for a, c in rows)


def test_incremental_report_equals_batch_report(spark):
    root, got = run_twice(spark, lambda t, l, o, c: latest.sewer_only_report_incremental(spark, t, l, o, c))
    want = report.sewer_only_report(load_tables(spark, f"{root}/tables"), ReportParams())
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in want.collect())


def test_late_read_counts_after_restart(spark):
    _, got = run_twice(spark, lambda t, l, o, c: late.late_read_counts_stream(spark, l, o, c))
    rows = [r for f in FILES for r in f]
    expected = Counter()
    lags = {}
    for r in rows:
        if r[3] is None:
            continue
        if any(o[2] == r[2] and o[10] < r[10] and o[3] is not None and o[3] > r[3] for o in rows):
            expected[(r[0], r[1])] += 1
            lag = (r[10] - r[3]).total_seconds() / 86400
            lags[(r[0], r[1])] = max(lags.get((r[0], r[1]), 0), lag)
    got_rows = {(r.cust_no, r.cust_sequence): (r.n_late, r.max_lag_days) for r in got.collect()}
    assert got_rows == {k: (n, lags[k]) for k, n in expected.items()}


def test_late_reads_are_judged_without_python_and_counted_once_on_replay(spark):
    root = tempfile.mkdtemp(prefix="run-late-")
    job = late.LateReadsJob(spark, root)
    batches = [spark.createDataFrame(rows, METER_READS) for rows in FILES]
    for batch_id in (0, 1, 1, 2, 2):
        job.process_batch(batches[batch_id], batch_id)
    assert {(r.cust_no, r.n_late) for r in job.totals().collect()} == {(5, 2), (11, 1)}
    plan = late.judged(spark.createDataFrame([], late.STATE_SCHEMA), batches[0])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_meter_history_upsert_after_restart(spark):
    root, got = run_twice(spark, lambda t, l, o, c: upsert.meter_history_upsert(spark, l, o, c))
    reads = load_tables(spark, f"{root}/tables").meter_reads
    want = upsert.best_per_key(reads.where("read_dt IS NOT NULL")).select(*got.columns)
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in want.collect())
    job = upsert.MeterHistoryUpsert(spark, f"{root}/out")
    assert job.rejects().count() == 1
    merged = {(r.ub_meter_con_id, r.read_dt): r.consumption for r in got.collect()}
    assert merged[(51, day(2023, 11, 15))] == Decimal("4.00")


def test_monthly_windows_close_after_the_allowance(spark):
    from rillbill.streaming import windows
    root = tempfile.mkdtemp(prefix="run-stream-")
    write_tables(spark, f"{root}/tables")
    # Invented reads of account 4 (cycle 5): January twice, then March, then May, which closes January
    # and March under a 30-day allowance, then a late January read that must not reopen January.
    files = [[read(4, 41, day(2024, 1, 15), 10, day(2024, 1, 16)), read(4, 42, day(2024, 1, 20), 5, day(2024, 1, 21))],
             [read(4, 41, day(2024, 3, 15), 7, day(2024, 3, 16))],
             [read(4, 41, day(2024, 5, 15), 1, day(2024, 5, 16))],
             [read(4, 41, day(2024, 1, 25), 100, day(2024, 5, 20))]]
    land(spark, f"{root}/landing", files)
    out = windows.monthly_usage_windows_stream(spark, f"{root}/tables", f"{root}/landing", f"{root}/out",
                                               f"{root}/ckpt", allowance="30 days")
    rows = {(r.year, r.month, r.billing_cycle): (r.total, r.n_reads) for r in out.collect()}
    assert rows[(2024, 1, 5)] == (Decimal("15.00"), 2)
    assert rows[(2024, 3, 5)] == (Decimal("7.00"), 1)
    assert (2024, 5, 5) not in rows
