"""Sewer bills on the hand-worked data set. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from rillbill import jobs
from rillbill.params import ReportParams
from rillbill.plans import bills, history
from rillbill.sources.load import load_catalog_tables
from rillbill.sources.tables import load_tables
from tests.golden import golden_rows, golden_tables

AUGUST, SEPTEMBER = dt.date(2024, 8, 1), dt.date(2024, 9, 1)
WINTER, FLOW = "WINTER AVERAGE", "MONTHLY FLOW"


def save(tables, folder):
    for name, df in tables.as_dict().items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def money(value):
    return None if value is None else Decimal(value).quantize(Decimal("0.01"))


# Account, billing type, sewer-only, total, accounts sharing it, share, status.
WORKED = [
    (1, WINTER, "Y", 8, 2, 4, "OK"),                         # shares 10 Alder St with the account without a number
    (1234567, WINTER, "Y", 8, 2, 4, "OK"),
    (3, FLOW, "Y", 24, 2, 12, "OK"),                         # 10 + 10 + 4 on three meters of account 4
    (7, FLOW, "Y", 24, 2, 12, "OK"),                         # two sewer rates, one bill
    (8, WINTER, "Y", 7, 1, 7, "OK"),                         # Cedar Blvd and Cedar Boulevard are one address
    (10, FLOW, "Y", 9, 1, 9, "OK"),                          # the lot has no directional
    (12, FLOW, "Y", None, None, None, "NO WATER ACCOUNT"),   # its lot has no use marker, so its water rate doesn't count
    (13, WINTER, "N", 5, 1, 5, "OK"),                        # own winter average of zero
    (14, None, "Y", None, None, None, "NO BILLING TYPE"),
    (18, FLOW, "N", 5, 1, 5, "OK"),                          # own flow of zero
]


def test_billing_file_on_worked_rows(spark):
    found = bills.sewer_billing_file(golden_tables(spark)).collect()
    assert Counter((r.cust_no, r.billing_type, r.swr_only, r.total, r.n_sharing, r.consumption, r.status) for r in found) == Counter(
        (no, kind, alone, money(total), n, money(share), status) for no, kind, alone, total, n, share, status in WORKED)


def test_water_account_without_usage(spark):
    found = bills.sewer_billing_file(golden_tables(spark, meter_reads=[])).where("cust_no = 10").first()
    assert (found.total, found.n_sharing, found.consumption, found.status) == (None, None, None, "NO USAGE")


def test_shares_add_up_to_the_hundredth(spark):
    # 45 sewer accounts at one address share the winter average of one water account.
    rows = golden_rows()
    accounts = [(no, 1, 1, 4, "ACTIVE") for no in range(1, 47)]
    rates = [(no, 1, "SW1" if no < 46 else "WA1", None) for no in range(1, 47)]
    for cents in (10012, -10012, 44):
        winters = [(46, 1, Decimal(cents) / 100, dt.date(2024, 7, 1))]
        tables = golden_tables(spark, lots=rows["lots"], accounts=accounts, service_rates=rates, winter_averages=winters)
        parts = [row.consumption for row in bills.sewer_billing_file(tables).collect()]
        assert len(parts) == 45 and sum(parts) == Decimal(cents) / 100 and max(parts) - min(parts) <= Decimal("0.01")


def test_breakdown_names_the_accounts_behind_a_total(spark):
    found = bills.sewer_bill_breakdown(golden_tables(spark)).where("cust_no in (1, 3, 13)").collect()
    assert sorted((r.cust_no, r.water_acct_num, r.amount, r.as_of) for r in found) == [
        (1, "000002-001", 8, dt.date(2024, 7, 1)), (3, "000004-001", 24, dt.date(2024, 8, 15)),
        (13, "000013-001", 5, dt.date(2024, 7, 1))]


def test_control_totals_of_worked_rows_and_of_none(spark):
    file = bills.sewer_billing_file(golden_tables(spark))
    found = {(r.level, r.cycle, r.billing_type, r.swr_only): (r.n_accounts, r.n_exceptions, r.consumption)
             for r in bills.billing_control_totals(file).collect()}
    assert found["ALL", None, None, None] == (10, 2, 58.0)
    assert found["billing_type", None, None, None] == (1, 1, None)
    assert found["billing_type, swr_only", None, FLOW, "Y"] == (4, 1, 33.0)
    assert bills.billing_control_totals(file.limit(0)).collect() == [("ALL", None, None, None, 0, 0, None)]


def test_rerun_replaces_bills_and_exceptions_together(spark, scratch):
    folder = save(golden_tables(spark), f"{scratch}/tables")
    jobs.sewer_billing_file(spark, folder, output=f"{scratch}/file")
    jobs.sewer_billing_file(spark, folder, cycles=[4], output=f"{scratch}/file")
    billed, exceptions = jobs.written_bills(spark, f"{scratch}/file")
    assert (billed.count(), exceptions.count()) == (8, 2)
    save(golden_tables(spark, lots=[row for row in golden_rows()["lots"] if row[0] == 8]), folder)
    jobs.sewer_billing_file(spark, folder, output=f"{scratch}/file")
    billed, exceptions = jobs.written_bills(spark, f"{scratch}/file")
    assert (billed.count(), [row.cust_no for row in exceptions.collect()]) == (0, [12])
    assert jobs.written_bills(spark, f"{scratch}/file", cycles=[4])[0].count() == 3


def test_history_follows_the_runs(spark, scratch):
    tables = golden_tables(spark)
    for date in (AUGUST, SEPTEMBER, AUGUST, SEPTEMBER):
        history.record_run(history.bills_as_run(tables, ReportParams(billing_date=date)), scratch + "/history", date)
    rows = history.bill_history(spark, scratch + "/history")
    birch = rows.where("acct_num = '000003-001'").orderBy("valid_from").collect()
    # In August only the July read of account 4 was known.
    assert [(r.consumption, r.valid_from, r.valid_to) for r in birch] == [(30, AUGUST, SEPTEMBER), (24, SEPTEMBER, None)]
    assert [(r.valid_from, r.valid_to) for r in rows.where("acct_num = '000013-001'").collect()] == [(AUGUST, None)]


def test_history_ends_bills_that_are_gone_and_takes_up_returning_ones(spark, scratch):
    def run(month, value):
        row = ("000001-001", 4, "SINGLE FAMILY", "1 A St", None, None, None, "SW1", "RESIDENTIAL", None, "Y", WINTER, money(value))
        found = spark.createDataFrame([row] * (value is not None),
                                      ", ".join(f"{c} {'int' if c == 'cycle' else 'string'}" for c in history.BILL) + ", consumption decimal(38,2)")
        history.record_run(found, scratch + "/history", dt.date(2024, month, 1))

    for month, value in ((1, 3), (2, 4), (3, 3), (4, 3), (5, None), (6, 3)):
        run(month, value)
    found = history.bill_history(spark, scratch + "/history").orderBy("valid_from").collect()
    assert [(int(r.consumption), r.valid_from.month, r.valid_to and r.valid_to.month) for r in found] == [
        (3, 1, 2), (4, 2, 3), (3, 3, 5), (3, 6, None)]


def test_history_holds_every_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.sewer_bill_history(spark, folder, run_dates=[AUGUST, SEPTEMBER]).collect()
    for date in (AUGUST, SEPTEMBER):
        valid = Counter(tuple(r)[:-2] for r in rows if r.valid_from <= date and (r.valid_to is None or r.valid_to > date))
        bills_then = history.bills_as_run(load_tables(spark, folder), ReportParams(billing_date=date))
        assert valid == Counter(tuple(r) for r in bills_then.select(*history.SHOWN).collect())


def test_catalog_tables_join_by_account_without_shuffle(spark, scratch):
    folder = save(golden_tables(spark), f"{scratch}/tables")
    spark.sql(f"CREATE DATABASE worked_billing LOCATION '{scratch}/database'")
    load_catalog_tables(spark, folder, "worked_billing", buckets=4)
    load_catalog_tables(spark, folder, "worked_billing", buckets=4)
    tables = load_tables(spark, "catalog:worked_billing")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        account = ["cust_no", "cust_sequence"]
        joined = (tables.meter_reads.join(tables.accounts, account).join(tables.service_rates, account)
                  .groupBy(*account).agg(F.count(F.lit(1)).alias("rows")))
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert Counter(jobs.sewer_billing_file(spark, "catalog:worked_billing").collect()) == Counter(
        jobs.sewer_billing_file(spark, folder).collect())
