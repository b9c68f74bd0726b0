"""Late reads and unbilled service against plain comparisons of other results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rillbill.operators import services
from rillbill.params import ReportParams
from rillbill.plans import consumption, report, unbilled
from rillbill.sources.tables import load_tables

SHOWN = ["acct_num", "cycle", "serv_addr", "serv_code", "billing_type"]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    return load_tables(spark, f"{data_dir}/{request.param}")


def test_rebills_are_the_difference_of_two_billing_runs(tables):
    # Every third location's summer reads are made late for the test, so that more bills need correcting.
    late = (F.col("cust_no") % 3 == 0) & (F.col("read_dt") >= F.lit("2024-06-01").cast("timestamp_ntz"))
    posted = F.when(late, F.lit("2024-10-01").cast("timestamp_ntz")).otherwise(F.col("entered_at"))
    tables = replace(tables, meter_reads=tables.meter_reads.withColumn("entered_at", posted))
    reads = tables.meter_reads.where("read_dt < timestamp_ntz'2024-09-01'")

    def billed(known):
        rows = report.corrected_billable_consumption(replace(tables, meter_reads=known)).collect()
        return {tuple(row[:-1]): row.consumption for row in rows}, rows[0].__fields__[:-1] if rows else []

    before, names = billed(reads.where("entered_at < timestamp_ntz'2024-09-01'"))
    after, _ = billed(reads)
    assert before.keys() == after.keys()
    places = [names.index(each) for each in SHOWN]
    wanted = Counter((*[row[i] for i in places], before[row], after[row],
                      None if None in (before[row], after[row]) else after[row] - before[row])
                     for row in before if before[row] != after[row])
    assert Counter(map(tuple, report.late_read_rebills(tables).collect())) == wanted


def test_late_reads_lead_to_rebills(spark, data_dir):
    assert report.late_read_rebills(load_tables(spark, f"{data_dir}/sf0.01")).count() > 0


def test_no_rebills_when_all_reads_were_known(tables):
    known = tables.meter_reads.withColumn("entered_at", F.lit(dt.datetime(2001, 1, 1)).cast("timestamp_ntz"))
    assert report.late_read_rebills(replace(tables, meter_reads=known)).count() == 0


def test_water_without_sewer_leaves_out_every_sewer_address(tables):
    water, sewer = services.water_services(tables, None).collect(), services.sewer_services(tables, None).collect()
    served = {(row.cust_no, row.cust_sequence) for row in sewer}
    places = {row.norm_key for row in sewer} - {None}
    wanted = {(row.cust_no, row.cust_sequence) for row in water if row.norm_key not in places} - served
    used = Counter()
    for row in consumption.account_monthly_consumption(tables).where("total is not null").collect():
        if (2023, 9) <= (row.year, row.month) <= (2024, 8):
            used[row.cust_no, row.cust_sequence] += row.total
    found = unbilled.water_without_sewer(tables, ReportParams()).collect()
    assert wanted and Counter((row.cust_no, row.cust_sequence) for row in found) == Counter(wanted)
    assert all(row.usage_12m == used.get((row.cust_no, row.cust_sequence)) for row in found)
