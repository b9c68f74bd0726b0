"""Plan shape and invariants of the report."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillbill.params import ReportParams
from rillbill.plans import consumption, models, report, shifts
from rillbill.sources.tables import load_tables
from tests.golden import golden_rows, golden_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def rounded(df):
    """The rows of `df` with decimals that do not depend on the order of additions."""
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_report_plans_have_no_nested_loops_or_python(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    for df in (report.sewer_only_report(tables), report.billable_consumption_report(tables),
               report.corrected_billable_consumption(tables), report.sewer_only_report_per_cycle(tables)):
        text = plan_text(df)
        assert not any(node in text for node in FORBIDDEN), text


def test_filters_and_columns_reach_the_read_scan(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    text = plan_text(report.corrected_sewer_only_report(tables))
    scans = [line for line in text.splitlines() if "meter_reads" in line and "FileScan" in line]
    assert scans and all("remarks" not in s for s in scans)
    assert any("GreaterThanOrEqual(read_dt" in s for s in scans)


def test_result_does_not_depend_on_input_order_or_partitions(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    shuffled = tables.replace(**{name: df.repartition(7).orderBy(F.rand(3)) for name, df in tables.as_dict().items()})
    assert bag(report.sewer_only_report(tables)) == bag(report.sewer_only_report(shuffled))
    assert bag(consumption.account_monthly_consumption(tables)) == bag(consumption.account_monthly_consumption(shuffled))


def test_sewer_only_report_is_billable_report_restricted_to_sewer_only(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    billable = report.billable_consumption_report(tables).where(F.col("swr_only") == "Y")
    assert bag(report.sewer_only_report(tables)) == bag(billable)


def test_duplicated_water_rate_changes_faithful_not_corrected_totals(spark):
    rows = golden_rows()
    # Account 4 gets its open water rate stored a second time.
    doubled = golden_tables(spark, service_rates=rows["service_rates"] + [(4, 1, "WF1", None)])
    plain = golden_tables(spark)

    def by_code(df):
        return {(r.acct_num, r.serv_code): r.consumption for r in df.collect()}

    faithful, faithful2 = by_code(report.sewer_only_report(plain)), by_code(report.sewer_only_report(doubled))
    assert faithful[("000003-001", "SF1")] != faithful2[("000003-001", "SF1")]
    corrected = by_code(report.corrected_sewer_only_report(plain))
    assert corrected == by_code(report.corrected_sewer_only_report(doubled))


def test_billing_date_moves_corrected_report(spark):
    tables = golden_tables(spark)
    a = bag(report.corrected_sewer_only_report(tables))
    b = bag(report.corrected_sewer_only_report(tables, ReportParams(billing_date="2023-09-01")))
    assert a != b


def test_monthly_totals_use_more_tasks_for_more_reads(spark, monkeypatch):
    reads = golden_tables(spark).meter_reads
    whole = bag(consumption.monthly_totals(reads))
    monkeypatch.setattr(consumption, "READS_TOGETHER", 1, raising=False)
    split = consumption.monthly_totals(reads)
    assert f", {reads.count()}), REPARTITION_BY_NUM" in plan_text(split)
    assert bag(split) == whole


@pytest.mark.parametrize("query", [
    consumption.address_monthly_consumption, models.consumption_forecast,
    consumption.monthly_consumption_by_unit_type, consumption.rolling_12_month_consumption, shifts.usage_shifts,
    consumption.year_over_year_consumption, models.labelled_lots])
def test_account_months_are_merged_in_more_tasks_for_more_reads(spark, monkeypatch, query):
    tables = golden_tables(spark)
    whole = rounded(query(tables))
    monkeypatch.setattr(consumption, "READS_TOGETHER", 1)
    split = query(tables)
    by_account = rf"hashpartitioning\(cust_no#\d+L, cust_sequence#\d+, {tables.meter_reads.count()}\), REPARTITION_BY_NUM"
    assert re.search(by_account, plan_text(split))
    assert rounded(split) == whole
