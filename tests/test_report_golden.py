"""The report on the hand-worked data set."""

from __future__ import annotations

from decimal import Decimal

from rillbill.params import ReportParams
from rillbill.plans import report
from tests.golden import golden_tables

ALDER = "10  Alder St"
BIRCH = "20 N Birch Ave"
BIRCH_LINKS = "000004-001, 000005-001"


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_sewer_only_report_faithful(spark):
    df = report.sewer_only_report(golden_tables(spark))
    assert df.columns == report.REPORT_COLUMNS
    got = rows_of(df, "acct_num", "serv_code", "serv_addr", "billing_type", "linked_wtr_accts", "consumption")
    expected = sorted([
        ("000001-001", "SW1", ALDER, "WINTER AVERAGE", "000002-001", Decimal("28.00")),
        ("000003-001", "SF1", BIRCH, "MONTHLY FLOW", BIRCH_LINKS, Decimal("21.00")),
        ("000007-001", "SB1", BIRCH, "MONTHLY FLOW", BIRCH_LINKS, Decimal("21.00")),
        ("000007-001", "SF1", BIRCH, "MONTHLY FLOW", BIRCH_LINKS, Decimal("21.00")),
        ("000008-001", "SW1", "30  Cedar Blvd", "WINTER AVERAGE", None, None),
        ("000010-001", "SF1", None, "MONTHLY FLOW", None, None),
        ("000012-001", "SF1", "50  Elm Ct", "MONTHLY FLOW", None, None),
        ("000014-001", "SW1", ALDER, None, "000002-001", None),
        (None, "SW1", ALDER, "WINTER AVERAGE", "000002-001", Decimal("28.00")),
    ], key=repr)
    assert got == expected
    assert {(r.solo, r.swr_only) for r in df.collect()} == {(None, "Y")}


def test_sewer_only_report_ignores_billing_date(spark):
    tables = golden_tables(spark)
    a = rows_of(report.sewer_only_report(tables), *report.REPORT_COLUMNS)
    b = rows_of(report.sewer_only_report(tables, ReportParams(billing_date="2019-03-01")), *report.REPORT_COLUMNS)
    assert a == b


def test_corrected_sewer_only_report(spark):
    df = report.corrected_sewer_only_report(golden_tables(spark))
    got = {(r.acct_num, r.serv_code): r.consumption for r in df.collect()}
    assert got[("000001-001", "SW1")] == Decimal("8.00")
    assert got[("000003-001", "SF1")] == Decimal("24.00")
    assert got[("000007-001", "SB1")] == Decimal("24.00")
    assert got[(None, "SW1")] == Decimal("8.00")
    assert got[("000008-001", "SW1")] is None
    assert len(df.collect()) == 9


def test_billable_report_has_own_service_rows(spark):
    df = report.billable_consumption_report(golden_tables(spark))
    own = rows_of(df.where("swr_only = 'N'"), "acct_num", "billing_type", "solo", "linked_wtr_accts", "consumption")
    assert own == sorted([
        ("000013-001", "WINTER AVERAGE", "000013-001", "000013-001", Decimal("0.00")),
        ("000013-001", "WINTER AVERAGE", "000013-001", "000013-001", Decimal("9.00")),
        ("000018-001", "MONTHLY FLOW", "000018-001", "000018-001", Decimal("0.00")),
    ], key=repr)
    assert df.where("swr_only = 'Y'").count() == 9


def test_corrected_billable_defaults_zero_usage(spark):
    df = report.corrected_billable_consumption(golden_tables(spark))
    own = rows_of(df.where("swr_only = 'N'"), "acct_num", "consumption")
    assert own == [("000013-001", Decimal("5.00")), ("000018-001", Decimal("5.00"))]


def test_normalized_report_links_address_variants(spark):
    df = report.normalized_sewer_only_report(golden_tables(spark))
    got = {(r.acct_num, r.serv_code): (r.linked_wtr_accts, r.consumption) for r in df.collect()}
    assert got[("000008-001", "SW1")] == ("000009-001", Decimal("7.00"))
    assert got[("000001-001", "SW1")] == ("000002-001", Decimal("28.00"))


def test_correction_impact_explains_the_gap(spark):
    rows = {(r.acct_num, r.serv_code): r for r in report.correction_impact(golden_tables(spark)).collect()}
    alder = rows[("000001-001", "SW1")]
    assert (alder.faithful_consumption, alder.corrected_consumption, alder.difference) == (
        Decimal("28.00"), Decimal("8.00"), Decimal("20.00"))
    assert alder.parallel_rates and alder.other_year_winters
    birch = rows[("000003-001", "SF1")]
    assert birch.difference == Decimal("-3.00") and birch.stale_latest_read and not birch.parallel_rates
    assert len(rows) == 9


def test_account_trace_counts_each_stage(spark):
    from rillbill.plans.audits import account_trace
    got = {r.stage: r.n_rows for r in account_trace(golden_tables(spark), "000004-001").collect()}
    assert len(got) == 11
    assert got["water_services"] == 1 and got["sewer_services"] == 0
    assert got["water_meter_history"] == 4 and got["latest_meter_reads"] == 2
    assert set(account_trace(golden_tables(spark), "no such account").toPandas()["n_rows"]) == {0}


def test_billing_date_accepts_month_first_text():
    assert ReportParams(billing_date="09/01/2024").billing_date == ReportParams().billing_date
