"""Audits and consumption analytics against rows worked out by hand. All accounts and reads are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rillbill.plans import audits, consumption, unbilled
from tests.golden import golden_tables


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def read(account: int, date: str, used, register: int = 0, meter: int = 1):
    when = day(date)
    return (account, 1, meter, when, when.month, when.year, None if used is None else Decimal(str(used)), register, "A", None,
            when + dt.timedelta(days=1))


def rows(frame) -> set:
    found = [tuple(row) for row in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark)


def test_excluded_water_rates(golden):
    assert rows(audits.excluded_water_rates(golden)) == {
        ("000006-001", "WF1", "20 N Birch Ave", "IRRIGATION", "IRRIGATION", False),
        ("000012-001", "WF1", "50  Elm Ct", None, "NO MARKER", True)}


def test_cross_cycle_links(golden):
    assert rows(audits.cross_cycle_links(golden)) == {
        (sewer, 4, "000016-001", 7, "10  ALDER ST") for sewer in ("000001-001", "000014-001", None)}


def test_unlinked_sewer_accounts(golden):
    assert rows(audits.unlinked_sewer_accounts(golden)) == {
        ("000008-001", 6, "SW1", "30  Cedar Blvd", "ADDRESS VARIANT"), ("000010-001", 4, "SF1", None, "NO ADDRESS"),
        ("000012-001", 4, "SF1", "50  Elm Ct", "NO WATER")}


def test_stale_and_zero_latest_reads(golden):
    assert rows(audits.stale_latest_reads(golden)) == {("000005-001", day("2023-12-15"), 1, Decimal(7))}
    assert rows(audits.zero_usage_accounts(golden)) == {("000018-001", day("2024-08-15"), True)}


def test_top_water_users_by_cycle(golden):
    assert rows(consumption.top_water_users_by_cycle(golden, 2024, 1)) == {(5, 6, 1, Decimal(500), 1), (4, 12, 1, Decimal(11), 1)}


def test_multiple_winter_averages(spark):
    averages = [(1, 5, "2024-07-01"), (1, 5, "2024-02-01"), (1, 9, "2024-07-01"), (2, 4, "2024-07-01"), (2, 4, "2023-07-01")]
    tables = golden_tables(spark, winter_averages=[(c, 1, Decimal(v), dt.date.fromisoformat(d)) for c, v, d in averages])
    assert rows(audits.multiple_winter_averages(tables)) == {(1, 1, 3, 2, Decimal(5), Decimal(9))}


def test_unbilled_water_use(spark):
    closed = dt.date(2024, 3, 31)
    after = read(1, "2024-04-30", 3)
    tables = golden_tables(
        spark,
        service_rates=[(1, 1, "WA1", closed), (1, 1, "WB1", dt.date(2023, 1, 1)), (2, 1, "WA1", closed), (2, 1, "WF1", None),
                       (3, 1, "SW1", None), (4, 1, "WA1", closed)],
        meter_reads=[read(1, "2024-03-31", 5), after, after, read(1, "2024-05-31", None), read(1, "2024-06-30", -1),
                     read(2, "2024-06-30", 8), read(3, "2024-06-30", 4), read(4, "2024-06-30", 0)])
    assert rows(unbilled.unbilled_water_use(tables)) == {
        (1, 1, closed, day("2024-04-30"), day("2024-06-30"), 3, Decimal(2)),
        (3, 1, None, day("2024-06-30"), day("2024-06-30"), 1, Decimal(4))}


def test_register_consumption_mismatch(spark):
    tables = golden_tables(spark, meter_reads=[
        read(1, "2024-01-15", 5, 100), read(1, "2024-02-15", 10, 110),
        read(1, "2024-03-15", 10.5, 120),                                # the dial shows whole units only
        read(1, "2024-04-15", 11, 130), read(1, "2024-05-15", 4, 135),   # one too many, one too few
        read(1, "2024-06-15", 50, 140), read(1, "2024-06-15", 50, 141),  # which came first is unknown
        read(1, "2024-07-15", 50, 150)])
    assert rows(audits.register_consumption_mismatch(tables)) == {
        (1, 1, 1, day("2024-04-15"), Decimal(11), 10), (1, 1, 1, day("2024-05-15"), Decimal(4), 5)}


def test_read_intervals_and_gaps(spark):
    tables = golden_tables(spark, meter_reads=[
        read(1, "2023-11-15", 1), read(1, "2024-02-15", 1), read(1, "2024-02-15", 2), read(1, "2024-03-01", 1),
        read(2, "2024-03-01", 1, meter=2)])
    assert rows(consumption.read_intervals(tables)) == {
        (1, 1, 1, 3, day("2023-11-15"), day("2024-03-01"), 92.0), (2, 2, 1, 1, day("2024-03-01"), day("2024-03-01"), None)}
    assert rows(consumption.meter_read_gaps(tables)) == {(1, 1, 1, 2023, 12), (1, 1, 1, 2024, 1)}


def test_rolling_and_yearly_consumption(spark):
    last = read(1, "2024-01-10", 7)
    tables = golden_tables(spark, meter_reads=[read(1, "2022-12-10", 10), read(1, "2023-01-10", 20), read(1, "2023-11-10", 5), last, last])
    assert rows(consumption.rolling_12_month_consumption(tables)) == {
        (1, 1, 2022, 12, Decimal(10), 1), (1, 1, 2023, 1, Decimal(30), 2), (1, 1, 2023, 11, Decimal(35), 3),
        (1, 1, 2024, 1, Decimal(12), 2)}
    assert rows(consumption.year_over_year_consumption(tables)) == {
        (1, 1, 2022, Decimal(10), None, None), (1, 1, 2023, Decimal(25), Decimal(10), 150.0),
        (1, 1, 2024, Decimal(7), Decimal(25), -72.0)}
