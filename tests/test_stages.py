"""Report stages on edge cases the tables rarely hold: blank street lines and undated reads.

The lots, accounts and reads below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rillbill.plans import report, stages
from tests.golden import golden_rows, golden_tables


def with_blank_lots(spark):
    rows = golden_rows()
    blank = [(20, " ", "", "  ", ("Northport", "CA", "90001"), "SINGLE FAMILY", "DOM"),
             (21, "", "", "", ("Northport", "CA", "90001"), "SINGLE FAMILY", "DOM")]
    lots = rows["lots"] + [(n, num, d, name, *place, m2, m16) for n, num, d, name, place, m2, m16 in blank]
    accounts = rows["accounts"] + [(30, 1, 20, 4, "ACTIVE"), (31, 1, 21, 4, "ACTIVE")]
    rates = rows["service_rates"] + [(30, 1, "SW1", None), (31, 1, "WA1", None)]
    winters = rows["winter_averages"] + [(31, 1, Decimal("4.00"), dt.date(2024, 7, 1))]
    reads = rows["meter_reads"] + [
        (11, 1, 111, None, 8, 2024, Decimal("50.00"), 1, "E", None, dt.datetime(2024, 9, 2)),
    ]
    return golden_tables(spark, lots=lots, accounts=accounts, service_rates=rates, winter_averages=winters,
                         meter_reads=reads)


def test_blank_street_lines_share_the_address_blank(spark):
    tables = with_blank_lots(spark)
    addresses = {r.lot_no: (r.serv_addr, r.addr_key) for r in stages.service_addresses(tables).collect()}
    assert addresses[20] == ("", "") and addresses[21] == ("", "")
    linked = {r.addr_key: (r.linked_wtr_accts, r.n_accounts) for r in stages.water_accounts_by_address(tables).collect()}
    assert linked[""] == ("000031-001", 1)
    rows = {r.acct_num: r for r in report.sewer_only_report(tables).collect()}
    assert rows["000030-001"].linked_wtr_accts == "000031-001"
    assert rows["000030-001"].consumption == Decimal("4.00")
    norm = {r.lot_no: r.norm_key for r in stages.normalized_address_keys(tables).collect()}
    assert norm[20] is None and norm[21] is None
    normalized = {r.acct_num: r for r in report.normalized_sewer_only_report(tables).collect()}
    assert normalized["000030-001"].linked_wtr_accts is None


def test_undated_read_never_wins_latest(spark):
    tables = with_blank_lots(spark)
    latest = [(r.acct_num, r.read_dt, r.consumption) for r in stages.latest_meter_reads(tables).collect()
              if r.acct_num == "000011-001"]
    assert latest == [("000011-001", dt.datetime(2024, 8, 15), Decimal("9.00"))]
    history = [r for r in stages.water_meter_history(tables).collect() if r.acct_num == "000011-001"]
    assert len(history) == 2
