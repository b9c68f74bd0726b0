"""A small invented billing data set whose report rows were worked out by hand.

Every name, number and address below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from rillbill.sources.schemas import SCHEMAS
from rillbill.sources.tables import BillingTables

NORTHPORT = ("Northport", "CA", "90001")

LOTS = [
    # lot_no, number, directional, name, (city, state, zip), misc_2, misc_16
    (1, "10", "", "Alder St", NORTHPORT, "SINGLE FAMILY", "DOM"),
    (2, "20", "N", "Birch Ave", NORTHPORT, "COMMERCIAL", "DOM"),
    (3, "20", "N", "BIRCH AVE", ("Southport", "CA", "90002"), "COMMERCIAL", "DOM"),
    (4, "20", "N", "Birch Ave", NORTHPORT, "COMMERCIAL", "IRRIGATION"),
    (5, "30", "", "Cedar Blvd", NORTHPORT, "MULTI FAMILY", "DOM"),
    (6, "30", "", "Cedar Boulevard", NORTHPORT, "MULTI FAMILY", "DOM"),
    (7, "40", None, "Dune Rd", NORTHPORT, "INDUSTRIAL", "DOM"),
    (8, "50", "", "Elm Ct", NORTHPORT, "INSTITUTIONAL", None),
    (9, "60", "", "Fir Way", NORTHPORT, "SINGLE FAMILY", "DOM"),
    (10, "10", "", "Alder St", NORTHPORT, "VACANT", "DOM"),
    (11, "70", "", "Gum Ln", NORTHPORT, "COMMERCIAL", "DOM"),
]

# cust_no, lot_no, billing_cycle, acct_status, [(code, final date)], [(winter average, year)]
ACCOUNTS = [
    (1, 1, 4, "ACTIVE", [("SW1", None), ("SW1", None)], []),
    (2, 1, 4, "ACTIVE", [("WA1", None), ("WB1", None)], [(6, 2023), (8, 2024)]),
    (3, 2, 5, "ACTIVE", [("SF1", None)], []),
    (4, 2, 5, "ACTIVE", [("WF1", None)], []),
    (5, 3, 5, "Active", [("WF1", None)], []),
    (6, 4, 5, "ACTIVE", [("WF1", None)], []),
    (7, 2, 5, "ACTIVE", [("SB1", None), ("SF1", None)], []),
    (8, 5, 6, "ACTIVE", [("SW1", None)], []),
    (9, 6, 6, "ACTIVE", [("WA1", None)], [(7, 2024)]),
    (10, 7, 4, "ACTIVE", [("SF1", None)], []),
    (11, 7, 4, "ACTIVE", [("WF1", None)], []),
    (12, 8, 4, "ACTIVE", [("SF1", None), ("WF1", None)], []),
    (13, 9, 6, "ACTIVE", [("SW1", None), ("WA1", None)], [(0, 2024)]),
    (14, 10, 4, "ACTIVE", [("SW1", None)], []),
    (15, 1, 4, "FINAL", [("WA1", None)], [(100, 2024)]),
    (16, 1, 7, "ACTIVE", [("WA1", None)], [(100, 2024)]),
    (17, 1, 4, "ACTIVE", [("SW1", dt.date(2023, 1, 31))], []),
    (18, 11, 5, "ACTIVE", [("SF1", None), ("WF1", None)], []),
    (19, 9, 6, "ACTIVE", [("WA1", None)], [(9, 2024)]),
    (1234567, 1, 4, "ACTIVE", [("SW1", None)], []),
]

# cust_no, meter, read date, consumption
READS = [
    (4, 41, dt.date(2024, 7, 15), 30),
    (4, 41, dt.date(2024, 8, 15), 10),
    (4, 42, dt.date(2024, 8, 15), 10),
    (4, 43, dt.date(2024, 8, 15), 4),
    (5, 51, dt.date(2023, 12, 15), 7),
    (6, 61, dt.date(2024, 8, 15), 500),
    (11, 111, dt.date(2024, 8, 15), 9),
    (12, 121, dt.date(2024, 8, 15), 11),
    (18, 181, dt.date(2024, 8, 15), 0),
]


def golden_rows():
    lots = [(n, num, d, name, *place, m2, m16) for n, num, d, name, place, m2, m16 in LOTS]
    accounts = [(c, 1, lot, cyc, st) for c, lot, cyc, st, _, _ in ACCOUNTS]
    rates = [(c, 1, code, final) for c, _, _, _, codes, _ in ACCOUNTS for code, final in codes]
    winters = [(c, 1, Decimal(v).quantize(Decimal("0.01")), dt.date(y, 7, 1))
               for c, _, _, _, _, ws in ACCOUNTS for v, y in ws]
    reads = []
    for i, (c, meter, day, cons) in enumerate(READS):
        when = dt.datetime.combine(day, dt.time())
        reads.append((c, 1, meter, when, day.month, day.year, Decimal(cons).quantize(Decimal("0.01")),
                      1000 + i, "A", None, when + dt.timedelta(days=1, minutes=i)))
    return {"lots": lots, "accounts": accounts, "service_rates": rates, "winter_averages": winters,
            "meter_reads": reads}


def golden_tables(spark: SparkSession, **overrides) -> BillingTables:
    rows = golden_rows()
    rows.update(overrides)
    return BillingTables(**{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS})
