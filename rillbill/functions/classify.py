"""Status, rate-code and premises classification rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

RESIDENTIAL = "RESIDENTIAL"
NON_RESIDENTIAL = "NON-RESIDENTIAL"
WINTER_AVERAGE = "WINTER AVERAGE"
MONTHLY_FLOW = "MONTHLY FLOW"

# Category prefixes of non-residential premises, and the marker of residential ones, ignoring case.
NON_RESIDENTIAL_PREFIXES = ("COM", "IND", "INS")
RESIDENTIAL_MARKER = "FAM"


def is_active(status: Column) -> Column:
    """The current occupant: status upper-cased with trailing spaces removed equals ACTIVE."""
    return F.upper(F.rtrim(status)) == F.lit("ACTIVE")


def code_in(code: Column, prefixes: Iterable[str]) -> Column:
    """The rate code starts with one of the two-letter prefixes, ignoring case; a leading space fails."""
    return F.upper(F.substring(code, 1, 2)).isin(list(prefixes))


def unit_type(category: Column) -> Column:
    """NON-RESIDENTIAL for a category starting with COM, IND or INS; else RESIDENTIAL when it contains
    FAM; else NULL. Case is ignored and leading spaces are kept, so ' COMMERCIAL' is unclassified."""
    upper = F.upper(category)
    non_res = F.lit(False)
    for prefix in NON_RESIDENTIAL_PREFIXES:
        non_res = non_res | upper.startswith(prefix)
    return (F.when(non_res, F.lit(NON_RESIDENTIAL))
            .when(upper.contains(RESIDENTIAL_MARKER), F.lit(RESIDENTIAL)))


def billing_type(unit: Column) -> Column:
    """WINTER AVERAGE for residential premises, MONTHLY FLOW for non-residential ones, else NULL."""
    return (F.when(unit == F.lit(RESIDENTIAL), F.lit(WINTER_AVERAGE))
            .when(unit == F.lit(NON_RESIDENTIAL), F.lit(MONTHLY_FLOW)))
