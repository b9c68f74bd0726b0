"""Open sewer and water services of active accounts, with the lot's address and category."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.functions.address import address_key, normalized_key, service_address
from rillbill.functions.classify import code_in, is_active
from rillbill.functions.keys import account_number
from rillbill.params import SEWER_PREFIXES, WATER_PREFIXES
from rillbill.sources.tables import BillingTables

ACCOUNT = ["cust_no", "cust_sequence"]

# Columns of a service row as reported.
SERVICE_COLUMNS = ["acct_num", "cycle", "serv_code", "st_category", "serv_addr", "city", "state", "zip", "addr_key"]


def all_present(columns: list[str]) -> F.Column:
    """True where none of the columns is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def lot_addresses(lots: DataFrame, normalized: bool = True) -> DataFrame:
    """Lots with their one-line service address, trimmed city, state and zip, and both address keys.

    With `normalized` false the normalized key is a NULL placeholder, which spares building its
    expression where no caller matches on it.
    """
    serv_addr = service_address(F.col("street_number"), F.col("street_directional"), F.col("street_name"))
    norm = (normalized_key(F.col("street_number"), F.col("street_directional"), F.col("street_name"))
            if normalized else F.lit(None).cast("string"))
    return lots.select(
        "lot_no",
        serv_addr.alias("serv_addr"),
        F.trim("city").alias("city"),
        F.trim("state").alias("state"),
        F.trim("zip").alias("zip"),
        address_key(serv_addr).alias("addr_key"),
        norm.alias("norm_key"),
        "misc_2",
        "misc_16",
    )


def is_irrigation_free(misc_16) -> F.Column:
    """The lot carries a use marker that is not irrigation; a NULL marker excludes the lot too."""
    return misc_16.isNotNull() & ~F.upper(misc_16).startswith("IRR")


def active_accounts(accounts: DataFrame, cycles: Iterable[int] | None) -> DataFrame:
    """Active accounts billed in one of the cycles; with None all active ones, those without a cycle too."""
    active = accounts.where(is_active(F.col("acct_status")))
    if cycles is not None:
        active = active.where(F.col("billing_cycle").isin(list(cycles)))
    return active.select(*ACCOUNT, "lot_no", "billing_cycle")


def active_services(tables: BillingTables, cycles: Iterable[int] | None, prefixes: Iterable[str],
                    lot_filter=None, normalized: bool = True) -> DataFrame:
    """One row per open rate with a listed code prefix on an active account of the cycles, with lot details.

    Repeated rate rows stay repeated. Rows lacking a matching account or lot are dropped. Besides the
    reported columns the frame carries the account pair, the lot number and the normalized address key.
    """
    rates = (tables.service_rates
             .where(F.col("rate_final_date").isNull() & code_in(F.col("service_code"), prefixes))
             .select(*ACCOUNT, "service_code"))
    lots = lot_addresses(tables.lots, normalized)
    if lot_filter is not None:
        lots = lots.where(lot_filter(lots))
    rows = rates.join(active_accounts(tables.accounts, cycles), ACCOUNT).join(lots, "lot_no")
    return rows.select(
        account_number(F.col("cust_no"), F.col("cust_sequence")).alias("acct_num"),
        F.col("billing_cycle").alias("cycle"),
        F.col("service_code").alias("serv_code"),
        F.col("misc_2").alias("st_category"),
        "serv_addr", "city", "state", "zip", "addr_key",
        "cust_no", "cust_sequence", "lot_no", "norm_key", "misc_16",
    )


def sewer_services(tables: BillingTables, cycles: Iterable[int] | None, normalized: bool = True) -> DataFrame:
    """Open SB, SF and SW rates of active accounts in the cycles."""
    return active_services(tables, cycles, SEWER_PREFIXES, normalized=normalized)


def water_services(tables: BillingTables, cycles: Iterable[int] | None, normalized: bool = True) -> DataFrame:
    """Open WA, WB and WF rates of active accounts in the cycles, on lots that are not irrigation-only.

    A lot with a NULL use marker drops its water rows just as an irrigation lot does.
    """
    return active_services(tables, cycles, WATER_PREFIXES, lambda lots: is_irrigation_free(lots["misc_16"]),
                           normalized)


def water_accounts(water: DataFrame, keys: list[str]) -> DataFrame:
    """One row per water account with a number: its address keys and how many open water rates it has.

    An account has one lot and one cycle, so its address keys are single-valued. Totals that the report
    takes over water rate rows equal per-account totals multiplied by `n_rates`, without the fan-out.
    The filter on `n_rates` (always true) keeps the rate count from being pruned, so every consumer of
    this frame plans the same aggregate and Spark reuses its shuffle instead of recomputing the water rows.
    """
    return (water.where(F.col("acct_num").isNotNull())
            .groupBy(*ACCOUNT, "acct_num", "serv_addr", *keys)
            .agg(F.count(F.lit(1)).alias("n_rates"))
            .where(F.col("n_rates") > 0))
