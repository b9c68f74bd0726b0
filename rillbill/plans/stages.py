"""The report's intermediate stages, each as a query of its own.

Staff inspect these when a bill looks wrong: which rates count as sewer or water service, which water
accounts an address links, which winter averages and reads the totals are built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.functions.classify import billing_type, unit_type
from rillbill.functions.keys import account_number
from rillbill.operators import links, services, usage
from rillbill.operators.services import ACCOUNT, SERVICE_COLUMNS
from rillbill.params import ReportParams
from rillbill.plans.report import ReportStages
from rillbill.sources.tables import BillingTables


def account_numbers(tables: BillingTables) -> DataFrame:
    """Every account with its six-and-three digit number (NULL where the number cannot be formed)."""
    return tables.accounts.select(*ACCOUNT, account_number(F.col("cust_no"), F.col("cust_sequence")).alias("acct_num"))


def service_addresses(tables: BillingTables) -> DataFrame:
    """Each lot's one-line service address, trimmed city, state and zip, and its case-blind key."""
    return services.lot_addresses(tables.lots).select("lot_no", "serv_addr", "city", "state", "zip", "addr_key")


def normalized_address_keys(tables: BillingTables) -> DataFrame:
    """Each lot's case-blind key and its normalized key, which reconciles spellings of one street."""
    return services.lot_addresses(tables.lots).select("lot_no", "addr_key", "norm_key")


def premises_unit_types(tables: BillingTables) -> DataFrame:
    """Each lot's category, the unit type it gives and the sewer billing method that follows."""
    return tables.lots.select(
        "lot_no", F.col("misc_2").alias("st_category"),
        unit_type(F.col("misc_2")).alias("unit_type"),
        billing_type(unit_type(F.col("misc_2"))).alias("billing_type"))


def sewer_services(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Open sewer rates of active accounts in the cycles, with the lot's address and category."""
    return services.sewer_services(tables, params.cycles).select(*SERVICE_COLUMNS)


def water_services(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Open water rates of active accounts in the cycles on lots that are not irrigation-only."""
    return services.water_services(tables, params.cycles).select(*SERVICE_COLUMNS)


def water_accounts_by_address(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Distinct water accounts of each address, sorted and joined by ', ', with their count."""
    water = services.water_services(tables, params.cycles)
    return (links.water_accounts_by_address(water, ["addr_key"])
            .select("addr_key", F.array_join("linked_accts", ", ").alias("linked_wtr_accts"), "n_accounts"))


def sewer_water_links(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Each active sewer rate with its linked water accounts and its sewer-only flag."""
    return ReportStages(tables, params).links.select(*links.LINK_COLUMNS)


def classified_sewer_accounts(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Distinct sewer links with the unit type and billing type their premises category gives."""
    return ReportStages(tables, params).classified.select(*links.CLASSIFIED_COLUMNS)


def water_winter_history(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Every winter average on file, all years, paired with each active water rate row of its account."""
    water = services.water_services(tables, params.cycles)
    return (usage.water_winter_history(water, tables.winter_averages)
            .select("acct_num", "serv_addr", "winter_average", "effective_date"))


def water_meter_history(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Every meter read on file paired with each active water rate row of its account."""
    water = services.water_services(tables, params.cycles)
    return (usage.water_meter_history(water, tables.meter_reads)
            .select("acct_num", "consumption", "reading_period", "reading_year", "read_dt",
                    "ub_meter_con_id", "serv_addr"))


def latest_meter_reads(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Each water account's reads at its latest read time over the whole history, ties kept."""
    water = services.water_services(tables, params.cycles)
    return (usage.latest_meter_reads(water, tables.meter_reads)
            .select("acct_num", "consumption", "reading_period", "reading_year", "read_dt", "serv_addr"))


def own_winter_average(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Classified rows; residential accounts with water service get the billing-year winter averages at
    their address."""
    return ReportStages(tables, params).own_winter_average.select(*links.CLASSIFIED_COLUMNS, "winter_avg")


def own_monthly_flow(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Own-winter rows; non-residential accounts with water service get their own latest read values."""
    return ReportStages(tables, params).own_monthly_flow.select(*links.CLASSIFIED_COLUMNS, "winter_avg",
                                                                "cons_to_use")


def address_monthly_flow(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Latest read consumption summed over the water rate rows at each address."""
    water = services.water_services(tables, params.cycles)
    return usage.address_monthly_flow(water, tables.meter_reads, ["addr_key"])


def address_winter_total(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Every winter average on file, all years, summed over the water rate rows at each address."""
    water = services.water_services(tables, params.cycles)
    return usage.address_winter_total(water, tables.winter_averages, ["addr_key"])


def billing_year_winter_average(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Each account's one winter average of the billing year: the latest, the larger on a tie."""
    return usage.billing_year_winter_average(tables.winter_averages, params.year_start, params.year_end)


def latest_read_per_meter(tables: BillingTables) -> DataFrame:
    """Each meter's latest read per account, distinct values kept apart, with how many rows carry each."""
    cols = [*ACCOUNT, "ub_meter_con_id", "read_dt", "consumption"]
    latest = usage.latest_per_key(tables.meter_reads.select(*cols), [*ACCOUNT, "ub_meter_con_id"], "read_dt")
    counted = latest.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(*ACCOUNT, account_number(F.col("cust_no"), F.col("cust_sequence")).alias("acct_num"),
                         "ub_meter_con_id", "read_dt", "consumption", "n_rows")

