"""Service that nobody is billed for: water without a sewer account, and water used without an open rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.functions.classify import code_in, unit_type
from rillbill.operators import services, usage
from rillbill.operators.services import ACCOUNT
from rillbill.params import WATER_PREFIXES, ReportParams
from rillbill.plans.consumption import monthly_totals
from rillbill.sources.tables import BillingTables


def without_counterpart(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Service rows of accounts without a row in `others`, at normalized addresses without one."""
    return (rows.join(others.select(*ACCOUNT).distinct(), ACCOUNT, "left_anti")
            .join(others.select("norm_key").distinct(), "norm_key", "left_anti"))


def water_without_sewer(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Active water accounts, of any cycle or none, at addresses without active sewer service.

    Addresses match on their normalized key. `usage_12m` is the account's consumption in the twelve calendar months
    before the billing date's month; only those reads are scanned, and only of these accounts.
    """
    water = (services.water_services(tables, None)
             .select(*ACCOUNT, "acct_num", "cycle", "serv_addr", "norm_key", unit_type(F.col("st_category")).alias("unit_type"))
             .distinct())
    found = without_counterpart(water, services.sewer_services(tables, None))
    end = params.billing_date.replace(day=1)
    start = dt.date(end.year - 1, end.month, 1)
    reads = usage.reads_of(found, tables.meter_reads.where(usage.in_year_ts(F.col("read_dt"), start, end)))
    used = monthly_totals(reads).groupBy(*ACCOUNT).agg(F.sum("total").cast(usage.TOTAL).alias("usage_12m"))
    return found.join(used, ACCOUNT, "left").select(
        *ACCOUNT, "acct_num", "cycle", "serv_addr", "norm_key", "unit_type", "usage_12m")


def unbilled_water_use(tables: BillingTables) -> DataFrame:
    """Accounts without an open water rate whose meters recorded water after their last one closed.

    An account that never had a water rate counts with all its reads, whether or not it is on file. Repeated reads
    count once. Accounts whose unbilled reads do not sum to more than zero are left out.
    """
    rates = (tables.service_rates.where(code_in(F.col("service_code"), WATER_PREFIXES)).groupBy(*ACCOUNT)
             .agg(F.max("rate_final_date").alias("covered_until"), F.max(F.col("rate_final_date").isNull()).alias("open")))
    reads = tables.meter_reads.where(F.col("read_dt").isNotNull()).join(rates, ACCOUNT, "left")
    after = F.col("covered_until").isNull() | (F.col("read_dt").cast("date") > F.col("covered_until"))
    return (reads.where(~F.coalesce("open", F.lit(False)) & after).distinct()
            .groupBy(*ACCOUNT, "covered_until")
            .agg(F.min("read_dt").alias("first_read_dt"), F.max("read_dt").alias("last_read_dt"),
                 F.count(F.lit(1)).alias("n_reads"), F.sum("consumption").cast(usage.TOTAL).alias("unbilled"))
            .where(F.col("unbilled") > 0))
