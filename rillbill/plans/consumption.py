"""Consumption analytics over the meter-read history.

All of them start from `account_monthly_consumption`: exact repeats of a read count once, reads count
in the calendar month of their read date (late-posted rows included), and the stored billing period is
ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillbill.functions.classify import is_active, unit_type
from rillbill.operators import services, usage
from rillbill.operators.services import ACCOUNT
from rillbill.sources.tables import BillingTables

TOTAL = usage.TOTAL
#: Reads that one task looks through for repeats, about; this bounds its memory.
READS_TOGETHER = 500_000


def monthly_totals(meter_reads: DataFrame) -> DataFrame:
    """Per account and calendar month of read_dt: total consumption, reads and distinct meters.

    Reads are shuffled by account and a share of its meters: that co-locates exact repeats for the dedup and every
    meter's months, and it spreads an account with many meters over many tasks. What remains, one row per account, share
    and month, is then shuffled by account, so that later steps per account need no shuffle of their own. Both steps take
    memory for every row of a task, so the number of tasks grows with the reads, which are counted first.
    """
    n_tasks = max(meter_reads.sparkSession.sparkContext.defaultParallelism, -(-meter_reads.count() // READS_TOGETHER))
    reads = (meter_reads.where(F.col("read_dt").isNotNull())
             .withColumn("share", F.pmod(F.hash("ub_meter_con_id"), F.lit(n_tasks)))
             .repartition(n_tasks, *ACCOUNT, "share").distinct())
    year, month = F.year("read_dt").alias("year"), F.month("read_dt").alias("month")
    per_meter = (reads.groupBy(*ACCOUNT, "share", year, month, "ub_meter_con_id")
                 .agg(F.sum("consumption").alias("total"), F.count(F.lit(1)).alias("n_reads")))
    per_share = (per_meter.groupBy(*ACCOUNT, "share", "year", "month")
                 .agg(F.sum("total").alias("total"), F.sum("n_reads").alias("n_reads"),
                      F.count(F.lit(1)).alias("n_meters")))
    return (per_share.repartition(n_tasks, *ACCOUNT).groupBy(*ACCOUNT, "year", "month")
            .agg(F.sum("total").cast(TOTAL).alias("total"),
                 F.sum("n_reads").cast("bigint").alias("n_reads"),
                 F.sum("n_meters").cast("bigint").alias("n_meters")))


def account_monthly_consumption(tables: BillingTables) -> DataFrame:
    """Each account's consumption per calendar month of the read date, exact repeats counted once."""
    return monthly_totals(tables.meter_reads)


def with_lot(monthly: DataFrame, tables: BillingTables) -> DataFrame:
    """Monthly rows matched to their account and its lot (with address keys); unmatched rows drop."""
    lots = services.lot_addresses(tables.lots).select("lot_no", "addr_key", "misc_2")
    return (monthly.join(tables.accounts.select(*ACCOUNT, "lot_no", "billing_cycle", "acct_status"), ACCOUNT)
            .join(lots, "lot_no"))


def monthly_consumption_by_unit_type(tables: BillingTables) -> DataFrame:
    """Total consumption per calendar month for residential, non-residential and unclassified premises."""
    rows = with_lot(monthly_totals(tables.meter_reads), tables).withColumn("unit_type", unit_type(F.col("misc_2")))
    return (rows.groupBy("year", "month", "unit_type")
            .agg(F.sum("total").cast(TOTAL).alias("total"),
                 F.count_distinct(*ACCOUNT).alias("n_accounts")))


def address_monthly_consumption(tables: BillingTables, year: int | None = None) -> DataFrame:
    """Total consumption per service address and month, over all accounts and occupants there."""
    reads = tables.meter_reads
    if year is not None:
        reads = reads.where(usage.in_year_ts(F.col("read_dt"), dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    rows = with_lot(monthly_totals(reads), tables).where(F.col("addr_key").isNotNull())
    return (rows.groupBy("addr_key", "year", "month")
            .agg(F.sum("total").cast(TOTAL).alias("total"),
                 F.count_distinct(*ACCOUNT).alias("n_accounts")))


def month_index(year="year", month="month") -> F.Column:
    return F.col(year) * 12 + F.col(month) - 1


def rolling_12_month_consumption(tables: BillingTables) -> DataFrame:
    """Each account's trailing twelve calendar months of consumption, at every month it was read.

    The window holds one row per account and month, so even the busiest account is a few hundred rows.
    """
    w = Window.partitionBy(*ACCOUNT).orderBy("m").rangeBetween(-11, 0)
    rows = monthly_totals(tables.meter_reads).withColumn("m", month_index())
    return rows.select(*ACCOUNT, "year", "month",
                       F.sum("total").over(w).cast(TOTAL).alias("rolling_12"),
                       F.count(F.lit(1)).over(w).cast("int").alias("months_present"))


def year_over_year_consumption(tables: BillingTables) -> DataFrame:
    """Each account's yearly consumption beside the year before, with the change in percent."""
    yearly = (monthly_totals(tables.meter_reads).groupBy(*ACCOUNT, "year")
              .agg(F.sum("total").cast(TOTAL).alias("total")))
    prior = yearly.select(*ACCOUNT, (F.col("year") + 1).alias("year"), F.col("total").alias("prior_total"))
    change = F.when(F.col("prior_total") != 0,
                    (F.col("total") - F.col("prior_total")).cast("double") / F.col("prior_total").cast("double") * 100.0)
    return (yearly.join(prior, [*ACCOUNT, "year"], "left")
            .select(*ACCOUNT, "year", "total", "prior_total", change.alias("change_pct")))


def days_between(start: F.Column, end: F.Column) -> F.Column:
    """Fractional days between two timestamps without time zone."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 86_400_000_000.0


def read_intervals(tables: BillingTables) -> DataFrame:
    """Per meter and account: distinct read times, first and last read, and the longest gap in days."""
    keys = ["ub_meter_con_id", *ACCOUNT]
    times = tables.meter_reads.where(F.col("read_dt").isNotNull()).select(*keys, "read_dt").distinct()
    w = Window.partitionBy(*keys).orderBy("read_dt")
    gaps = times.withColumn("gap", days_between(F.lag("read_dt").over(w), F.col("read_dt")))
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reads"), F.min("read_dt").alias("first_read"),
        F.max("read_dt").alias("last_read"), F.max("gap").alias("max_gap_days"))


def meter_read_gaps(tables: BillingTables) -> DataFrame:
    """Calendar months with no read for each meter between its first and last read month.

    The month range per meter is bounded by the calendar, so exploding it stays small.
    """
    keys = ["ub_meter_con_id", *ACCOUNT]
    months = (tables.meter_reads.where(F.col("read_dt").isNotNull())
              .select(*keys, (F.year("read_dt") * 12 + F.month("read_dt") - 1).alias("m")).distinct())
    spans = months.groupBy(*keys).agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    every = spans.select(*keys, F.explode(F.sequence("lo", "hi")).alias("m"))
    missing = every.join(months, [*keys, "m"], "left_anti")
    return missing.select(*keys, (F.floor(F.col("m") / 12)).cast("int").alias("year"),
                          (F.col("m") % 12 + 1).cast("int").alias("month"))


def top_water_users_by_cycle(tables: BillingTables, year: int = 2023, k: int = 10) -> DataFrame:
    """The k largest consumers of each billing cycle in a year; ties at the cut are all kept.

    The rank filter lets Catalyst keep only each task's local top rows per cycle before the shuffle.
    """
    reads = tables.meter_reads.where(usage.in_year_ts(F.col("read_dt"), dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    totals = (monthly_totals(reads).groupBy(*ACCOUNT).agg(F.sum("total").cast(TOTAL).alias("total"))
              .where(F.col("total").isNotNull()))
    ranked = (totals.join(tables.accounts.where(F.col("billing_cycle").isNotNull())
                          .select(*ACCOUNT, "billing_cycle"), ACCOUNT)
              .withColumn("rank", F.rank().over(Window.partitionBy("billing_cycle").orderBy(F.col("total").desc()))))
    return ranked.where(F.col("rank") <= k).select("billing_cycle", *ACCOUNT, "total", F.col("rank").cast("int"))


def accounts_per_address(tables: BillingTables) -> DataFrame:
    """Lots, accounts and active accounts at every service address."""
    lots = services.lot_addresses(tables.lots).where(F.col("addr_key").isNotNull()).select("lot_no", "addr_key")
    n_lots = lots.groupBy("addr_key").agg(F.count(F.lit(1)).alias("n_lots"))
    accts = (tables.accounts.join(lots, "lot_no").groupBy("addr_key")
             .agg(F.count(F.lit(1)).alias("n_accounts"),
                  F.sum(F.coalesce(is_active(F.col("acct_status")), F.lit(False)).cast("int")).cast("bigint").alias("n_active")))
    return (n_lots.join(accts, "addr_key", "left")
            .select("addr_key", "n_lots", F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts"),
                    F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active")))


def location_occupancy(tables: BillingTables) -> DataFrame:
    """Each service location's succession of occupant accounts and the current one."""
    active = F.coalesce(is_active(F.col("acct_status")), F.lit(False))
    return tables.accounts.groupBy("cust_no").agg(
        F.count(F.lit(1)).alias("n_sequences"),
        F.min("cust_sequence").alias("first_sequence"), F.max("cust_sequence").alias("last_sequence"),
        F.sum(active.cast("int")).cast("bigint").alias("n_active"),
        F.max(F.when(active, F.col("cust_sequence"))).alias("current_sequence"))
