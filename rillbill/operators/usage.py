"""Winter averages and meter reads attached to water accounts, and their per-address totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillbill.functions.keys import account_number
from rillbill.operators.services import ACCOUNT, all_present, water_accounts

TOTAL = "decimal(38,2)"


def in_year(col: Column, start: dt.date, end: dt.date) -> Column:
    """Half-open date range, which Parquet can push down, unlike year(col) = y."""
    return (col >= F.lit(start)) & (col < F.lit(end))


def in_year_ts(col: Column, start: dt.date, end: dt.date) -> Column:
    """Half-open range on a timestamp column, from midnight of `start` to midnight of `end`."""
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz")
    return (col >= lo) & (col < hi)


def latest_per_key(df: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Rows at each key's greatest `time`, ties kept; NULL times never win.

    A rank-one filter lets Catalyst insert a partial WindowGroupLimit before the shuffle, so each map task
    ships only its local latest rows and a hot key never brings its whole history to one task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return (df.where(F.col(time).isNotNull())
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def latest_account_rows(reads: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct `keep` columns of the rows at each account's greatest read_dt, ties kept.

    `keep` has the account and read_dt. Repeated rows go first, so that an account's meters that were read at
    one instant with equal values count once.
    """
    return latest_per_key(reads.where(F.col("read_dt").isNotNull()).select(*keep).distinct(), ACCOUNT, "read_dt")


def account_latest_reads(meter_reads: DataFrame) -> DataFrame:
    """Distinct (account, consumption, reading_period, reading_year, read_dt) at each account's latest read.

    Each meter's latest reads are taken first: an account's latest read is among them, and they are few even
    for an account whose meters are read daily. The meter id is dropped before the dedup, so two meters read at
    one instant with equal consumption give one row. All history counts, whatever the billing year.
    """
    newest = latest_per_key(meter_reads, [*ACCOUNT, "ub_meter_con_id"], "read_dt")
    return latest_account_rows(newest, [*ACCOUNT, "consumption", "reading_period", "reading_year", "read_dt"])


def reads_of(accounts: DataFrame, meter_reads: DataFrame) -> DataFrame:
    """The reads of the given accounts only, so that later steps shuffle no others."""
    return meter_reads.join(accounts.select(*ACCOUNT).distinct(), ACCOUNT, "left_semi")


def latest_meter_reads(water: DataFrame, meter_reads: DataFrame) -> DataFrame:
    """Each water account's latest reads with the water row's service address.

    Reads of other accounts are left out before the latest ones are sought.
    """
    accounts = water_accounts(water, ["addr_key"]).select(*ACCOUNT, "acct_num", "serv_addr")
    return account_latest_reads(reads_of(accounts, meter_reads)).join(accounts, ACCOUNT)


def water_meter_history(water: DataFrame, meter_reads: DataFrame) -> DataFrame:
    """Every read of every water row's account: one row per (read, water row) pair."""
    rows = water.where(F.col("acct_num").isNotNull()).select(*ACCOUNT, "acct_num", "serv_addr")
    reads = meter_reads.select(*ACCOUNT, "consumption", "reading_period", "reading_year", "read_dt",
                               "ub_meter_con_id")
    return reads.join(rows, ACCOUNT)


def water_winter_history(water: DataFrame, winter_averages: DataFrame) -> DataFrame:
    """Every winter average of every water row's account, all years: one row per pair."""
    rows = water.where(F.col("acct_num").isNotNull()).select(*ACCOUNT, "acct_num", "serv_addr")
    return winter_averages.select(*ACCOUNT, "winter_average", "effective_date").join(rows, ACCOUNT)


def address_monthly_flow(water: DataFrame, meter_reads: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of the latest read consumption over the water rows at each address.

    An account with two open water rates adds its latest reads twice, as the report does; the sum is
    taken per account first and multiplied by its rate count. NULL consumption is skipped.
    """
    accounts = water_accounts(water, keys).where(all_present(keys))
    per_account = (account_latest_reads(reads_of(accounts, meter_reads))
                   .groupBy(*ACCOUNT).agg(F.sum("consumption").alias("latest_sum")))
    return (accounts.join(per_account, ACCOUNT)
            .groupBy(*keys)
            .agg(F.sum(F.col("latest_sum") * F.col("n_rates")).cast(TOTAL).alias("monthly_total"),
                 F.count(F.lit(1)).alias("n_accounts")))


def address_winter_total(water: DataFrame, winter_averages: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of every winter average on file over the water rows at each address, all years.

    Repeated winter rows and parallel water rates each add again; per-account sums are multiplied by the
    rate count instead of joining row to row.
    """
    per_account = (winter_averages.groupBy(*ACCOUNT)
                   .agg(F.sum("winter_average").alias("winter_sum")))
    return (water_accounts(water, keys).where(all_present(keys))
            .join(per_account, ACCOUNT)
            .groupBy(*keys)
            .agg(F.sum(F.col("winter_sum") * F.col("n_rates")).cast(TOTAL).alias("winter_total"),
                 F.count(F.lit(1)).alias("n_accounts")))


def billing_year_winter_average(winter_averages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each account's single winter average of the billing year: its latest row, the larger on a tie.

    Computed as one aggregate of (effective_date, winter_average) structs, which merges map-side.
    """
    rows = winter_averages.where(in_year(F.col("effective_date"), start, end)
                                 & F.col("winter_average").isNotNull())
    best = F.max(F.struct("effective_date", "winter_average")).alias("best")
    return (rows.groupBy(*ACCOUNT).agg(best)
            .select(*ACCOUNT, account_number(F.col("cust_no"), F.col("cust_sequence")).alias("acct_num"),
                    F.col("best.winter_average").alias("winter_average"),
                    F.col("best.effective_date").alias("effective_date")))


def billing_year_flow(meter_reads: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each account's consumption at its latest read of the billing year.

    Sum over the distinct (meter, read_dt, consumption) reads at the account's greatest read_dt in the
    year; meters stay apart, so equal same-day reads on two meters both count. NULL if all are NULL. `read_dt` is the
    time of these reads.
    """
    reads = meter_reads.where(in_year_ts(F.col("read_dt"), start, end))
    newest = latest_per_key(reads, [*ACCOUNT, "ub_meter_con_id"], "read_dt")
    latest = newest.select(*ACCOUNT, "ub_meter_con_id", "read_dt", "consumption").distinct()
    flows = latest.groupBy(*ACCOUNT, "read_dt").agg(F.sum("consumption").alias("flow"))
    return latest_per_key(flows, ACCOUNT, "read_dt").select(*ACCOUNT, "flow", "read_dt")
