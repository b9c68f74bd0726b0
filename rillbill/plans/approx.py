"""Summaries meant to stay cheap at full scale.

Where the exact answer costs no more than a sketch, it is computed exactly: the distinct accounts of the
read history are bounded by the accounts table and are reduced map-side before any shuffle, and a top-k
is a distributed take-ordered. Quantiles use Spark's mergeable percentile sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillbill.functions.classify import unit_type
from rillbill.operators import services, usage
from rillbill.operators.services import ACCOUNT
from rillbill.plans.consumption import address_monthly_consumption, month_index, monthly_totals, with_lot
from rillbill.sources.tables import BillingTables

# Rank accuracy of the percentile sketch: its rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100_000
# Distinct accounts are counted exactly up to 2 to this power, and beyond with a standard error below 1 %.
SKETCH_SIZE = 14


def approx_accounts_per_address(tables: BillingTables) -> DataFrame:
    """Distinct metered accounts each service address has ever had.

    Only the two account columns of the reads are scanned, and the distinct accounts are reduced in each
    task before the shuffle, so the cost is one narrow scan; the count is then exact.
    """
    metered = tables.meter_reads.select(*ACCOUNT).distinct()
    lots = services.lot_addresses(tables.lots).where(F.col("addr_key").isNotNull()).select("lot_no", "addr_key")
    return (metered.join(tables.accounts.select(*ACCOUNT, "lot_no"), ACCOUNT).join(lots, "lot_no")
            .groupBy("addr_key").agg(F.count(F.lit(1)).cast("double").alias("approx_accounts")))


def approx_heavy_addresses(tables: BillingTables, year: int = 2023, k: int = 20) -> DataFrame:
    """The k service addresses with the largest metered consumption in a year.

    Only that year's reads are scanned (the range reaches the Parquet filter); the top k is taken per task
    and merged, never by a global sort.
    """
    yearly = (address_monthly_consumption(tables, year=year).where(F.col("year") == year)
              .groupBy("addr_key").agg(F.sum("total").alias("exact_total"))
              .where(F.col("exact_total").isNotNull()))
    return (yearly.orderBy(F.col("exact_total").desc(), F.col("addr_key")).limit(k)
            .select("addr_key", F.col("exact_total").cast("double").alias("approx_total")))


def approx_usage_quantiles(tables: BillingTables, year: int = 2023) -> DataFrame:
    """Median and high percentiles of monthly account consumption per unit type.

    The percentile sketch is a partial aggregate, so a unit type that holds most rows is still summarised
    in every task before the merge.
    """
    reads = tables.meter_reads.where(usage.in_year_ts(F.col("read_dt"), dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    rows = (with_lot(monthly_totals(reads), tables).where(F.col("total").isNotNull())
            .withColumn("unit_type", unit_type(F.col("misc_2"))))
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("unit_type").agg(F.count(F.lit(1)).alias("n_months"), q.alias("q"))
            .select("unit_type", "n_months", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def write_served_accounts(tables: BillingTables, summaries_dir: str) -> None:
    """Store, for each billing cycle and calendar month, a sketch of the distinct accounts that were read.

    Sketches are built where the reads lie and merged, so a busy cycle sends no accounts to one task.
    """
    account = F.concat_ws("-", *ACCOUNT)
    reads = (tables.meter_reads.where(F.col("read_dt").isNotNull())
             .select(*ACCOUNT, F.year("read_dt").alias("year"), F.month("read_dt").alias("month"))
             .select(*ACCOUNT, month_index().alias("m")))
    (reads.join(tables.accounts.select(*ACCOUNT, "billing_cycle").distinct(), ACCOUNT).groupBy("billing_cycle", "m")
     .agg(F.theta_sketch_agg(account, SKETCH_SIZE).alias("accounts")).write.mode("overwrite").parquet(summaries_dir))


def served_accounts(spark: SparkSession, summaries_dir: str, span: int = 12) -> DataFrame:
    """Distinct accounts read in the `span` calendar months up to each month, from the stored sketches alone."""
    months = spark.read.parquet(summaries_dir).select("*", F.explode(F.sequence("m", F.col("m") + (span - 1))).alias("until"))
    counted = (months.groupBy("billing_cycle", "until")
               .agg(F.theta_sketch_estimate(F.theta_union_agg("accounts", SKETCH_SIZE)).cast("double").alias("approx_accounts"),
                    F.min(F.col("until") - F.col("m")).alias("since_last")))
    return counted.where("since_last = 0").select(
        "billing_cycle", F.floor(F.col("until") / 12).cast("int").alias("year"),
        (F.col("until") % 12 + 1).cast("int").alias("month"), "approx_accounts")
