"""Sewer bills: one amount for each sewer account, what it consists of, its control totals and its history.

Bills go by the corrected rules (billing-year usage, every water account once) and match addresses on their normalized
key. Sewer accounts without water service of their own get the total of the water accounts at their address; where
several of them share one address, the total is split among them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillbill.functions.classify import MONTHLY_FLOW, WINTER_AVERAGE, billing_type, unit_type
from rillbill.operators import links, services, usage
from rillbill.operators.services import ACCOUNT
from rillbill.params import ReportParams
from rillbill.plans.report import ReportStages
from rillbill.sources.tables import BillingTables

TOTAL = usage.TOTAL
BILL_COLUMNS = [*ACCOUNT, "acct_num", "cycle", "billing_type", "swr_only", "total", "n_sharing", "consumption", "status"]
BILL_SCHEMA = (f"cust_no bigint, cust_sequence int, acct_num string, cycle int, billing_type string, swr_only string, total {TOTAL}, "
               f"n_sharing bigint, consumption {TOTAL}, status string")
#: What the accounts that share a total have in common.
SHARED = ["norm_key", "billing_type"]
#: Parts in which the accounts at one address are numbered, so that a large complex is spread over tasks.
PARTS = 256


@dataclass
class BillingRun:
    """One run of the sewer bills, whose stages are lazy DataFrames."""

    tables: BillingTables
    params: ReportParams = ReportParams()

    @cached_property
    def stages(self) -> ReportStages:
        return ReportStages(self.tables, self.params.with_(match_on="norm_key"))

    @cached_property
    def sewer_accounts(self) -> DataFrame:
        """Each sewer account once, however many rates it has, with its billing type and its sewer-only flag."""
        rows = links.flagged_sewer_accounts(self.stages.sewer, self.stages.water, self.stages.keys)
        return rows.select(*ACCOUNT, "acct_num", "cycle", "swr_only", "norm_key",
                           billing_type(unit_type(F.col("st_category"))).alias("billing_type")).distinct()

    @cached_property
    def water_values(self) -> DataFrame:
        """For each numbered water account and billing type the `amount` that it adds and the date `as_of` it dates from.

        The amount is NULL for an account that has no such value.
        """
        p = self.params
        flow = usage.billing_year_flow(self.tables.meter_reads, p.year_start, p.year_end)
        winter = usage.billing_year_winter_average(self.tables.winter_averages, p.year_start, p.year_end).drop("acct_num")
        accounts = services.water_accounts(self.stages.water, self.stages.keys).select(*ACCOUNT, "acct_num", "norm_key")
        values = F.array(*[F.struct(F.lit(kind).alias("billing_type"), F.col(amount).cast(TOTAL).alias("amount"),
                                    F.col(time).cast("date").alias("as_of"))
                           for kind, amount, time in ((MONTHLY_FLOW, "flow", "read_dt"),
                                                      (WINTER_AVERAGE, "winter_average", "effective_date"))])
        return (accounts.join(flow, ACCOUNT, "left").join(winter, ACCOUNT, "left")
                .select(*ACCOUNT, "acct_num", "norm_key", F.inline(values)))

    @cached_property
    def own_values(self) -> DataFrame:
        """The water values as they are billed to the account itself: zero usage is replaced by the default."""
        default = F.lit(self.params.zero_usage).cast(TOTAL)
        return self.water_values.withColumn("amount", F.when(F.col("amount") == 0, default).otherwise(F.col("amount")))

    def sharing(self) -> DataFrame:
        """The sewer-only accounts that may share a total, with their number `n_sharing` and their `place` among them.

        Accounts are numbered within parts of their address, and each part starts where the one before it ends.
        """
        rows = (self.sewer_accounts.where((F.col("swr_only") == "Y") & services.all_present(SHARED))
                .select(*ACCOUNT, *SHARED, F.pmod(F.xxhash64(*ACCOUNT), F.lit(PARTS)).alias("part")))
        group = Window.partitionBy(*SHARED)
        parts = (rows.groupBy(*SHARED, "part").agg(F.count(F.lit(1)).alias("n"))
                 .select(*SHARED, "part", F.sum("n").over(group).alias("n_sharing"),
                         (F.sum("n").over(group.orderBy("part")) - F.col("n")).alias("before")))
        place = F.row_number().over(Window.partitionBy(*SHARED, "part").orderBy(*ACCOUNT)) + F.col("before")
        return rows.join(parts, [*SHARED, "part"]).select(*ACCOUNT, "n_sharing", place.alias("place"))

    def bills(self) -> DataFrame:
        """One row for each sewer account with the total it depends on, its share and whether it can be billed."""
        at_address = (self.water_values.where(F.col("norm_key").isNotNull()).groupBy(*SHARED)
                      .agg(F.sum("amount").alias("address_total"), F.lit(True).alias("has_water")))
        own = self.own_values.select(*ACCOUNT, "billing_type", F.col("amount").alias("own_amount"))
        rows = (self.sewer_accounts.join(at_address, SHARED, "left").join(own, [*ACCOUNT, "billing_type"], "left")
                .join(self.sharing(), ACCOUNT, "left"))
        alone = F.col("swr_only") == "N"
        total = F.when(alone, F.col("own_amount")).otherwise(F.col("address_total")).cast(TOTAL)
        status = (F.when(F.col("billing_type").isNull(), "NO BILLING TYPE")
                  .when(~alone & F.col("has_water").isNull(), "NO WATER ACCOUNT")
                  .when(F.col("total").isNull(), "NO USAGE").otherwise("OK"))
        # Hundredths that don't divide evenly go one each to the first accounts.
        rest = "pmod(cast(total * 100 as bigint), n_sharing)"
        share = F.expr(f"((cast(total * 100 as bigint) - {rest}) div n_sharing + if(place <= {rest}, 1, 0)) / 100BD")
        return (rows.withColumn("total", total)
                .withColumn("n_sharing", F.when(F.col("total").isNotNull(), F.when(alone, F.lit(1)).otherwise(F.col("n_sharing"))))
                .withColumn("consumption", F.when(F.col("n_sharing") == 1, F.col("total")).otherwise(share.cast(TOTAL)))
                .withColumn("status", status)
                .select(*BILL_COLUMNS))

    def breakdown(self) -> DataFrame:
        """The water accounts behind each sewer account's total, with the amount each adds and the date it dates from.

        Accounts that share an address each list all water accounts there, with full amounts.
        """
        known = F.col("amount").isNotNull()
        rows = self.sewer_accounts.select(*ACCOUNT, *SHARED, "swr_only")
        columns = [*ACCOUNT, "water_acct_num", "billing_type", "amount", "as_of"]
        shared = self.water_values.where(known).select(*SHARED, F.col("acct_num").alias("water_acct_num"), "amount", "as_of")
        own = self.own_values.where(known).select(*ACCOUNT, "billing_type", F.col("acct_num").alias("water_acct_num"),
                                                  "amount", "as_of")
        return (rows.where("swr_only = 'Y'").join(shared, SHARED).select(*columns)
                .unionByName(rows.where("swr_only = 'N'").join(own, [*ACCOUNT, "billing_type"]).select(*columns)))


def sewer_billing_file(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """One consumption to bill for each sewer account, with a status that tells why some can't be billed."""
    return BillingRun(tables, params).bills()


def sewer_bill_breakdown(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """The water accounts that make up each sewer account's total, with amounts and dates."""
    return BillingRun(tables, params).breakdown()


LEVELS = ["cycle", "billing_type", "swr_only"]


def billing_control_totals(bills: DataFrame) -> DataFrame:
    """Accounts, exceptions and consumption of a billing file by every combination of cycle, billing type and flag.

    `level` names the columns that a row is grouped by; the others are NULL. The row of level ALL is there even when the
    file is empty. Consumption is added up before shares are rounded, so every level adds up to the same total.
    """
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS]
    level = F.concat_ws(", ", *names)
    share = F.col("total").cast("double") / F.col("n_sharing")
    totals = bills.cube(*LEVELS).agg(
        F.when(level == "", "ALL").otherwise(level).alias("level"), F.count(F.lit(1)).alias("n_accounts"),
        F.sum((F.col("status") != "OK").cast("bigint")).alias("n_exceptions"), F.sum(share).alias("consumption"))
    empty = bills.sparkSession.createDataFrame([("ALL", None, None, None, 0, 0, None)],
                                               "level string, cycle int, billing_type string, swr_only string, "
                                               "n_accounts bigint, n_exceptions bigint, consumption double")
    return (totals.select(*empty.columns).unionByName(empty).groupBy("level", *LEVELS)
            .agg(*[F.sum(c).alias(c) for c in ("n_accounts", "n_exceptions", "consumption")]))
