"""The sewer-only report and the billable-consumption report behind it.

The report lists, for the chosen billing cycles, each active sewer rate whose account has no water
service of its own, the water accounts at the same service address, and the consumption to bill it on:
for residential premises the winter averages of those water accounts, for non-residential premises their
latest meter reads. `billable_consumption_report` also bills sewer accounts that have water service.

Faithful mode reproduces the long-standing rules exactly, including their known quirks (every parallel
water rate counts again, winter averages of all years add up, the latest read may be years old).
Corrected mode (`corrected_billable_consumption`) bills with the stated intent: one count per account,
billing-year reads and averages, and a default for zero usage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.functions.classify import MONTHLY_FLOW, WINTER_AVERAGE
from rillbill.operators import links, services, usage
from rillbill.operators.services import ACCOUNT, all_present
from rillbill.params import ReportParams
from rillbill.sources.tables import BillingTables

REPORT_COLUMNS = [*links.CLASSIFIED_COLUMNS, "consumption"]
TOTAL = usage.TOTAL


@dataclass
class ReportStages:
    """The stages of one report run, each a lazy DataFrame built on demand.

    Stages shared by several outputs (the water rows, the classified sewer rows) are built once per
    run object, so one Spark plan can reuse their exchanges.
    """

    tables: BillingTables
    params: ReportParams = ReportParams()

    @property
    def keys(self) -> list[str]:
        return self.params.address_keys()

    @property
    def normalized(self) -> bool:
        return self.params.match_on == "norm_key" or self.params.normalized_keys

    @cached_property
    def sewer(self) -> DataFrame:
        return services.sewer_services(self.tables, self.params.cycles, self.normalized)

    @cached_property
    def water(self) -> DataFrame:
        return services.water_services(self.tables, self.params.cycles, self.normalized)

    @cached_property
    def links(self) -> DataFrame:
        return links.sewer_water_links(self.sewer, self.water, self.keys)

    @cached_property
    def unlinked(self) -> DataFrame:
        """Classified rows without the list of linked accounts."""
        flagged = links.flagged_sewer_accounts(self.sewer, self.water, self.keys)
        return links.classified_sewer_accounts(flagged, self.keys)

    @cached_property
    def classified(self) -> DataFrame:
        return links.with_linked_accounts(self.unlinked, self.water, self.keys)

    def address_totals(self) -> DataFrame:
        """Per-address monthly flow and winter totals, tagged with the billing type that uses each."""
        flow = (usage.address_monthly_flow(self.water, self.tables.meter_reads, self.keys)
                .select(*self.keys, F.lit(MONTHLY_FLOW).alias("billing_type"),
                        F.col("monthly_total").alias("address_total")))
        winter = (usage.address_winter_total(self.water, self.tables.winter_averages, self.keys)
                  .select(*self.keys, F.lit(WINTER_AVERAGE).alias("billing_type"),
                          F.col("winter_total").alias("address_total")))
        return flow.unionByName(winter)

    @cached_property
    def own_winter_average(self) -> DataFrame:
        """Classified rows, and for residential accounts with water service each distinct winter average
        of the billing year at their address, neighbours' included (one row with NULL when none)."""
        p = self.params
        winter = (self.tables.winter_averages
                  .where(usage.in_year(F.col("effective_date"), p.year_start, p.year_end))
                  .select(*ACCOUNT, "winter_average"))
        at_address = (winter.join(services.water_accounts(self.water, self.keys).where(all_present(self.keys)),
                                  ACCOUNT)
                      .select(*[F.col(k).alias(f"_w_{k}") for k in self.keys], "winter_average")
                      .distinct())
        rows = self.classified
        wanted = (F.col("billing_type") == WINTER_AVERAGE) & (F.col("swr_only") == "N")
        cond = wanted
        for k in self.keys:
            cond = cond & (rows[k] == at_address[f"_w_{k}"])
        # Classified rows are distinct and so are the address values, so every pair is already distinct.
        return (rows.join(at_address, cond, "left")
                .select(*rows.columns, F.col("winter_average").alias("winter_avg")))

    @cached_property
    def own_monthly_flow(self) -> DataFrame:
        """Own-winter rows, and for non-residential accounts with water service each consumption value of
        their own latest reads (one row with NULL when none)."""
        latest = (usage.account_latest_reads(self.tables.meter_reads)
                  .select(*[F.col(c).alias(f"_r_{c}") for c in ACCOUNT], "consumption"))
        rows = self.own_winter_average
        cond = ((F.col("billing_type") == MONTHLY_FLOW) & (F.col("swr_only") == "N")
                & (rows["cust_no"] == latest["_r_cust_no"]) & (rows["cust_sequence"] == latest["_r_cust_sequence"]))
        return (rows.join(latest, cond, "left")
                .select(*rows.columns, F.col("consumption").alias("cons_to_use"))
                .distinct())

    def billable(self) -> DataFrame:
        """Consumption to bill for every classified row, sewer-only or not (faithful rules)."""
        rows = self.own_monthly_flow
        totals = self.address_totals()
        joined = rows.join(totals, [*self.keys, "billing_type"], "left")
        consumption = (F.when(F.col("swr_only") == "Y", F.col("address_total"))
                       .when(F.col("billing_type") == WINTER_AVERAGE, F.col("winter_avg"))
                       .when(F.col("billing_type") == MONTHLY_FLOW, F.col("cons_to_use")))
        out = joined.select(*links.CLASSIFIED_COLUMNS, *self.extra_keys, consumption.cast(TOTAL).alias("consumption"))
        # Each own-flow row keeps at most one of winter_avg and cons_to_use, so the rows stay distinct once
        # those are folded into consumption, as long as every match key is a function of the reported row.
        return out.distinct() if "norm_key" in self.keys else out

    @property
    def extra_keys(self) -> list[str]:
        return [k for k in self.keys if k not in links.CLASSIFIED_COLUMNS]

    def sewer_only(self) -> DataFrame:
        """Sewer-only rows with the address total their billing type uses (faithful rules).

        The own-service arms feed nothing here, so they are left out of the plan. Classified rows are
        already distinct and the total is a function of the row and its match keys.
        """
        rows = self.unlinked.where(F.col("swr_only") == "Y")
        joined = rows.join(self.address_totals(), [*self.keys, "billing_type"], "left")
        return links.with_linked_accounts(joined, self.water, self.keys).select(
            *links.CLASSIFIED_COLUMNS, *self.extra_keys, F.col("address_total").cast(TOTAL).alias("consumption"))

    def corrected(self) -> DataFrame:
        """Consumption with the stated intent, exactly one row per classified row.

        An account's flow is its billing-year latest reads summed over meters; its winter value is its
        billing-year winter average. Sewer-only rows sum those over the distinct water accounts at the
        address; other rows take their own value, with a zero replaced by the zero-usage default.
        """
        rows = self.with_corrected_consumption(self.classified, self.tables.meter_reads, "consumption")
        return rows.select(*links.CLASSIFIED_COLUMNS, *self.extra_keys, "consumption")

    def with_corrected_consumption(self, rows: DataFrame, meter_reads: DataFrame, name: str) -> DataFrame:
        """Classified rows and, in the column `name`, their corrected consumption going by these reads."""
        p = self.params
        flow = usage.billing_year_flow(meter_reads, p.year_start, p.year_end)
        winter = (usage.billing_year_winter_average(self.tables.winter_averages, p.year_start, p.year_end)
                  .select(*ACCOUNT, F.col("winter_average").alias("winter_value")))
        per_account = (services.water_accounts(self.water, self.keys).select(*ACCOUNT, *self.keys)
                       .join(flow, ACCOUNT, "left").join(winter, ACCOUNT, "left"))
        at_address = (per_account.where(all_present(self.keys)).groupBy(*self.keys)
                      .agg(F.sum("flow").alias("addr_flow"), F.sum("winter_value").alias("addr_winter")))
        own = per_account.select(*ACCOUNT, F.col("flow").alias("own_flow"),
                                 F.col("winter_value").alias("own_winter")).distinct()
        joined = rows.join(at_address, self.keys, "left").join(own, ACCOUNT, "left")
        default = F.lit(p.zero_usage).cast(TOTAL)

        def own_value(c):
            return F.when(F.col(c) == 0, default).otherwise(F.col(c))

        consumption = (F.when((F.col("swr_only") == "Y") & (F.col("billing_type") == MONTHLY_FLOW), F.col("addr_flow"))
                       .when((F.col("swr_only") == "Y") & (F.col("billing_type") == WINTER_AVERAGE), F.col("addr_winter"))
                       .when((F.col("swr_only") == "N") & (F.col("billing_type") == WINTER_AVERAGE), own_value("own_winter"))
                       .when((F.col("swr_only") == "N") & (F.col("billing_type") == MONTHLY_FLOW), own_value("own_flow")))
        return joined.select(*rows.columns, consumption.cast(TOTAL).alias(name))

    def late_read_rebills(self) -> DataFrame:
        """Rows whose corrected consumption changes once reads posted since the billing date are known.

        Only reads taken before the billing date count. Only monthly flow can change, so no other rows are worked out.
        """
        date = F.lit(dt.datetime.combine(self.params.billing_date, dt.time())).cast("timestamp_ntz")
        taken = self.tables.meter_reads.where(F.col("read_dt") < date)
        rows = self.unlinked.where(F.col("billing_type") == MONTHLY_FLOW)
        rows = self.with_corrected_consumption(rows, taken.where(F.col("entered_at") < date), "billed")
        rows = self.with_corrected_consumption(rows, taken, "restated")
        return (rows.where(~F.col("billed").eqNullSafe(F.col("restated")))
                .select("acct_num", "cycle", "serv_addr", "serv_code", "billing_type", "billed", "restated",
                        (F.col("restated") - F.col("billed")).cast(TOTAL).alias("adjustment")))

    def correction_impact(self) -> DataFrame:
        """Sewer-only rows with faithful and corrected consumption side by side, and what drives the gap.

        parallel_rates: a water account at the address holds more than one open water rate, so faithful
        totals count it again. other_year_winters: winter averages outside the billing year add to the
        faithful winter total. stale_latest_read: a water account at the address was last read before the
        billing year, yet its read counts in the faithful flow.
        """
        p = self.params
        faithful = self.sewer_only().select(*links.CLASSIFIED_COLUMNS, *self.extra_keys,
                                            F.col("consumption").alias("faithful_consumption"))
        corrected = (self.corrected().where(F.col("swr_only") == "Y")
                     .select(*links.CLASSIFIED_COLUMNS, *self.extra_keys,
                             F.col("consumption").alias("corrected_consumption")))
        ident = [*links.CLASSIFIED_COLUMNS, *self.extra_keys]
        cond = None
        for c in ident:
            term = faithful[c].eqNullSafe(corrected[c])
            cond = term if cond is None else cond & term
        both = faithful.join(corrected, cond).select(*[faithful[c] for c in ident], "faithful_consumption",
                                                     "corrected_consumption")
        accounts = services.water_accounts(self.water, self.keys).where(all_present(self.keys))
        other_years = (self.tables.winter_averages
                       .where(~F.coalesce(usage.in_year(F.col("effective_date"), p.year_start, p.year_end), F.lit(False)))
                       .select(*ACCOUNT).distinct().withColumn("old_winter", F.lit(1)))
        start = F.lit(dt.datetime.combine(p.year_start, dt.time())).cast("timestamp_ntz")
        newest = (self.tables.meter_reads.where(F.col("read_dt").isNotNull()).groupBy(*ACCOUNT)
                  .agg(F.max("read_dt").alias("newest"))
                  .select(*ACCOUNT, (F.col("newest") < start).cast("int").alias("stale")))
        causes = (accounts.join(other_years, ACCOUNT, "left").join(newest, ACCOUNT, "left")
                  .groupBy(*self.keys)
                  .agg((F.max("n_rates") > 1).alias("parallel_rates"),
                       F.coalesce(F.max("old_winter") == 1, F.lit(False)).alias("other_year_winters"),
                       F.coalesce(F.max("stale") == 1, F.lit(False)).alias("stale_latest_read")))
        out = both.join(causes, self.keys, "left")
        return out.select(*links.CLASSIFIED_COLUMNS, "faithful_consumption", "corrected_consumption",
                          (F.col("faithful_consumption") - F.col("corrected_consumption")).cast(TOTAL).alias("difference"),
                          *[F.coalesce(c, F.lit(False)).alias(c)
                            for c in ("parallel_rates", "other_year_winters", "stale_latest_read")])


def report_columns(df: DataFrame) -> DataFrame:
    return df.select(*REPORT_COLUMNS)


def display_order(df: DataFrame) -> DataFrame:
    """The report sorted for reading: by cycle, unit type and account number."""
    return df.orderBy("cycle", "unit_type", "acct_num", "serv_code")


def correction_impact(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Sewer-only rows with faithful and corrected consumption and the causes of their difference."""
    return ReportStages(tables, params).correction_impact()


def late_read_rebills(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Sewer bills to correct because reads were posted only after the billing run."""
    return ReportStages(tables, params).late_read_rebills()


def sewer_only_report(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """The flagship report: sewer-only accounts, their linked water accounts and the consumption to bill.

    The billing date cannot change this output: the faithful sewer-only totals take all years.
    """
    return report_columns(ReportStages(tables, params).sewer_only())


def billable_consumption_report(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Consumption to bill for every active sewer rate of the cycles, sewer-only or not."""
    return report_columns(ReportStages(tables, params).billable())


def corrected_billable_consumption(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Every active sewer rate billed on billing-year usage, each water account counted once."""
    return report_columns(ReportStages(tables, params).corrected())


def corrected_sewer_only_report(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """The flagship report with corrected consumption."""
    return corrected_billable_consumption(tables, params).where(F.col("swr_only") == "Y")


def normalized_sewer_only_report(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """The flagship report with addresses matched on their normalized key, so spellings still link.

    Rows that show one address may differ in its normalized key, so equal report rows are reduced to one.
    """
    return sewer_only_report(tables, params.with_(match_on="norm_key")).distinct()


def sewer_only_report_per_cycle(tables: BillingTables, params: ReportParams = ReportParams(),
                                run_cycles=tuple(range(1, 10))) -> DataFrame:
    """The flagship report run for each billing cycle on its own, in one job.

    Rather than nine plans, one plan covers all cycles with the cycle added to every address match, so
    a sewer account links only to water accounts of its own cycle. Each row is tagged with run_cycle.
    """
    stages = ReportStages(tables, params.with_(cycles=tuple(run_cycles), per_cycle=True))
    return stages.sewer_only().select(F.col("cycle").alias("run_cycle"), *REPORT_COLUMNS)
