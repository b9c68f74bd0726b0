"""Data-quality audits of the billing tables and explanations of report results.

Each audit names rows that the report treats in a way staff may not expect: repeated rates and reads
that multiply totals, codes and statuses the matching rejects, numbers that cannot be formed, reads
whose stored period disagrees with the read date, accounts the report cannot link.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillbill.functions.classify import code_in, is_active
from rillbill.functions.keys import account_number
from rillbill.operators import services, usage
from rillbill.operators.services import ACCOUNT, SERVICE_COLUMNS, is_irrigation_free
from rillbill.params import ALL_CYCLES, SEWER_PREFIXES, WATER_PREFIXES, ReportParams
from rillbill.plans.report import REPORT_COLUMNS, ReportStages
from rillbill.plans.stages import latest_meter_reads
from rillbill.sources.schemas import METER_READS
from rillbill.sources.tables import BillingTables

READ_COLUMNS = [f.name for f in METER_READS.fields]


def not_active(status) -> F.Column:
    """Any status other than ACTIVE, NULL included."""
    return ~F.coalesce(is_active(status), F.lit(False))


def duplicate_service_rates(tables: BillingTables) -> DataFrame:
    """Accounts holding one open rate code (trimmed, upper-cased) more than once, any account status."""
    open_rates = tables.service_rates.where(F.col("rate_final_date").isNull() & F.col("service_code").isNotNull())
    return (open_rates.withColumn("code_key", F.upper(F.trim("service_code")))
            .groupBy(*ACCOUNT, "code_key")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("service_code").alias("n_spellings"))
            .where(F.col("n_rows") >= 2))


def duplicate_meter_reads(tables: BillingTables) -> DataFrame:
    """Meter reads stored two or more times with every column equal, and how often each occurs."""
    return (tables.meter_reads.groupBy(*READ_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def excluded_water_rates(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Open water rates dropped only because the lot is irrigation or has no use marker.

    made_sewer_only is true where that exclusion leaves an account with sewer service and no water row.
    """
    excluded = services.active_services(tables, params.cycles, WATER_PREFIXES,
                                        lambda lots: ~F.coalesce(is_irrigation_free(lots["misc_16"]), F.lit(False)))
    sewer = services.sewer_services(tables, params.cycles).select(*ACCOUNT).distinct().withColumn("has_sewer", F.lit(True))
    water = services.water_services(tables, params.cycles).select(*ACCOUNT).distinct().withColumn("has_water", F.lit(True))
    rows = excluded.join(sewer, ACCOUNT, "left").join(water, ACCOUNT, "left")
    made = F.col("acct_num").isNotNull() & F.coalesce("has_sewer", F.lit(False)) & F.col("has_water").isNull()
    return rows.select(
        "acct_num", "serv_code", "serv_addr", "misc_16",
        F.when(F.col("misc_16").isNull(), F.lit("NO MARKER")).otherwise(F.lit("IRRIGATION")).alias("reason"),
        made.alias("made_sewer_only"),
    ).distinct()


def unknown_category_sewer_accounts(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Sewer accounts whose premises category gives no unit type, and so no billing type or consumption."""
    return (ReportStages(tables, params).classified.where(F.col("unit_type").isNull())
            .select("acct_num", "serv_code", "st_category", "swr_only").distinct())


def unformattable_account_numbers(tables: BillingTables) -> DataFrame:
    """Accounts whose number cannot be written in six-and-three digits, with their open services."""
    rates = (tables.service_rates.where(F.col("rate_final_date").isNull())
             .groupBy(*ACCOUNT)
             .agg(F.max(code_in(F.col("service_code"), SEWER_PREFIXES)).alias("sewer"),
                  F.max(code_in(F.col("service_code"), WATER_PREFIXES)).alias("water")))
    accounts = tables.accounts.where(account_number(F.col("cust_no"), F.col("cust_sequence")).isNull())
    return (accounts.join(rates, ACCOUNT, "left")
            .select(*ACCOUNT, "acct_status",
                    F.coalesce("sewer", F.lit(False)).alias("has_open_sewer"),
                    F.coalesce("water", F.lit(False)).alias("has_open_water")))


def dated_read_accounts(meter_reads: DataFrame) -> DataFrame:
    """Accounts with at least one dated read; reduced map-side to one row per account before shuffling."""
    return meter_reads.where(F.col("read_dt").isNotNull()).select(*ACCOUNT).distinct()


def water_accounts_without_reads(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Active water accounts of the cycles that have no dated meter read at all."""
    water = services.water_services(tables, params.cycles).where(F.col("acct_num").isNotNull())
    return (water.join(dated_read_accounts(tables.meter_reads), ACCOUNT, "left_anti")
            .select("acct_num", "cycle", "serv_addr", "st_category").distinct())


def code_and_status_variants(tables: BillingTables) -> DataFrame:
    """Stored statuses and rate codes that differ from their trimmed, upper-cased form."""
    def variants(df: DataFrame, column: str, accepted) -> DataFrame:
        stored = F.col(column)
        return (df.where(stored.isNotNull()).groupBy(stored.alias("stored_value"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .withColumn("folded_value", F.upper(F.trim("stored_value")))
                .where(F.col("stored_value") != F.col("folded_value"))
                .select(F.lit(column).alias("column_name"), "stored_value", "folded_value", "n_rows",
                        accepted(F.col("stored_value")).alias("accepted")))
    status = variants(tables.accounts, "acct_status", lambda c: F.coalesce(is_active(c), F.lit(False)))
    codes = variants(tables.service_rates, "service_code",
                     lambda c: F.coalesce(code_in(c, SEWER_PREFIXES + WATER_PREFIXES), F.lit(False)))
    return status.unionByName(codes)


def open_rates_on_closed_accounts(tables: BillingTables) -> DataFrame:
    """Rates still open on accounts that are not active, which billing ignores."""
    return (tables.service_rates.where(F.col("rate_final_date").isNull())
            .join(tables.accounts.where(not_active(F.col("acct_status"))).select(*ACCOUNT, "acct_status"), ACCOUNT)
            .groupBy(*ACCOUNT, "service_code", "acct_status").agg(F.count(F.lit(1)).alias("n_rows")))


def read_status() -> F.Column:
    """The first validation rule a read fails, or OK."""
    dt_col = F.col("read_dt")
    mismatch = (F.col("reading_year").isNull() | (F.col("reading_year") != F.year(dt_col))
                | ~F.col("reading_period").eqNullSafe(F.month(dt_col)))
    return (F.when(dt_col.isNull(), F.lit("NO READ DATE"))
            .when(F.col("consumption").isNull(), F.lit("NO CONSUMPTION"))
            .when(F.col("consumption") < 0, F.lit("NEGATIVE"))
            .when(mismatch, F.lit("PERIOD MISMATCH"))
            .otherwise(F.lit("OK")))


def validated_reads(meter_reads: DataFrame) -> DataFrame:
    """Distinct reads with their copy count and validation status, all columns kept."""
    return (meter_reads.groupBy(*READ_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .withColumn("status", read_status()))


def meter_read_validation(tables: BillingTables) -> DataFrame:
    """One row per distinct read: its key columns, status and number of copies."""
    return validated_reads(tables.meter_reads).select(
        *ACCOUNT, "ub_meter_con_id", "read_dt", "consumption", "entered_at", "meter_reading", "status", "n_copies")


def register_consumption_mismatch(tables: BillingTables) -> DataFrame:
    """Reads whose consumption disagrees with the change on the meter's register since its previous read.

    Rows are ordered per meter by read_dt, then entered_at. Where rows tie on both, their order is
    unknown, so those rows and the row after them are skipped.
    """
    rows = (tables.meter_reads.where(F.col("read_dt").isNotNull() & F.col("consumption").isNotNull())
            .distinct()
            .select("ub_meter_con_id", *ACCOUNT, "read_dt", "entered_at", "consumption", "meter_reading"))
    order = Window.partitionBy("ub_meter_con_id").orderBy("read_dt", "entered_at")
    tie = Window.partitionBy("ub_meter_con_id", "read_dt", "entered_at")
    rows = (rows.withColumn("n_tied", F.count(F.lit(1)).over(tie))
            .withColumn("prev_reading", F.lag("meter_reading").over(order))
            .withColumn("prev_tied", F.lag("n_tied").over(order))
            .withColumn("dial_change", F.col("meter_reading") - F.col("prev_reading")))
    gap = F.col("consumption") - F.col("dial_change")
    return (rows.where((F.col("n_tied") == 1) & (F.col("prev_tied") == 1) & ((gap < 0) | (gap >= 1)))
            .select("ub_meter_con_id", *ACCOUNT, "read_dt", "consumption", "dial_change"))


def negative_consumption_reads(tables: BillingTables) -> DataFrame:
    """Every read with consumption below zero, repeats kept; usually a meter change-out."""
    return (tables.meter_reads.where(F.col("consumption") < 0)
            .select(*ACCOUNT, account_number(F.col("cust_no"), F.col("cust_sequence")).alias("acct_num"),
                    "ub_meter_con_id", "read_dt", "consumption", "meter_reading", "read_type"))


def read_period_mismatches(tables: BillingTables) -> DataFrame:
    """Dated reads whose stored billing year or period disagrees with the read date."""
    d = F.col("read_dt")
    kind = (F.when(F.col("reading_year").isNull(), F.lit("YEAR MISSING"))
            .when(F.col("reading_year") != F.year(d), F.lit("YEAR"))
            .when(~F.col("reading_period").eqNullSafe(F.month(d)), F.lit("PERIOD")))
    return (tables.meter_reads.where(d.isNotNull())
            .select(*ACCOUNT, "ub_meter_con_id", "read_dt", "reading_period", "reading_year", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def multiple_winter_averages(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Accounts with two or more winter-average rows in the billing year."""
    rows = tables.winter_averages.where(usage.in_year(F.col("effective_date"), params.year_start, params.year_end))
    return (rows.groupBy(*ACCOUNT)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("winter_average").alias("n_values"),
                 F.min("winter_average").alias("min_value"), F.max("winter_average").alias("max_value"))
            .where(F.col("n_rows") >= 2))


def latest_by_account(tables: BillingTables, params: ReportParams) -> DataFrame:
    return (latest_meter_reads(tables, params).groupBy("acct_num")
            .agg(F.max("read_dt").alias("latest_read_dt"),
                 F.sum("consumption").cast(usage.TOTAL).alias("latest_total"),
                 F.min(F.coalesce(F.col("consumption") == 0, F.lit(False)).cast("int")).alias("all_zero")))


def stale_latest_reads(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Water accounts whose latest read, which the report bills on, is older than the billing year."""
    start = F.lit(dt.datetime.combine(params.year_start, dt.time())).cast("timestamp_ntz")
    return (latest_by_account(tables, params).where(F.col("latest_read_dt") < start)
            .select("acct_num", "latest_read_dt",
                    (F.lit(params.billing_year) - F.year("latest_read_dt")).cast("int").alias("years_behind"),
                    "latest_total"))


def zero_usage_accounts(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Water accounts whose latest reads are all exactly zero, and whether they also have sewer service."""
    sewer = (services.sewer_services(tables, params.cycles).where(F.col("acct_num").isNotNull())
             .select("acct_num").distinct().withColumn("has_sewer", F.lit(True)))
    return (latest_by_account(tables, params).where(F.col("all_zero") == 1)
            .join(sewer, "acct_num", "left")
            .select("acct_num", "latest_read_dt", F.coalesce("has_sewer", F.lit(False)).alias("has_sewer")))


def cross_cycle_links(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Sewer-only accounts whose address has water accounts billed in a cycle outside the report's."""
    stages = ReportStages(tables, params)
    sewer = (stages.links.where((F.col("swr_only") == "Y") & F.col("addr_key").isNotNull())
             .select(F.col("acct_num").alias("sewer_acct"), F.col("cycle").alias("sewer_cycle"), "addr_key")
             .distinct())
    water = (services.water_services(tables, ALL_CYCLES)
             .where(F.col("acct_num").isNotNull() & ~F.col("cycle").isin(list(params.cycles)))
             .select(F.col("acct_num").alias("water_acct"), F.col("cycle").alias("water_cycle"), "addr_key")
             .distinct())
    return sewer.join(water, "addr_key").select("sewer_acct", "sewer_cycle", "water_acct", "water_cycle", "addr_key")


def unlinked_sewer_accounts(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Why each sewer-only report row has no linked water account: first matching reason wins."""
    stages = ReportStages(tables, params.with_(normalized_keys=True))
    rows = (stages.links.where((F.col("swr_only") == "Y") & F.col("linked_wtr_accts").isNull())
            .select("acct_num", "cycle", "serv_code", "serv_addr", "addr_key", "norm_key").distinct())
    other = (services.water_services(tables, ALL_CYCLES).where(F.col("addr_key").isNotNull())
             .select("addr_key").distinct().withColumn("other_cycle", F.lit(True)))
    variant = (stages.water.where(F.col("norm_key").isNotNull())
               .select("norm_key").distinct().withColumn("variant", F.lit(True)))
    reason = (F.when(F.col("serv_addr").isNull(), F.lit("NO ADDRESS"))
              .when(F.col("other_cycle"), F.lit("OTHER CYCLE"))
              .when(F.col("variant"), F.lit("ADDRESS VARIANT"))
              .otherwise(F.lit("NO WATER")))
    return (rows.join(other, "addr_key", "left").join(variant, "norm_key", "left")
            .select("acct_num", "cycle", "serv_code", "serv_addr", reason.alias("reason")).distinct())


def cycle_list(spark: SparkSession, cycles) -> DataFrame:
    return spark.createDataFrame([(int(c),) for c in cycles], "cycle int")


def cycle_summary(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Per report cycle: sewer accounts, sewer-only accounts, unlinked ones and water accounts."""
    stages = ReportStages(tables, params)
    spark = tables.accounts.sparkSession
    sewer = (stages.classified.where(F.col("acct_num").isNotNull()).groupBy("cycle")
             .agg(F.count_distinct("acct_num").alias("n_sewer_accts")))
    only = (stages.sewer_only().where(F.col("acct_num").isNotNull()).groupBy("cycle", "acct_num")
            .agg(F.max(F.col("linked_wtr_accts").isNull().cast("int")).alias("unlinked"))
            .groupBy("cycle").agg(F.count(F.lit(1)).alias("n_sewer_only"), F.sum("unlinked").alias("n_unlinked")))
    water = (stages.water.where(F.col("acct_num").isNotNull()).groupBy("cycle")
             .agg(F.count_distinct("acct_num").alias("n_water_accts")))
    out = cycle_list(spark, params.cycles).join(sewer, "cycle", "left").join(only, "cycle", "left").join(water, "cycle", "left")
    return out.select("cycle", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("n_sewer_accts", "n_sewer_only", "n_unlinked", "n_water_accts")])


def read_completeness_by_cycle(tables: BillingTables, year: int = 2024, month: int = 8) -> DataFrame:
    """Per billing cycle, the share of active water accounts with a read in the given calendar month.

    Only accounts with a number count; a cycle whose water accounts all lack one has no share.
    """
    start = dt.date(year, month, 1)
    end = dt.date(year + month // 12, month % 12 + 1, 1)
    read = (tables.meter_reads.where(usage.in_year_ts(F.col("read_dt"), start, end))
            .select(*ACCOUNT).distinct().withColumn("was_read", F.lit(1)))
    accounts = services.water_services(tables, ALL_CYCLES).select("cycle", *ACCOUNT, "acct_num").distinct()
    numbered = F.col("acct_num").isNotNull()
    return (accounts.join(read, ACCOUNT, "left").groupBy("cycle")
            .agg(F.count(F.when(numbered, 1)).alias("n_water_accts"),
                 F.count(F.when(numbered, F.col("was_read"))).alias("n_read"))
            .withColumn("pct_read", F.lit(100.0) * F.col("n_read") / F.nullif("n_water_accts", F.lit(0))))


TRACE_STAGES = ("sewer_services", "water_services", "sewer_water_links", "classified_sewer_accounts",
                "water_winter_history", "own_winter_average", "water_meter_history", "latest_meter_reads",
                "own_monthly_flow", "billable_consumption_report", "sewer_only_report")


def account_trace(tables: BillingTables, acct_num: str = "000100-001",
                  params: ReportParams = ReportParams()) -> DataFrame:
    """How many rows one account has at each stage of the report, all eleven stages, zeros included."""
    stages = ReportStages(tables, params)
    frames = {
        "sewer_services": stages.sewer,
        "water_services": stages.water,
        "sewer_water_links": stages.links,
        "classified_sewer_accounts": stages.classified,
        "water_winter_history": usage.water_winter_history(stages.water, tables.winter_averages),
        "own_winter_average": stages.own_winter_average,
        "water_meter_history": usage.water_meter_history(stages.water, tables.meter_reads),
        "latest_meter_reads": usage.latest_meter_reads(stages.water, tables.meter_reads),
        "own_monthly_flow": stages.own_monthly_flow,
        "billable_consumption_report": stages.billable(),
        "sewer_only_report": stages.sewer_only(),
    }
    counts = None
    for name in TRACE_STAGES:
        one = (frames[name].where(F.col("acct_num") == F.lit(acct_num))
               .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def address_lookup(tables: BillingTables, prefix: str = "2400  QUARRY",
                   params: ReportParams = ReportParams()) -> DataFrame:
    """Sewer and water service rows whose address key starts with the prefix, ignoring case."""
    def rows(df: DataFrame, service: str) -> DataFrame:
        return (df.where(F.col("addr_key").startswith(prefix.upper()))
                .select(F.lit(service).alias("service"), *SERVICE_COLUMNS))
    return (rows(services.sewer_services(tables, params.cycles), "SEWER")
            .unionByName(rows(services.water_services(tables, params.cycles), "WATER")))


def period_reads(tables: BillingTables, reading_year: int = 2024, reading_period: int = 7,
                 account: tuple[int, int] | None = None) -> DataFrame:
    """Every read of one stored billing period, optionally of one account; filters reach the scan."""
    cond = (F.col("reading_year") == reading_year) & (F.col("reading_period") == reading_period)
    if account is not None:
        cond = cond & (F.col("cust_no") == account[0]) & (F.col("cust_sequence") == account[1])
    return tables.meter_reads.where(cond)


def winter_average_lookup(tables: BillingTables, account: tuple[int, int] | None = None,
                          year: int | None = 2024, month: int | None = 7) -> DataFrame:
    """Winter averages by account, effective year and effective month; absent parameters do not filter."""
    eff = F.col("effective_date")
    cond = F.lit(True)
    if account is not None:
        cond = cond & (F.col("cust_no") == account[0]) & (F.col("cust_sequence") == account[1])
    if year is not None and month is not None:
        start = dt.date(year, month, 1)
        cond = cond & usage.in_year(eff, start, dt.date(year + month // 12, month % 12 + 1, 1))
    elif year is not None:
        cond = cond & usage.in_year(eff, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
    elif month is not None:
        cond = cond & (F.month(eff) == month)
    return (tables.winter_averages.where(cond)
            .select(*ACCOUNT, account_number(F.col("cust_no"), F.col("cust_sequence")).alias("acct_num"),
                    "winter_average", "effective_date"))


def shared_sewer_addresses(report: DataFrame) -> DataFrame:
    """Addresses where the report repeats one total over several sewer accounts or rate codes."""
    return (report.where(F.col("serv_addr").isNotNull())
            .groupBy(F.upper("serv_addr").alias("addr_key"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("acct_num").alias("n_sewer_accts"),
                 F.array_sort(F.collect_set("acct_num")).alias("accts"),
                 F.count_distinct("consumption").alias("n_totals"))
            .where(F.col("n_rows") > 1)
            .select("addr_key", "n_rows", "n_sewer_accts",
                    F.when(F.size("accts") > 0, F.array_join("accts", ", ")).alias("sewer_accts"), "n_totals"))


def shared_sewer_report(report: DataFrame) -> DataFrame:
    """Report rows marked where several sewer accounts or codes at one address repeat the same total.

    The per-address counts are aggregated (merging map-side) and joined back, rather than computed in
    a window, so a hot address never lands whole in one task.
    """
    counts = (report.where(F.col("serv_addr").isNotNull())
              .groupBy(F.upper("serv_addr").alias("_addr"))
              .agg(F.count_distinct("acct_num").alias("n_sewer_accts"), F.count(F.lit(1)).alias("n_codes")))
    joined = report.join(counts, F.upper(report["serv_addr"]) == counts["_addr"], "left")
    shared = F.when(F.col("serv_addr").isNotNull(), (F.col("n_sewer_accts") > 1) | (F.col("n_codes") > 1))
    return joined.select(*REPORT_COLUMNS, "n_sewer_accts", "n_codes", shared.alias("shared"))


def sampled_rows(df: DataFrame, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability `fraction`, reproducibly.

    The draw is a hash of the row's content and the seed, so it does not depend on partitioning, task
    retries or row order; the same seed and input give the same sample.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(unit < F.lit(float(fraction)))
