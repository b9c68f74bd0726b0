"""Runnable jobs: one function per query, taking a Spark session and the folder of the billing tables.

Each job loads the five tables (`<tables_dir>/<name>.parquet`) with their declared types, builds its
plan and returns the result as a DataFrame without running it. Jobs whose results feed billing take an
optional `output` folder; when given, the rows are written there and a rerun with the same parameters
replaces the earlier output instead of appending to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillbill import sinks
from rillbill.params import DEFAULT_BILLING_DATE, DEFAULT_CYCLES, DEFAULT_ZERO_USAGE, ReportParams
from rillbill.plans import (approx, audits, bills, codes, consumption, history, meters, models, premises, proposals, report, shifts,
                            stages, unbilled)
from rillbill.sources.tables import load_tables


def _params(cycles, billing_date, zero_usage=DEFAULT_ZERO_USAGE) -> ReportParams:
    return ReportParams(cycles=tuple(cycles), billing_date=billing_date, zero_usage=zero_usage)


def _maybe_write(df: DataFrame, output: str | None, params: ReportParams) -> DataFrame:
    if output is None:
        return df
    sinks.write_run(df, output, params.run_key())
    return sinks.read_run(df.sparkSession, output, params.run_key())


# The report and its variants.

def sewer_only_report(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                      billing_date: dt.date = DEFAULT_BILLING_DATE, output: str | None = None,
                      ordered: bool = False) -> DataFrame:
    """Sewer-only accounts of the cycles with their linked water accounts and consumption to bill.

    With `ordered`, rows come sorted by cycle, unit type and account number for reading.
    """
    p = _params(cycles, billing_date)
    df = _maybe_write(report.sewer_only_report(load_tables(spark, tables_dir), p), output, p)
    return report.display_order(df) if ordered else df


def correction_impact(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                      billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
    """Faithful against corrected consumption of every sewer-only row, with the causes of the gap."""
    return report.correction_impact(load_tables(spark, tables_dir), _params(cycles, billing_date))


def billable_consumption_report(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                                billing_date: dt.date = DEFAULT_BILLING_DATE, output: str | None = None) -> DataFrame:
    """Consumption to bill for every active sewer rate of the cycles, sewer-only or not."""
    p = _params(cycles, billing_date)
    return _maybe_write(report.billable_consumption_report(load_tables(spark, tables_dir), p), output, p)


def corrected_billable_consumption(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                                   billing_date: dt.date = DEFAULT_BILLING_DATE,
                                   zero_usage: int = DEFAULT_ZERO_USAGE, output: str | None = None) -> DataFrame:
    """Every active sewer rate billed on billing-year usage, each water account counted once."""
    p = _params(cycles, billing_date, zero_usage)
    return _maybe_write(report.corrected_billable_consumption(load_tables(spark, tables_dir), p), output, p)


def corrected_sewer_only_report(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                                billing_date: dt.date = DEFAULT_BILLING_DATE,
                                zero_usage: int = DEFAULT_ZERO_USAGE, output: str | None = None) -> DataFrame:
    """The sewer-only report with corrected consumption."""
    p = _params(cycles, billing_date, zero_usage)
    return _maybe_write(report.corrected_sewer_only_report(load_tables(spark, tables_dir), p), output, p)


def normalized_sewer_only_report(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                                 billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
    """The sewer-only report with addresses matched on their normalized key."""
    return report.normalized_sewer_only_report(load_tables(spark, tables_dir), _params(cycles, billing_date))


def sewer_only_report_per_cycle(spark: SparkSession, tables_dir: str, run_cycles=tuple(range(1, 10)),
                                billing_date: dt.date = DEFAULT_BILLING_DATE, output: str | None = None) -> DataFrame:
    """The sewer-only report for each billing cycle on its own; with `output`, one partition per cycle."""
    df = report.sewer_only_report_per_cycle(load_tables(spark, tables_dir),
                                            _params(run_cycles, billing_date), run_cycles)
    if output is None:
        return df
    return sinks.write_parts(df, output, "run_cycle", run_cycles)


def shared_sewer_report(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                        billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
    """Report rows marked where several sewer accounts or codes at one address repeat one total."""
    return audits.shared_sewer_report(report.sewer_only_report(load_tables(spark, tables_dir),
                                                               _params(cycles, billing_date)))


def shared_sewer_addresses(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                           billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
    """Addresses where the report repeats one total over several sewer accounts or rate codes."""
    return audits.shared_sewer_addresses(report.sewer_only_report(load_tables(spark, tables_dir),
                                                                  _params(cycles, billing_date)))


def sampled_report_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 7,
                        cycles=DEFAULT_CYCLES, billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
    """A reproducible random sample of report rows for manual spot checks."""
    rows = report.sewer_only_report(load_tables(spark, tables_dir), _params(cycles, billing_date))
    return audits.sampled_rows(rows, fraction, seed)


def account_trace(spark: SparkSession, tables_dir: str, acct_num: str = "000100-001", cycles=DEFAULT_CYCLES,
                  billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
    """How many rows one account has at each stage of the report."""
    return audits.account_trace(load_tables(spark, tables_dir), acct_num, _params(cycles, billing_date))


def late_read_rebills(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                      billing_date: dt.date = DEFAULT_BILLING_DATE, zero_usage: int = DEFAULT_ZERO_USAGE) -> DataFrame:
    """Sewer bills to correct because reads were posted only after the billing run."""
    return report.late_read_rebills(load_tables(spark, tables_dir), _params(cycles, billing_date, zero_usage))


# Sewer bills.

def sewer_billing_file(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                       billing_date: dt.date = DEFAULT_BILLING_DATE, zero_usage: int = DEFAULT_ZERO_USAGE,
                       output: str | None = None) -> DataFrame:
    """One consumption to bill for each sewer account, with shared totals split and a status.

    With `output`, accounts that can be billed go to a table of bills and all others to a table of exceptions (see
    `written_bills`); a rerun with the same parameters replaces both.
    """
    p = _params(cycles, billing_date, zero_usage)
    rows = bills.sewer_billing_file(load_tables(spark, tables_dir), p)
    if output is None:
        return rows
    written = rows.withColumn("part", F.when(F.col("status") == "OK", "bills").otherwise("exceptions"))
    sinks.write_split_run(written, output, p.run_key(), "part")
    billed, exceptions = written_bills(spark, output, cycles, billing_date, zero_usage)
    return billed.unionByName(exceptions)


def written_bills(spark: SparkSession, output: str, cycles=DEFAULT_CYCLES, billing_date: dt.date = DEFAULT_BILLING_DATE,
                  zero_usage: int = DEFAULT_ZERO_USAGE) -> tuple[DataFrame, DataFrame]:
    """The bills and the exceptions that `sewer_billing_file` wrote to `output` for these parameters."""
    run = sinks.read_split_run(spark, output, _params(cycles, billing_date, zero_usage).run_key(), bills.BILL_SCHEMA, "part")
    return run.where("part = 'bills'").drop("part"), run.where("part = 'exceptions'").drop("part")


def sewer_bill_breakdown(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                         billing_date: dt.date = DEFAULT_BILLING_DATE, zero_usage: int = DEFAULT_ZERO_USAGE) -> DataFrame:
    """The water accounts behind each sewer account's total, with the amount each adds and its date."""
    return bills.sewer_bill_breakdown(load_tables(spark, tables_dir), _params(cycles, billing_date, zero_usage))


def billing_control_totals(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                           billing_date: dt.date = DEFAULT_BILLING_DATE, zero_usage: int = DEFAULT_ZERO_USAGE) -> DataFrame:
    """Accounts, exceptions and consumption of the sewer bills by every combination of cycle, billing type and flag."""
    return bills.billing_control_totals(sewer_billing_file(spark, tables_dir, cycles, billing_date, zero_usage))


#: Billing runs that a new history starts with: the first of each month.
FIRST_RUNS = tuple(dt.date(2024, month, 1) for month in range(2, 10))


def sewer_bill_history(spark: SparkSession, tables_dir: str, run_dates=FIRST_RUNS, cycles=DEFAULT_CYCLES,
                       zero_usage: int = DEFAULT_ZERO_USAGE, history_dir: str | None = None) -> DataFrame:
    """Which consumption applied to each sewer bill from which billing run to which.

    Each run extends the history at `history_dir`; without it a new one is begun in the session's checkpoint folder.
    """
    tables = load_tables(spark, tables_dir)
    history_dir = history_dir or sinks.new_folder(spark, "sewer-bill-history")
    for date in sorted(run_dates):
        history.record_run(history.bills_as_run(tables, _params(cycles, date, zero_usage)), history_dir, date)
    return history.bill_history(spark, history_dir)


# Meters over time.

def final_bill_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage of each meter from its last read to the day on which the account's water service closed."""
    return meters.final_bill_usage(load_tables(spark, tables_dir))


def doubly_assigned_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters read for two accounts over the same time, with what each account was billed meanwhile."""
    return meters.doubly_assigned_meters(load_tables(spark, tables_dir))


def register_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed usage beside what the dial shows, for each stretch between replaced or rolled-over registers."""
    return meters.register_epochs(load_tables(spark, tables_dir))


def usage_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months from which an account's use changed for a year or longer."""
    return shifts.usage_shifts(load_tables(spark, tables_dir))


# Service that nobody is billed for.

def missing_rate_codes(spark: SparkSession, tables_dir: str, least_support: float = codes.LEAST_SUPPORT,
                       least_share: float = codes.LEAST_SHARE) -> DataFrame:
    """Rate codes that an active account lacks although nearly all accounts with some of its other codes have them."""
    return codes.missing_rate_codes(load_tables(spark, tables_dir), least_support, least_share)


def water_without_sewer(spark: SparkSession, tables_dir: str, billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
    """Active water accounts at addresses without active sewer service, with their use of the last twelve months."""
    return unbilled.water_without_sewer(load_tables(spark, tables_dir), _params(DEFAULT_CYCLES, billing_date))


def unbilled_water_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose meters recorded water while no water rate was open."""
    return unbilled.unbilled_water_use(load_tables(spark, tables_dir))


def proposed_water_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The water account that probably belongs to each sewer account without one, for staff to confirm."""
    return proposals.proposed_water_links(load_tables(spark, tables_dir))


# Report stages.

def _stage(fn, with_params=True):
    def job(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
            billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
        tables = load_tables(spark, tables_dir)
        return fn(tables, _params(cycles, billing_date)) if with_params else fn(tables)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


account_numbers = _stage(stages.account_numbers, False)
service_addresses = _stage(stages.service_addresses, False)
normalized_address_keys = _stage(stages.normalized_address_keys, False)
premises_unit_types = _stage(stages.premises_unit_types, False)
sewer_services = _stage(stages.sewer_services)
water_services = _stage(stages.water_services)
water_accounts_by_address = _stage(stages.water_accounts_by_address)
sewer_water_links = _stage(stages.sewer_water_links)
classified_sewer_accounts = _stage(stages.classified_sewer_accounts)
water_winter_history = _stage(stages.water_winter_history)
water_meter_history = _stage(stages.water_meter_history)
latest_meter_reads = _stage(stages.latest_meter_reads)
own_winter_average = _stage(stages.own_winter_average)
own_monthly_flow = _stage(stages.own_monthly_flow)
address_monthly_flow = _stage(stages.address_monthly_flow)
address_winter_total = _stage(stages.address_winter_total)
billing_year_winter_average = _stage(stages.billing_year_winter_average)
latest_read_per_meter = _stage(stages.latest_read_per_meter, False)

# Audits.

duplicate_service_rates = _stage(audits.duplicate_service_rates, False)
duplicate_meter_reads = _stage(audits.duplicate_meter_reads, False)
excluded_water_rates = _stage(audits.excluded_water_rates)
unknown_category_sewer_accounts = _stage(audits.unknown_category_sewer_accounts)
unformattable_account_numbers = _stage(audits.unformattable_account_numbers, False)
water_accounts_without_reads = _stage(audits.water_accounts_without_reads)
code_and_status_variants = _stage(audits.code_and_status_variants, False)
open_rates_on_closed_accounts = _stage(audits.open_rates_on_closed_accounts, False)
register_consumption_mismatch = _stage(audits.register_consumption_mismatch, False)
negative_consumption_reads = _stage(audits.negative_consumption_reads, False)
read_period_mismatches = _stage(audits.read_period_mismatches, False)
multiple_winter_averages = _stage(audits.multiple_winter_averages)
stale_latest_reads = _stage(audits.stale_latest_reads)
zero_usage_accounts = _stage(audits.zero_usage_accounts)
cross_cycle_links = _stage(audits.cross_cycle_links)
unlinked_sewer_accounts = _stage(audits.unlinked_sewer_accounts)
cycle_summary = _stage(audits.cycle_summary)


def meter_read_validation(spark: SparkSession, tables_dir: str, clean_output: str | None = None,
                          quarantine_output: str | None = None) -> DataFrame:
    """Distinct reads with their status; with outputs, OK reads go once each to the clean table and
    failing reads with their status to the quarantine table, both rewritten whole on a rerun."""
    tables = load_tables(spark, tables_dir)
    if clean_output is not None or quarantine_output is not None:
        checked = audits.validated_reads(tables.meter_reads)
        if clean_output is not None:
            sinks.write_replacing(checked.where("status = 'OK'").drop("status", "n_copies"), clean_output)
        if quarantine_output is not None:
            sinks.write_replacing(checked.where("status <> 'OK'"), quarantine_output)
    return audits.meter_read_validation(tables)


def read_completeness_by_cycle(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 8) -> DataFrame:
    """Per billing cycle, the share of active water accounts read in the given month."""
    return audits.read_completeness_by_cycle(load_tables(spark, tables_dir), year, month)


def address_lookup(spark: SparkSession, tables_dir: str, prefix: str = "2400  QUARRY",
                   cycles=DEFAULT_CYCLES) -> DataFrame:
    """Sewer and water service rows whose address starts with the prefix, ignoring case."""
    return audits.address_lookup(load_tables(spark, tables_dir), prefix, _params(cycles, DEFAULT_BILLING_DATE))


def period_reads(spark: SparkSession, tables_dir: str, reading_year: int = 2024, reading_period: int = 7,
                 account: tuple[int, int] | None = None) -> DataFrame:
    """Every read of one stored billing period, optionally of one account."""
    return audits.period_reads(load_tables(spark, tables_dir), reading_year, reading_period, account)


def winter_average_lookup(spark: SparkSession, tables_dir: str, account: tuple[int, int] | None = None,
                          year: int | None = 2024, month: int | None = 7) -> DataFrame:
    """Winter averages by account, effective year and effective month."""
    return audits.winter_average_lookup(load_tables(spark, tables_dir), account, year, month)


# Consumption analytics.

account_monthly_consumption = _stage(consumption.account_monthly_consumption, False)
monthly_consumption_by_unit_type = _stage(consumption.monthly_consumption_by_unit_type, False)
rolling_12_month_consumption = _stage(consumption.rolling_12_month_consumption, False)
year_over_year_consumption = _stage(consumption.year_over_year_consumption, False)
read_intervals = _stage(consumption.read_intervals, False)
meter_read_gaps = _stage(consumption.meter_read_gaps, False)
accounts_per_address = _stage(consumption.accounts_per_address, False)
location_occupancy = _stage(consumption.location_occupancy, False)
approx_accounts_per_address = _stage(approx.approx_accounts_per_address, False)


def address_monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption per service address and calendar month, over all its accounts and occupants."""
    return consumption.address_monthly_consumption(load_tables(spark, tables_dir))


def top_water_users_by_cycle(spark: SparkSession, tables_dir: str, year: int = 2023, k: int = 10) -> DataFrame:
    """The k largest consumers of each billing cycle in a year, ties at the cut kept."""
    return consumption.top_water_users_by_cycle(load_tables(spark, tables_dir), year, k)


def approx_heavy_addresses(spark: SparkSession, tables_dir: str, year: int = 2023, k: int = 20) -> DataFrame:
    """The k service addresses with the largest metered consumption in a year."""
    return approx.approx_heavy_addresses(load_tables(spark, tables_dir), year, k)


def served_accounts_by_period(spark: SparkSession, tables_dir: str, span: int = 12, summaries_dir: str | None = None) -> DataFrame:
    """Distinct accounts that each billing cycle served in the `span` months up to each month, from monthly summaries.

    The summaries are written to `summaries_dir`, by default a new folder in the session's checkpoint folder.
    `approx.served_accounts` answers other spans from them without the reads.
    """
    summaries_dir = summaries_dir or sinks.new_folder(spark, "served-accounts")
    approx.write_served_accounts(load_tables(spark, tables_dir), summaries_dir)
    return approx.served_accounts(spark, summaries_dir, span)


def approx_usage_quantiles(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Median and high percentiles of monthly account consumption per unit type."""
    return approx.approx_usage_quantiles(load_tables(spark, tables_dir), year)


# Loading and premises.

def billing_tables_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the five raw tables with declared types and report rows read, repeats, NULL keys and orphans.

    Without `warehouse_dir` the typed tables go to the folder `billing` in the session's warehouse
    (`spark.sql.warehouse.dir`), where the next load replaces them.
    """
    from rillbill.sources.load import billing_tables_load as load
    return load(spark, tables_dir, warehouse_dir or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/billing")


address_variant_groups = _stage(premises.address_variant_groups, False)
address_variant_clusters = _stage(premises.address_variant_clusters, False)
premise_groups = _stage(premises.premise_groups, False)


# Learned estimates, scores and allocation.

unit_type_classifier = _stage(models.unit_type_classifier, False)
winter_average_estimator = _stage(models.winter_average_estimator)
winter_average_recompute = _stage(models.winter_average_recompute, False)
read_anomaly_scores = _stage(models.read_anomaly_scores, False)


def consumption_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    """Each account's consumption forecast for the calendar months after its last read."""
    return models.consumption_forecast(load_tables(spark, tables_dir), horizon)


def sewer_total_allocation(spark: SparkSession, tables_dir: str, cycles=DEFAULT_CYCLES,
                           billing_date: dt.date = DEFAULT_BILLING_DATE) -> DataFrame:
    """The sewer-only report with each address total split among the rows that repeat it."""
    rows = report.sewer_only_report(load_tables(spark, tables_dir), _params(cycles, billing_date))
    return models.sewer_total_allocation(rows)
