"""Meters over time: their registers' lives, meters held by two accounts at once, and usage up to a closing date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillbill.functions.classify import code_in
from rillbill.operators import usage
from rillbill.operators.services import ACCOUNT
from rillbill.params import WATER_PREFIXES
from rillbill.sources.tables import BillingTables
from rillbill.streaming.upsert import best_per_key

TOTAL = usage.TOTAL
METER = [*ACCOUNT, "ub_meter_con_id"]


def current_reads(meter_reads: DataFrame) -> DataFrame:
    """One row per account, meter and read time, with the values posted last.

    The reads are shuffled once, by account and meter, which also serves windows over each meter's history.
    """
    return best_per_key(meter_reads.where(F.col("read_dt").isNotNull()).repartition(*METER))


def register_epochs(tables: BillingTables) -> DataFrame:
    """Billed usage beside what the dial shows, for each stretch of a meter's life with one rising register.

    A register that stands lower than before was replaced or rolled over, which begins a new epoch. The usage recorded at
    that read is on neither dial, so it belongs to no epoch; usage of reads without a register value counts between the
    epoch's first and last value.
    """
    history = Window.partitionBy(*METER).orderBy("read_dt")
    before = F.last("meter_reading", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("meter_reading").isNotNull() & (F.col("before").isNull() | (F.col("meter_reading") < F.col("before")))
    so_far = F.sum(F.coalesce("consumption", F.lit(0).cast("decimal(18,2)"))).over(history)
    reads = (current_reads(tables.meter_reads).select(*METER, "read_dt", "meter_reading", "consumption")
             .withColumn("before", before).withColumn("so_far", so_far)
             .withColumn("epoch", F.sum(starts.cast("int")).over(history).cast("int")))
    value = F.struct("read_dt", "meter_reading", "so_far")
    ends = (reads.where(F.col("meter_reading").isNotNull()).groupBy(*METER, "epoch")
            .agg(F.min(value).alias("first"), F.max(value).alias("last")))
    dial, billed = (F.col(f"last.{c}") - F.col(f"first.{c}") for c in ("meter_reading", "so_far"))
    return ends.select(*METER, "epoch", F.col("first.read_dt").alias("first_read_dt"), F.col("last.read_dt").alias("last_read_dt"),
                       dial.alias("dial_usage"), billed.cast(TOTAL).alias("billed_usage"), (billed - dial).cast(TOTAL).alias("difference"))


def doubly_assigned_meters(tables: BillingTables) -> DataFrame:
    """Meters read for two accounts over the same time, with what each account was billed during the overlap.

    An account holds a meter from its first to its last read. Spans are compared within calendar years, and a pair counts
    in the year in which its overlap begins, so a meter's long succession of accounts is not compared all with all.
    """
    reads = tables.meter_reads.where(F.col("read_dt").isNotNull())
    spans = (reads.groupBy("ub_meter_con_id", *ACCOUNT).agg(F.min("read_dt").alias("first"), F.max("read_dt").alias("last"))
             .withColumn("year", F.explode(F.sequence(F.year("first"), F.year("last")))))
    a, b = (spans.select("ub_meter_con_id", "year", F.struct(*ACCOUNT).alias(side), F.col("first").alias(f"{side}_first"),
                         F.col("last").alias(f"{side}_last")) for side in "ab")
    pairs = (a.join(b, ["ub_meter_con_id", "year"])
             .where("a < b and a_first < b_last and b_first < a_last and year = year(greatest(a_first, b_first))")
             .select("ub_meter_con_id", "a", "b", F.greatest("a_first", "b_first").alias("overlap_from"),
                     F.least("a_last", "b_last").alias("overlap_to")))
    sides = pairs.select("*", F.explode(F.array("a", "b")).alias("holder")).select("*", "holder.*")
    during = (reads.join(pairs.select("ub_meter_con_id").distinct(), "ub_meter_con_id", "left_semi").distinct()
              .select("ub_meter_con_id", *ACCOUNT, "read_dt", "consumption"))
    used = (sides.join(during, ["ub_meter_con_id", *ACCOUNT]).where("read_dt between overlap_from and overlap_to")
            .groupBy("ub_meter_con_id", "a", "b", "overlap_from", "overlap_to")
            .agg(*[F.sum(F.when(F.col("holder") == F.col(side), F.col("consumption"))).cast(TOTAL).alias(f"{side}_usage")
                   for side in "ab"]))
    return used.select("ub_meter_con_id", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ACCOUNT],
                       "overlap_from", "overlap_to", "a_usage", "b_usage")


def final_bill_usage(tables: BillingTables) -> DataFrame:
    """Usage of each meter between its last read and the end of the day on which the account's water service closed.

    With a later read the usage up to it is spread evenly over the time between the two; without one the last read's own
    rate carries on. `closing_usage` is NULL, and `basis` UNKNOWN, where the read needed is missing or its consumption is
    missing or negative.
    """
    closed = (tables.service_rates.where(code_in(F.col("service_code"), WATER_PREFIXES)).groupBy(*ACCOUNT)
              .agg(F.max("rate_final_date").alias("covered_until"), F.count_if(F.col("rate_final_date").isNull()).alias("open"))
              .where("open = 0")
              .select(*ACCOUNT, "covered_until", F.date_add("covered_until", 1).cast("timestamp_ntz").alias("closing")))
    history = Window.partitionBy(*METER).orderBy("read_dt")
    reads = (current_reads(tables.meter_reads.join(closed, ACCOUNT, "left_semi")).select(*METER, "read_dt", "consumption")
             .withColumn("before", F.lag("read_dt").over(history))
             .withColumn("next", F.lead(F.struct("read_dt", "consumption")).over(history))
             .join(closed, ACCOUNT))
    last = reads.where("read_dt < closing and (next is null or next.read_dt >= closing)")
    between = F.col("next").isNotNull()
    used = F.when(between, F.col("next.consumption")).otherwise(F.col("consumption")).cast("double")
    span = F.when(between, _micros("read_dt", "next.read_dt")).otherwise(_micros("before", "read_dt"))
    rows = last.withColumn("closing_usage", F.when(used >= 0, used * _micros("read_dt", "closing") / span))
    basis = (F.when(F.col("closing_usage").isNull(), "UNKNOWN").when(between, "BETWEEN READS").otherwise("CARRIED FORWARD"))
    return rows.select(*METER, "covered_until", F.col("read_dt").alias("last_read_dt"),
                       F.col("next.read_dt").alias("next_read_dt"), "closing_usage", basis.alias("basis"))


def _micros(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double")
