"""A history of the sewer bills that every billing run extends.

The history is stored as changes: the folder `run_date=<date>` below it holds the bills that are new, changed or gone since
the runs before that date. A run writes no folder but its own, so repeating it leaves the history as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillbill.operators import links, usage
from rillbill.params import ReportParams
from rillbill.plans.report import ReportStages
from rillbill.sources.tables import BillingTables
from rillbill.streaming.store import path_exists

#: What tells a bill from all others of its run. The linked accounts follow from the address, so they are left out.
BILL = [c for c in links.CLASSIFIED_COLUMNS if c != "linked_wtr_accts"]
SHOWN = ["acct_num", "cycle", "serv_addr", "serv_code", "swr_only", "billing_type", "consumption"]


def bills_as_run(tables: BillingTables, params: ReportParams) -> DataFrame:
    """Each sewer rate's corrected consumption as the run of the billing date worked it out.

    Only reads that had been taken and posted before that date count.
    """
    date = F.lit(dt.datetime.combine(params.billing_date, dt.time())).cast("timestamp_ntz")
    known = tables.meter_reads.where((F.col("read_dt") < date) & (F.col("entered_at") < date))
    stages = ReportStages(tables, params)
    return stages.with_corrected_consumption(stages.unlinked, known, "consumption").select(*BILL, "consumption")


def _changes(spark: SparkSession, history_dir: str) -> DataFrame:
    schema = ", ".join(f"{c} {'int' if c == 'cycle' else 'string'}" for c in BILL)
    return (spark.read.schema(f"{schema}, consumption {usage.TOTAL}, billed boolean, run_date date")
            .parquet(history_dir))


def record_run(bills: DataFrame, history_dir: str, run_date: dt.date) -> None:
    """Add one run's bills to the history at `history_dir`, or put them in place of what that run recorded before.

    Record runs in order of their dates. If a run is repeated with other results, repeat those after it as well.
    """
    path = f"{history_dir.rstrip('/')}/run_date={run_date.isoformat()}"
    now = bills.select(*BILL, F.struct("consumption", F.lit(True).alias("billed")).alias("now"),
                       F.lit(None).cast(f"struct<consumption:{usage.TOTAL},billed:boolean>").alias("before"))
    if path_exists(bills.sparkSession, history_dir):
        earlier = (_changes(bills.sparkSession, history_dir).where(F.col("run_date") < F.lit(run_date)).groupBy(*BILL)
                   .agg(F.max_by(F.struct("consumption", "billed"), "run_date").alias("before")).where("before.billed"))
        now = now.unionByName(earlier.select(*BILL, F.lit(None).cast(now.schema["now"].dataType).alias("now"), "before"))
    changed = (now.groupBy(*BILL).agg(F.max("now").alias("now"), F.max("before").alias("before"))
               .where(~F.col("now").eqNullSafe(F.col("before"))))
    changed.select(*BILL, "now.consumption", F.col("now").isNotNull().alias("billed")).write.mode("overwrite").parquet(path)


def bill_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Which consumption applied to each bill from which run on, and up to which run."""
    runs = Window.partitionBy(*BILL).orderBy("run_date")
    return (_changes(spark, history_dir).withColumn("valid_to", F.lead("run_date").over(runs)).where("billed")
            .select(*SHOWN, F.col("run_date").alias("valid_from"), "valid_to"))
