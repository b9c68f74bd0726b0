"""Counting reads that arrive after a newer read of the same meter was already posted.

For each meter and account the job keeps the latest posting time seen, the greatest read time among the meter's
rows posted before it and at it, and the late reads counted so far. That is enough to judge every newly arriving
row exactly when rows arrive in posting order. Each micro-batch writes this table anew, which is short beside the
reads, and leaves the one it started from in place, so a replayed batch starts from the same table as the first time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillbill.operators.services import ACCOUNT
from rillbill.streaming.source import read_meter_stream, run_to_end
from rillbill.streaming.store import path_exists

EPOCH = dt.datetime(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000.0
#: Stands for a posting time before all others.
EARLIEST = -2 ** 62
STATE_SCHEMA = ("ub_meter_con_id long, cust_no long, cust_sequence int, n_late long, max_lag long, "
                "last_posted long, read_before long, read_at long, batch_id long")


def micros(col: str) -> F.Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(col))


def judged(state: DataFrame, reads: DataFrame) -> DataFrame:
    """The state after `reads` have arrived, without its batch number.

    What the state knows of earlier rows stands among the new ones as two rows: the greatest earlier read time, and the
    one at the latest posting. One window over each meter then finds the greatest read time posted before each row.
    """
    keys = ["ub_meter_con_id", *ACCOUNT]
    none = F.lit(None).cast("long")
    new = reads.select(*keys, micros("entered_at").alias("posted"), micros("read_dt").alias("read"),
                       none.alias("n_late"), none.alias("max_lag"))
    before = state.select(*keys, F.lit(EARLIEST).alias("posted"), F.col("read_before").alias("read"),
                          F.lit(0).cast("long").alias("n_late"), none.alias("max_lag"))
    latest = state.select(*keys, F.col("last_posted").alias("posted"), F.col("read_at").alias("read"), "n_late", "max_lag")
    earlier = Window.partitionBy("ub_meter_con_id").orderBy("posted").rangeBetween(Window.unboundedPreceding, -1)
    rows = new.unionByName(before).unionByName(latest).withColumn("newest_before", F.max("read").over(earlier))
    late = F.col("n_late").isNull() & (F.col("newest_before") > F.col("read"))
    return (rows.groupBy(*keys)
            .agg(F.sum(F.coalesce("n_late", F.when(late, 1).otherwise(0))).alias("n_late"),
                 F.max(F.coalesce("max_lag", F.when(late, F.col("posted") - F.col("read")))).alias("max_lag"),
                 F.max(F.struct("posted", "newest_before", "read")).alias("last"))
            .select(*keys, "n_late", "max_lag", F.col("last.posted").alias("last_posted"),
                    F.col("last.newest_before").alias("read_before"), F.col("last.read").alias("read_at")))


class LateReadsJob:
    """Keeps the late reads of every meter and account under `output_dir`, in two tables that batches write in turn."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.path = f"{output_dir.rstrip('/')}/late_reads"

    def _table(self, batch_id: int) -> str:
        return f"{self.path}/{'even' if batch_id % 2 == 0 else 'odd'}"

    def _read(self, batch_id: int) -> DataFrame:
        if not path_exists(self.spark, f"{self._table(batch_id)}/_SUCCESS"):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self._table(batch_id))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        before = self._read(batch_id - 1).where(F.col("batch_id") == batch_id - 1)
        (judged(before, batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(self._table(batch_id)))

    def totals(self) -> DataFrame:
        """Per account with late reads, their number and the greatest posting lag in days."""
        state = self._read(0).unionByName(self._read(1))
        newest = state.agg(F.max("batch_id")).first()[0]
        return (state.where((F.col("batch_id") == F.lit(newest)) & (F.col("n_late") > 0)).groupBy(*ACCOUNT)
                .agg(F.sum("n_late").alias("n_late"), (F.max("max_lag") / MICROS_PER_DAY).alias("max_lag_days")))


def late_read_counts_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                            files_per_batch: int | None = 1) -> DataFrame:
    """Per account, the reads posted after a newer read of the same meter, over every read that arrived."""
    job = LateReadsJob(spark, output_dir)
    stream = read_meter_stream(spark, landing_dir, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(job.process_batch), checkpoint_dir)
    return job.totals()
