"""Merging arriving meter reads into a read-history table.

The merge key is (cust_no, cust_sequence, ub_meter_con_id, read_dt). For each key the table holds the row
posted last; among rows posted at the same instant, the greatest consumption (NULL lowest), then the
greatest register value. Taking a maximum under one total order is associative, commutative and
idempotent, so the table does not depend on batch sizes, replays or restarts. Rows without a read time
go to a reject table, one partition per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillbill.sources.schemas import METER_READS
from rillbill.streaming.source import read_meter_stream, run_to_end
from rillbill.streaming.store import BUCKET, BucketStore, bucket_of, path_exists, write_batch_partition

MERGE_KEY = ["cust_no", "cust_sequence", "ub_meter_con_id", "read_dt"]
# Preference order among rows of one key; the remaining columns only make the choice deterministic.
PREFERENCE = ["entered_at", "consumption", "meter_reading", "reading_period", "reading_year", "read_type", "remarks"]
DEFAULT_BUCKETS = 64


def best_per_key(rows: DataFrame) -> DataFrame:
    """The preferred row of each merge key, as one aggregate that merges map-side."""
    best = F.max(F.struct(*PREFERENCE)).alias("best")
    return rows.groupBy(*MERGE_KEY).agg(best).select(*MERGE_KEY, *[F.col(f"best.{c}").alias(c) for c in PREFERENCE])


class MeterHistoryUpsert:
    def __init__(self, spark: SparkSession, output_dir: str, n_buckets: int = DEFAULT_BUCKETS):
        out = output_dir.rstrip("/")
        self.spark = spark
        self.n_buckets = n_buckets
        self.history = BucketStore(spark, f"{out}/history", METER_READS, n_buckets)
        self.rejects_path = f"{out}/rejects"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.where(F.col("read_dt").isNull()), self.rejects_path, batch_id)
        key = F.struct(*MERGE_KEY)
        arriving = best_per_key(batch.where(F.col("read_dt").isNotNull())).withColumn(
            BUCKET, bucket_of(key, self.n_buckets))
        touched = arriving.select(BUCKET).distinct().checkpoint()
        current = self.history.read_buckets(touched)
        merged = best_per_key(current.drop(BUCKET).unionByName(arriving.drop(BUCKET)))
        self.history.overwrite_buckets(merged.withColumn(BUCKET, bucket_of(key, self.n_buckets)))

    def rejects(self) -> DataFrame:
        if not path_exists(self.spark, self.rejects_path):
            return self.spark.createDataFrame([], METER_READS)
        return self.spark.read.parquet(self.rejects_path).drop("batch_id")


def meter_history_upsert(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = 1, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The read-history table after merging every read file that arrived."""
    job = MeterHistoryUpsert(spark, output_dir, n_buckets)
    stream = read_meter_stream(spark, landing_dir, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(job.process_batch), checkpoint_dir)
    return job.history.read().select(*[f.name for f in METER_READS.fields])
