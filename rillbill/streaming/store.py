"""Keyed result tables that a micro-batch updates in place, bucket by bucket.

A table is Parquet partitioned by `bucket`, a hash of its key. A batch reads only the buckets its rows
touch, merges them with its rows and overwrites just those buckets (dynamic partition overwrite), so the
cost of a batch follows its size rather than the table's. Merges are idempotent: replaying a batch after a
failure rewrites the same buckets with the same rows, even if the failure fell between two buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def mark_committed(spark: SparkSession, path: str) -> None:
    """Leave the marker of a committed write, which Spark leaves out when it overwrites single partitions."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition batch_id of `path`, replacing it if the batch is replayed."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def bucket_of(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


class BucketStore:
    """A bucketed Parquet table at `path` with schema `schema` (without the bucket column)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, n_buckets: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.n_buckets = n_buckets

    def exists(self) -> bool:
        """Whether a first write was committed; what a killed one left behind doesn't count."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """The whole table, without the bucket column."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self._full_schema()).parquet(self.path).drop(BUCKET)

    def _full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BUCKET, T.IntegerType())])

    def read_buckets(self, buckets: DataFrame) -> DataFrame:
        """Rows of the buckets listed in `buckets` (one column `bucket`), with the bucket column."""
        if not self.exists():
            return self.spark.createDataFrame([], self._full_schema())
        current = self.spark.read.schema(self._full_schema()).parquet(self.path)
        return current.join(F.broadcast(buckets), BUCKET, "left_semi")

    def overwrite_buckets(self, rows: DataFrame) -> DataFrame:
        """Replace every bucket present in `rows` (which carry the bucket column) by those rows.

        The rows are checkpointed first, because they are usually derived from the buckets they replace.
        """
        stable = rows.select(*[f.name for f in self.schema.fields], BUCKET).checkpoint()
        (stable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))
        mark_committed(self.spark, self.path)
        return stable
