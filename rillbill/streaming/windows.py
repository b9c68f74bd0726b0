"""Monthly consumption per billing cycle from the read stream, each month closed after a lateness allowance.

Reads are joined to the static accounts for their cycle and aggregated by calendar month of the read
time. The watermark trails the newest read month by the allowance; once it passes a month, that month's
totals are final and are appended to the output exactly once (file sink with its own commit log). Reads
arriving after their month closed are dropped by the watermark, as the allowance intends. Spark judges
lateness against the watermark of the batch before, so a read arriving in the very batch that closes
its month still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillbill.operators.services import ACCOUNT
from rillbill.sources.tables import read_table
from rillbill.streaming.source import read_meter_stream, run_to_end

DEFAULT_ALLOWANCE = "200 days"


def monthly_usage_windows(reads: DataFrame, accounts: DataFrame, allowance: str = DEFAULT_ALLOWANCE) -> DataFrame:
    cycles = accounts.where(F.col("billing_cycle").isNotNull()).select(*ACCOUNT, "billing_cycle")
    month = F.date_trunc("month", F.col("read_dt")).cast("timestamp")
    return (reads.where(F.col("read_dt").isNotNull()).join(cycles, ACCOUNT)
            .withColumn("month_start", month)
            .withWatermark("month_start", allowance)
            .groupBy("month_start", "billing_cycle")
            .agg(F.sum("consumption").cast("decimal(38,2)").alias("total"),
                 F.count(F.lit(1)).alias("n_reads"),
                 F.approx_count_distinct(F.struct(*ACCOUNT)).alias("approx_accounts"))
            .select(F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                    "billing_cycle", "total", "n_reads", "approx_accounts"))


def monthly_usage_windows_stream(spark: SparkSession, tables_dir: str, landing_dir: str, output_dir: str,
                                 checkpoint_dir: str, allowance: str = DEFAULT_ALLOWANCE,
                                 files_per_batch: int | None = 1) -> DataFrame:
    """Closed monthly totals per billing cycle over every read file that arrived."""
    out = f"{output_dir.rstrip('/')}/monthly_usage"
    rows = monthly_usage_windows(read_meter_stream(spark, landing_dir, files_per_batch),
                                 read_table(spark, tables_dir, "accounts"), allowance)
    run_to_end(rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint_dir)
    return spark.read.parquet(out)
