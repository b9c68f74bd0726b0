"""Latest reads, per-address monthly flow and the sewer-only report, kept current as reads arrive.

State is the table of each water account's latest reads itself: a newer read replaces an account's rows,
a read tying the latest instant adds its distinct values, an older one changes nothing. The table is
bucketed by address, so one batch rewrites the latest reads and the address totals of only the
addresses its reads touch, and the report rows of those addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillbill.functions.classify import MONTHLY_FLOW, WINTER_AVERAGE
from rillbill.operators import services, usage
from rillbill.operators.services import ACCOUNT
from rillbill.params import ReportParams
from rillbill.plans.report import REPORT_COLUMNS, ReportStages
from rillbill.sources.tables import load_tables
from rillbill.streaming.source import read_meter_stream, run_to_end
from rillbill.streaming.store import BUCKET, BucketStore, bucket_of

LATEST_SCHEMA = T.StructType([
    T.StructField("cust_no", T.LongType()),
    T.StructField("cust_sequence", T.IntegerType()),
    T.StructField("acct_num", T.StringType()),
    T.StructField("consumption", T.DecimalType(18, 2)),
    T.StructField("reading_period", T.IntegerType()),
    T.StructField("reading_year", T.IntegerType()),
    T.StructField("read_dt", T.TimestampNTZType()),
    T.StructField("serv_addr", T.StringType()),
    T.StructField("addr_key", T.StringType()),
])

TOTALS_SCHEMA = T.StructType([
    T.StructField("addr_key", T.StringType()),
    T.StructField("monthly_total", T.DecimalType(38, 2)),
    T.StructField("n_accounts", T.LongType()),
])

LATEST_COLUMNS = ["acct_num", "consumption", "reading_period", "reading_year", "read_dt", "serv_addr"]
DEFAULT_BUCKETS = 64


class LatestReadsJob:
    """Maintains the latest-reads table, and optionally the address totals and the report, under `output_dir`.

    output_dir/latest: each water account's latest reads.
    output_dir/address_flow: per-address monthly flow totals.
    output_dir/report: the sewer-only report (when `with_report`).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, output_dir: str,
                 params: ReportParams = ReportParams(), n_buckets: int = DEFAULT_BUCKETS,
                 with_report: bool = False):
        self.spark = spark
        self.params = params
        self.n_buckets = n_buckets
        self.tables = load_tables(spark, tables_dir)
        out = output_dir.rstrip("/")
        self.latest = BucketStore(spark, f"{out}/latest", LATEST_SCHEMA, n_buckets)
        self.totals = BucketStore(spark, f"{out}/address_flow", TOTALS_SCHEMA, n_buckets)
        self.with_report = with_report
        report_schema = T.StructType(
            [f for f in self._report_frame(empty=True).schema.fields if f.name != BUCKET])
        self.report = BucketStore(spark, f"{out}/report", report_schema, n_buckets)
        water = services.water_services(self.tables, params.cycles)
        # The water accounts, the report rows and the winter totals depend on static tables only: they are
        # fixed once per run and reused by every batch.
        self.accounts = services.water_accounts(water, ["addr_key"]).checkpoint()
        self._static = None

    def _bucket(self, key: str = "addr_key") -> F.Column:
        return bucket_of(F.col(key), self.n_buckets)

    def _static_parts(self) -> tuple[DataFrame, DataFrame]:
        """Sewer-only report rows without consumption, and the per-address winter totals."""
        if self._static is None:
            stages = ReportStages(self.tables, self.params)
            rows = (stages.classified.where(F.col("swr_only") == "Y")
                    .withColumn(BUCKET, self._bucket()).checkpoint())
            winter = (usage.address_winter_total(stages.water, self.tables.winter_averages, ["addr_key"])
                      .select("addr_key", F.lit(WINTER_AVERAGE).alias("billing_type"),
                              F.col("winter_total").alias("address_total")).checkpoint())
            self._static = (rows, winter)
        return self._static

    def _report_frame(self, empty: bool = False, flow: DataFrame | None = None,
                      buckets: DataFrame | None = None) -> DataFrame:
        """Sewer-only report rows with the given flow totals (faithful rules), carrying addr_key's bucket."""
        if empty:
            rows = ReportStages(self.tables, self.params).classified
            return rows.select(*REPORT_COLUMNS[:-1], F.lit(None).cast(usage.TOTAL).alias("consumption"),
                               F.lit(0).alias(BUCKET)).limit(0)
        rows, winter = self._static_parts()
        if buckets is not None:
            rows = rows.join(F.broadcast(buckets), BUCKET, "left_semi")
        flows = flow.select("addr_key", F.lit(MONTHLY_FLOW).alias("billing_type"),
                            F.col("monthly_total").alias("address_total"))
        joined = rows.join(winter.unionByName(flows), ["addr_key", "billing_type"], "left")
        return joined.select(*REPORT_COLUMNS[:-1], F.col("address_total").cast(usage.TOTAL).alias("consumption"),
                             BUCKET)

    def initialize(self) -> None:
        """Write the report as it stands before any read arrives, unless an earlier run already did."""
        if self.with_report and not self.report.exists():
            self.report.overwrite_buckets(self._report_frame(flow=self.totals.read()))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (usage.account_latest_reads(batch)
                      .join(self.accounts.select(*ACCOUNT, "acct_num", "serv_addr", "addr_key"), ACCOUNT)
                      .withColumn(BUCKET, self._bucket()))
        touched = candidates.select(BUCKET).distinct().checkpoint()
        current = self.latest.read_buckets(touched)
        merged = usage.latest_account_rows(current.unionByName(candidates), [f.name for f in LATEST_SCHEMA.fields] + [BUCKET])
        state = self.latest.overwrite_buckets(merged)
        per_account = state.groupBy(*ACCOUNT, BUCKET).agg(F.sum("consumption").alias("latest_sum"))
        totals = (per_account.join(self.accounts.select(*ACCOUNT, "addr_key", "n_rates"), ACCOUNT)
                  .where(F.col("addr_key").isNotNull())
                  .groupBy("addr_key", BUCKET)
                  .agg(F.sum(F.col("latest_sum") * F.col("n_rates")).cast(usage.TOTAL).alias("monthly_total"),
                       F.count(F.lit(1)).alias("n_accounts")))
        totals = self.totals.overwrite_buckets(totals)
        if self.with_report:
            self.report.overwrite_buckets(self._report_frame(flow=totals.drop(BUCKET), buckets=touched))

    def run(self, landing_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
        """Process every read file in `landing_dir` not yet committed, one micro-batch per file group."""
        self.initialize()
        stream = read_meter_stream(self.spark, landing_dir, files_per_batch)
        run_to_end(stream.writeStream.foreachBatch(self.process_batch), checkpoint_dir)


def latest_read_stream(spark: SparkSession, tables_dir: str, landing_dir: str, output_dir: str,
                       checkpoint_dir: str, cycles=ReportParams().cycles, files_per_batch: int | None = 1,
                       n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Each water account's latest meter reads over every read that has arrived."""
    job = LatestReadsJob(spark, tables_dir, output_dir, ReportParams(cycles=cycles), n_buckets)
    job.run(landing_dir, checkpoint_dir, files_per_batch)
    return job.latest.read().select(*LATEST_COLUMNS)


def address_flow_stream(spark: SparkSession, tables_dir: str, landing_dir: str, output_dir: str,
                        checkpoint_dir: str, cycles=ReportParams().cycles, files_per_batch: int | None = 1,
                        n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per-address monthly flow totals of the report over every read that has arrived."""
    job = LatestReadsJob(spark, tables_dir, output_dir, ReportParams(cycles=cycles), n_buckets)
    job.run(landing_dir, checkpoint_dir, files_per_batch)
    return job.totals.read()


def sewer_only_report_incremental(spark: SparkSession, tables_dir: str, landing_dir: str, output_dir: str,
                                  checkpoint_dir: str, params: ReportParams = ReportParams(),
                                  files_per_batch: int | None = 1, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The sewer-only report over every read that has arrived, updated address by address."""
    job = LatestReadsJob(spark, tables_dir, output_dir, params, n_buckets, with_report=True)
    job.run(landing_dir, checkpoint_dir, files_per_batch)
    return job.report.read().select(*REPORT_COLUMNS)
