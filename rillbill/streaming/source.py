"""The meter-read stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillbill.sources.schemas import METER_READS


def read_meter_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Meter-read files in `landing_dir` as a stream with the declared schema, oldest files first."""
    reader = spark.readStream.schema(METER_READS).format("parquet")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(landing_dir)


def run_to_end(writer, checkpoint_dir: str, timeout_sec: float | None = None) -> None:
    """Start a stream writer that processes everything available in batches, then stops."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination(timeout_sec)
    if query.exception() is not None:
        raise query.exception()
