"""Writing results as tables that a rerun replaces rather than appends to."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_replacing(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`.

    With `partition_by`, only the partitions present in `df` are replaced (dynamic partition overwrite),
    so rerunning one parameter set or one cycle leaves the others intact; without it the whole table is
    rewritten. Either way a rerun never appends.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_run(df: DataFrame, path: str, run_key: str) -> None:
    """Write one parameter set's rows as their own `run` partition, replacing an earlier run of it.

    The partition is written as a folder of its own, so that a run without rows replaces the earlier rows too.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/run={quote(run_key, safe='')}")


def write_parts(df: DataFrame, path: str, column: str, values: Iterable[int]) -> DataFrame:
    """Write the rows of each value of `column` as its own partition, replacing earlier ones, and read them back.

    Values without rows get an empty partition; partitions of other values stay as they are.
    """
    rows = df.checkpoint()
    for value in sorted(set(values)):
        part = rows.where(F.col(column) == value).drop(column)
        part.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.where(F.col(column).isin(sorted(set(values)))).select(*df.columns)


def read_run(spark, path: str, run_key: str) -> DataFrame:
    """Read back the rows one parameter set wrote with `write_run`."""
    return spark.read.parquet(f"{path.rstrip('/')}/run={quote(run_key, safe='')}")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the session's checkpoint folder, which all executors share."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or name an output folder")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_split_run(df: DataFrame, path: str, run_key: str, column: str) -> None:
    """Write one parameter set's rows as a table for each value of `column`, which replace those of an earlier run together.

    All of them lie in the run's own folder, which is replaced as a whole, so a table left without rows replaces its
    earlier rows too. The rows are worked out before anything is replaced.
    """
    df.checkpoint().write.mode("overwrite").partitionBy(column).parquet(f"{path.rstrip('/')}/run={quote(run_key, safe='')}")


def read_split_run(spark: SparkSession, path: str, run_key: str, schema: str, column: str) -> DataFrame:
    """The rows, with the given columns and `column`, that one parameter set wrote with `write_split_run`."""
    return spark.read.schema(f"{schema}, {column} string").parquet(f"{path.rstrip('/')}/run={quote(run_key, safe='')}")
