"""Loading the raw billing files into typed warehouse tables, with a report of what was read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillbill import sinks
from rillbill.operators.services import ACCOUNT
from rillbill.sources.schemas import KEY_COLUMNS
from rillbill.sources.tables import BillingTables, load_tables

LOAD_COLUMNS = ["table_name", "rows_read", "repeated_rows", "null_key_rows", "orphan_rows"]


def table_profile(name: str, df: DataFrame, parents: BillingTables) -> DataFrame:
    """One row for table `name`: rows read, repeated rows, rows with a NULL key and orphan rows.

    Rows are first grouped on all columns (NULLs compare equal) with their copy count, which merges
    map-side; the orphan test then joins distinct keys only.
    """
    keys = list(KEY_COLUMNS[name])
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if name == "lots":
        orphan = F.lit(False)
    elif name == "accounts":
        known = parents.lots.select("lot_no").distinct().withColumn("_known", F.lit(True))
        grouped = grouped.join(known, "lot_no", "left")
        orphan = F.col("lot_no").isNotNull() & F.col("_known").isNull()
    else:
        known = (parents.accounts.select("cust_no", "cust_sequence").distinct()
                 .withColumn("_known", F.lit(True)))
        grouped = grouped.join(known, ["cust_no", "cust_sequence"], "left")
        orphan = F.col("_known").isNull()
    copies = F.col("_copies")
    return grouped.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(null_key, copies).otherwise(0)), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(orphan, copies).otherwise(0)), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "repeated_rows", "null_key_rows", "orphan_rows")


def load_report(tables: BillingTables) -> DataFrame:
    frames = [table_profile(name, df, tables) for name, df in tables.as_dict().items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def billing_tables_load(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> DataFrame:
    """Read the five files with their declared schemas and write each unchanged
    as a typed Parquet table in `warehouse_dir`; a rerun rewrites each table whole. Returns the load report of what
    was read, which the written tables hold unchanged.

    A missing or mistyped column fails the load before anything is written.
    """
    tables = load_tables(spark, tables_dir)
    for name, df in tables.as_dict().items():
        sinks.write_replacing(df, f"{warehouse_dir.rstrip('/')}/{name}.parquet")
    return load_report(tables)


def load_catalog_tables(spark: SparkSession, tables_dir: str, database: str, buckets: int = 200) -> None:
    """Read the five files with their declared schemas and write them as catalog tables of `database`.

    Tables of accounts are bucketed and sorted by the account, so that joining or grouping them by account needs no
    shuffle. Use the same number of buckets for every load, and enough of them that one holds a few hundred megabytes of
    reads. A rerun replaces each table.
    """
    tables = load_tables(spark, tables_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in tables.as_dict().items():
        writer = df.write.mode("overwrite").format("parquet")
        if "cust_no" in df.columns:
            # One task for each bucket writes one file for it, instead of every task one for every bucket.
            writer = (df.repartition(buckets, *ACCOUNT).write.mode("overwrite").format("parquet")
                      .bucketBy(buckets, *ACCOUNT).sortBy(*ACCOUNT))
        writer.saveAsTable(f"{database}.{name}")


__all__ = ["LOAD_COLUMNS", "billing_tables_load", "load_catalog_tables", "load_report", "table_profile"]
