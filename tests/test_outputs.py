"""Output tables: reruns replace instead of appending, loads check declared types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillbill import jobs
from rillbill.sources.schemas import SCHEMAS
from rillbill.sources.tables import SchemaMismatch, read_table
from tests.golden import golden_rows


def write_golden(spark, root):
    rows = golden_rows()
    for name in SCHEMAS:
        spark.createDataFrame(rows[name], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_report_rerun_replaces_its_own_run_only(spark, scratch):
    tables = write_golden(spark, f"{scratch}/tables")
    out = f"{scratch}/report"
    first = jobs.sewer_only_report(spark, tables, output=out).count()
    assert jobs.sewer_only_report(spark, tables, output=out).count() == first
    jobs.sewer_only_report(spark, tables, cycles=(4,), output=out)
    runs = {r.run for r in spark.read.parquet(out).select("run").distinct().collect()}
    assert len(runs) == 2
    assert spark.read.parquet(out).count() == first + jobs.sewer_only_report(spark, tables, cycles=(4,)).count()


def test_per_cycle_rerun_replaces_only_its_partition(spark, scratch):
    tables = write_golden(spark, f"{scratch}/tables")
    out = f"{scratch}/per_cycle"
    jobs.sewer_only_report_per_cycle(spark, tables, run_cycles=(4, 5), output=out).count()
    before = {r.run_cycle: r["count"] for r in spark.read.parquet(out).groupBy("run_cycle").count().collect()}
    jobs.sewer_only_report_per_cycle(spark, tables, run_cycles=(5,), output=out).count()
    after = {r.run_cycle: r["count"] for r in spark.read.parquet(out).groupBy("run_cycle").count().collect()}
    assert before == after and set(after) == {4, 5}


def without_sewer_rates(spark, tables, root):
    """The same tables with no sewer service, so that the report has no rows."""
    for name in SCHEMAS:
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        if name == "service_rates":
            rows = rows.where("upper(service_code) not like 'S%'")
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_rerun_without_rows_replaces_earlier_rows(spark, scratch):
    tables = write_golden(spark, f"{scratch}/tables")
    none = without_sewer_rates(spark, tables, f"{scratch}/none")
    assert jobs.sewer_only_report(spark, tables, cycles=(4, 5, 6), output=f"{scratch}/report").count() == 9
    assert jobs.sewer_only_report(spark, none, cycles=(6, 5, 4), output=f"{scratch}/report").count() == 0
    assert spark.read.parquet(f"{scratch}/report").count() == 0
    both = jobs.sewer_only_report_per_cycle(spark, tables, run_cycles=(4, 5), output=f"{scratch}/cycles")
    kept = both.where("run_cycle = 4").count()
    assert both.columns[0] == "run_cycle" and both.where("run_cycle = 5").count() > 0
    assert jobs.sewer_only_report_per_cycle(spark, none, run_cycles=(5,), output=f"{scratch}/cycles").count() == 0
    assert spark.read.parquet(f"{scratch}/cycles").count() == kept


def test_a_killed_first_write_is_no_table(spark, scratch):
    from rillbill.streaming.store import BucketStore
    store = BucketStore(spark, f"{scratch}/state", spark.range(1).schema, 4)
    rows = spark.range(3).selectExpr("id", "cast(id % 2 as int) as bucket")
    # Files without the marker are what a killed write leaves.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("bucket").parquet(store.path)
    assert not store.exists() and store.read().count() == 0
    store.overwrite_buckets(rows)
    assert store.exists() and store.read().count() == 3


def test_load_fails_on_a_mistyped_column(spark, scratch):
    tables = write_golden(spark, f"{scratch}/tables")
    bad = spark.read.parquet(f"{tables}/accounts.parquet").withColumn("billing_cycle", F.col("billing_cycle").cast("string"))
    bad.write.parquet(f"{scratch}/bad/accounts.parquet")
    with pytest.raises(SchemaMismatch, match="billing_cycle"):
        read_table(spark, f"{scratch}/bad", "accounts")
    spark.read.parquet(f"{tables}/lots.parquet").drop("misc_16").write.parquet(f"{scratch}/bad/lots.parquet")
    with pytest.raises(SchemaMismatch, match="missing column misc_16"):
        read_table(spark, f"{scratch}/bad", "lots")


def test_load_writes_typed_tables_and_reports(spark, scratch):
    tables = write_golden(spark, f"{scratch}/tables")
    report = {r.table_name: r for r in jobs.billing_tables_load(spark, tables, f"{scratch}/wh").collect()}
    assert report["service_rates"].repeated_rows == 1  # the doubled SW1 rate of account 1
    assert report["lots"].orphan_rows == 0
    jobs.billing_tables_load(spark, tables, f"{scratch}/wh").collect()
    assert spark.read.parquet(f"{scratch}/wh/accounts.parquet").count() == report["accounts"].rows_read


def test_validation_writes_clean_and_quarantine_tables(spark, scratch):
    tables = write_golden(spark, f"{scratch}/tables")
    for _ in range(2):
        jobs.meter_read_validation(spark, tables, f"{scratch}/clean", f"{scratch}/quarantine").collect()
    clean = spark.read.parquet(f"{scratch}/clean")
    assert clean.count() == spark.read.parquet(f"{tables}/meter_reads.parquet").distinct().count()


def test_command_line_writes_a_job(spark, scratch):
    from rillbill.__main__ import main
    tables = write_golden(spark, f"{scratch}/tables")
    main(["cycle_summary", "--tables", tables, "--output", f"{scratch}/summary", "--cycles", "4,5,6",
          "--billing-date", "09/01/2024"])
    assert {r.cycle for r in spark.read.parquet(f"{scratch}/summary").collect()} == {4, 5, 6}
    main(["sewer_only_report", "--tables", tables, "--output", f"{scratch}/report"])
    assert spark.read.parquet(f"{scratch}/report").count() == 9
