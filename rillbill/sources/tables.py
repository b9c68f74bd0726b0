"""Loading the billing tables as typed DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rillbill.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table `name` in declared order, failing on a missing or mistyped one.

    Only the Parquet footers are consulted, so the check costs no scan.
    """
    declared = SCHEMAS[name]
    found = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        got = found.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got.dataType != field.dataType:
            problems.append(f"column {field.name} is {got.dataType.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


#: Marks a place as a database of the catalog rather than a folder, as in `catalog:billing`.
CATALOG = "catalog:"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one billing table with its declared schema.

    `tables_dir` is a folder, whose file `<name>.parquet` is read, or `catalog:` and the name of a database in the
    session's catalog, whose table `<name>` is read with the buckets and statistics that the catalog knows.
    """
    if tables_dir.startswith(CATALOG):
        return check_schema(spark.table(f"{tables_dir[len(CATALOG):]}.{name}"), name)
    return check_schema(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), name)


@dataclass(frozen=True)
class BillingTables:
    """The five raw billing tables."""

    accounts: DataFrame
    service_rates: DataFrame
    lots: DataFrame
    winter_averages: DataFrame
    meter_reads: DataFrame

    def replace(self, **frames: DataFrame) -> "BillingTables":
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(frames)
        return BillingTables(**values)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SCHEMAS}


def load_tables(spark: SparkSession, tables_dir: str) -> BillingTables:
    """Read all five billing tables from a folder or a `catalog:` database."""
    return BillingTables(**{name: read_table(spark, tables_dir, name) for name in SCHEMAS})


def tables_from_frames(**frames: DataFrame) -> BillingTables:
    """Build the bundle from DataFrames already in memory, checking their schemas."""
    return BillingTables(**{name: check_schema(frames[name], name) for name in SCHEMAS})
