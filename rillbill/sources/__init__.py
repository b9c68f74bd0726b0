"""Readers for the five raw billing tables, with declared column types."""

from rillbill.sources.schemas import SCHEMAS, TABLE_NAMES
from rillbill.sources.tables import BillingTables, SchemaMismatch, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "BillingTables", "SchemaMismatch", "load_tables", "read_table"]
