"""Water and sewer billing analytics on Spark DataFrames.

The package links each sewer account to the water accounts at its service address, finds the accounts
that have sewer service only, classifies premises as residential or non-residential and works out the
consumption to bill them on, from winter averages or the latest meter reads. Around that report it
offers data-quality audits, consumption analytics, address reconciliation, approximate summaries,
learned estimators and streaming jobs that keep the report current as meter reads arrive.

Every operator is a function from DataFrames to a DataFrame built from native Spark expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and keeps the work inside whole-stage
code generation.
"""

from rillbill.params import ReportParams

__all__ = ["ReportParams"]
