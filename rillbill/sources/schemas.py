"""Declared schemas of the raw billing tables.

An account is the pair (cust_no, cust_sequence): cust_no is a service location and cust_sequence counts
its successive occupants. Text is stored as entered, so every comparison folds it explicitly.
"""

from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("cust_no", T.LongType()),
    T.StructField("cust_sequence", T.IntegerType()),
    T.StructField("lot_no", T.LongType()),
    T.StructField("billing_cycle", T.IntegerType()),
    T.StructField("acct_status", T.StringType()),
])

SERVICE_RATES = T.StructType([
    T.StructField("cust_no", T.LongType()),
    T.StructField("cust_sequence", T.IntegerType()),
    T.StructField("service_code", T.StringType()),
    T.StructField("rate_final_date", T.DateType()),
])

LOTS = T.StructType([
    T.StructField("lot_no", T.LongType()),
    T.StructField("street_number", T.StringType()),
    T.StructField("street_directional", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("misc_2", T.StringType()),
    T.StructField("misc_16", T.StringType()),
])

WINTER_AVERAGES = T.StructType([
    T.StructField("cust_no", T.LongType()),
    T.StructField("cust_sequence", T.IntegerType()),
    T.StructField("winter_average", T.DecimalType(18, 2)),
    T.StructField("effective_date", T.DateType()),
])

METER_READS = T.StructType([
    T.StructField("cust_no", T.LongType()),
    T.StructField("cust_sequence", T.IntegerType()),
    T.StructField("ub_meter_con_id", T.LongType()),
    T.StructField("read_dt", T.TimestampNTZType()),
    T.StructField("reading_period", T.IntegerType()),
    T.StructField("reading_year", T.IntegerType()),
    T.StructField("consumption", T.DecimalType(18, 2)),
    T.StructField("meter_reading", T.LongType()),
    T.StructField("read_type", T.StringType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("entered_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "service_rates": SERVICE_RATES,
    "lots": LOTS,
    "winter_averages": WINTER_AVERAGES,
    "meter_reads": METER_READS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Key columns of each table: a row whose key is NULL cannot be attached to an account or a lot.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": ("cust_no", "cust_sequence"),
    "service_rates": ("cust_no", "cust_sequence"),
    "lots": ("lot_no",),
    "winter_averages": ("cust_no", "cust_sequence"),
    "meter_reads": ("cust_no", "cust_sequence"),
}
