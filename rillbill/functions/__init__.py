"""Column expressions shared by the billing operators.

Each function takes and returns `pyspark.sql.Column` objects, so the expressions run inside the JVM and
whole-stage code generation; only Unicode composition needs a vectorized Python helper.
"""

from rillbill.functions.address import address_key, normalized_key, service_address
from rillbill.functions.classify import billing_type, is_active, code_in, unit_type
from rillbill.functions.keys import account_number

__all__ = [
    "account_number", "address_key", "normalized_key", "service_address",
    "billing_type", "is_active", "code_in", "unit_type",
]
