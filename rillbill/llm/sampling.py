"""Repeatable samples of about a given size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = 1_000_000


def about(most: int, total: int, key: str) -> Column:
    """True for about `most` of `total` rows, chosen by a hash of the column `key`."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)) < F.lit(PARTS * most / max(total, 1))
