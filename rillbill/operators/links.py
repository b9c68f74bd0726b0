"""Linking sewer accounts to the water accounts at their service address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.functions.classify import billing_type, unit_type
from rillbill.operators.services import ACCOUNT, all_present, water_accounts

LINK_COLUMNS = ["acct_num", "cycle", "st_category", "serv_addr", "city", "state", "zip", "serv_code",
                "solo", "swr_only", "linked_wtr_accts"]
CLASSIFIED_COLUMNS = ["acct_num", "cycle", "st_category", "serv_addr", "city", "state", "zip", "serv_code",
                      "unit_type", "solo", "swr_only", "billing_type", "linked_wtr_accts"]


def water_accounts_by_address(water: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct water accounts at each address, sorted, as an array and as a count.

    Built from the per-account water frame, whose aggregate is shared with the other consumers of the
    water rows; a hot address costs one list, never a fan-out, and the whole list is kept.
    """
    pairs = water_accounts(water, keys).where(all_present(keys)).select(*keys, "acct_num")
    return pairs.groupBy(*keys).agg(
        F.array_sort(F.collect_list("acct_num")).alias("linked_accts"),
        F.count(F.lit(1)).alias("n_accounts"),
    )


def sewer_water_links(sewer: DataFrame, water: DataFrame, keys: list[str]) -> DataFrame:
    """Each sewer row with its own water service flag and its linked water accounts; repeated rows stay repeated."""
    return with_linked_accounts(flagged_sewer_accounts(sewer, water, keys), water, keys)


def flagged_sewer_accounts(sewer: DataFrame, water: DataFrame, keys: list[str]) -> DataFrame:
    """Sewer rows with solo, the account's number when it also has a water row, and swr_only, 'Y' when it has none."""
    own = water_accounts(water, keys).select(*ACCOUNT).distinct().withColumn("has_water", F.lit(True))
    solo = F.when(F.col("has_water") & F.col("acct_num").isNotNull(), F.col("acct_num"))
    return (sewer.join(own, ACCOUNT, "left").withColumn("solo", solo)
            .withColumn("swr_only", F.when(F.col("solo").isNull(), F.lit("Y")).otherwise(F.lit("N")))
            .drop("has_water"))


def with_linked_accounts(rows: DataFrame, water: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with linked_wtr_accts: the account itself when solo, else the water accounts at the address, else NULL.

    The list of a large complex is long, so this comes after all steps that sort or shuffle the rows.
    """
    linked = (water_accounts_by_address(water, keys)
              .select(*keys, F.array_join("linked_accts", ", ").alias("at_address")))
    return (rows.join(linked, keys, "left")
            .withColumn("linked_wtr_accts", F.coalesce("solo", "at_address")).drop("at_address"))


def classified_sewer_accounts(links: DataFrame, keys: list[str]) -> DataFrame:
    """Links with unit type and billing type, one row per distinct reported row.

    The address match keys and the account pair (where the account number exists, so that unnumbered
    accounts still collapse) ride along for the later joins; all are functions of the reported row.
    """
    columns = [c for c in CLASSIFIED_COLUMNS if c in (*links.columns, "unit_type", "billing_type")]
    extra = [k for k in keys if k not in CLASSIFIED_COLUMNS]
    return (links
            .withColumn("unit_type", unit_type(F.col("st_category")))
            .withColumn("billing_type", billing_type(F.col("unit_type")))
            .select(*columns, *extra,
                    *[F.when(F.col("acct_num").isNotNull(), F.col(c)).alias(c) for c in ACCOUNT])
            .distinct())
