"""Rate codes that an account probably lacks, judged by the codes that similar accounts hold."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.operators import services
from rillbill.operators.services import ACCOUNT
from rillbill.sources.tables import BillingTables

LEAST_SUPPORT = 0.01
LEAST_SHARE = 0.8


def open_codes(tables: BillingTables) -> DataFrame:
    """The sorted open rate codes of each active account that has any, without regard to case and outer spaces."""
    code = F.upper(F.trim("service_code"))
    rates = tables.service_rates.where(F.col("rate_final_date").isNull() & (code != "")).select(*ACCOUNT, code.alias("code"))
    active = services.active_accounts(tables.accounts, None).select(*ACCOUNT).distinct()
    return rates.join(active, ACCOUNT).groupBy(*ACCOUNT).agg(F.array_sort(F.collect_set("code")).alias("codes"))


def expected_codes(accounts: DataFrame, least_support: float, least_share: float) -> DataFrame:
    """`codes`, `missing_code` and `expected_share`: a common set of codes and what most of its holders also have.

    Sets of codes that occur together are found by frequent pattern growth. A set counts as common when at least
    `least_support` of all accounts hold it.
    """
    total = accounts.count()
    if not total:
        return accounts.sparkSession.createDataFrame([], "codes array<string>, missing_code string, expected_share double")
    least = least_support * least_share * (1 - 1e-9)
    sets = (FPGrowth(itemsCol="codes", minSupport=least, minConfidence=1.0).fit(accounts).freqItemsets
            .select(F.array_sort("items").alias("codes"), F.col("freq").alias("holders")).checkpoint())
    common = sets.where(F.col("holders") / total >= least_support)
    larger = (sets.where(F.size("codes") > 1).select(F.explode("codes").alias("missing_code"), "codes", F.col("holders").alias("both"))
              .withColumn("codes", F.array_remove("codes", F.col("missing_code"))))
    share = F.col("both") / F.col("holders")
    return common.join(larger, "codes").where(share >= least_share).select("codes", "missing_code", share.alias("expected_share"))


def missing_rate_codes(tables: BillingTables, least_support: float = LEAST_SUPPORT,
                       least_share: float = LEAST_SHARE) -> DataFrame:
    """Codes that an active account lacks although nearly all accounts with some of its other codes have them.

    Accounts with equal codes are judged once. `evidence` is the set of codes with the largest share of holders that have
    the missing one.
    """
    accounts = open_codes(tables).checkpoint()
    rules = expected_codes(accounts, least_support, least_share).select(
        F.col("codes")[0].alias("code"), F.col("codes").alias("evidence"), "missing_code", "expected_share")
    kinds = accounts.select("codes").distinct()
    lacking = (kinds.select("codes", F.explode("codes").alias("code")).join(rules, "code")
               .where((F.size(F.array_except("evidence", "codes")) == 0) & ~F.array_contains("codes", F.col("missing_code")))
               .groupBy("codes", "missing_code").agg(F.max(F.struct("expected_share", "evidence")).alias("best")))
    return accounts.join(lacking, "codes").select(*ACCOUNT, "missing_code", "best.expected_share", "best.evidence")
