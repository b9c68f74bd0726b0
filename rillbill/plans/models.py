"""Learned estimates and scores built on Spark ML and DataFrame aggregates.

Features are aggregates of the read history computed per account or per lot (partial aggregates that merge
map-side), so a model sees one row per account or lot, never the raw reads. Training and scoring are
distributed; only a model's few coefficients reach the driver.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillbill.functions.classify import NON_RESIDENTIAL, RESIDENTIAL, is_active, unit_type
from rillbill.functions.keys import account_number
from rillbill.operators import services, usage
from rillbill.operators.services import ACCOUNT
from rillbill.params import ReportParams
from rillbill.plans.consumption import monthly_totals
from rillbill.plans.report import REPORT_COLUMNS
from rillbill.sources.tables import BillingTables

WINTER_MONTHS = (12, 1, 2, 3)
SUMMER_MONTHS = (6, 7, 8, 9)
MIN_MONTHS = 12


def holdout_flag(key_cols: list[str], fraction: float, seed: int) -> F.Column:
    """A reproducible random split by key: true for about `fraction` of keys, whatever the partitioning."""
    unit = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return unit < F.lit(float(fraction))


# Premises classification.

LOT_FEATURES = ["log_level", "log_season", "variation", "log_meters", "log_accounts"]


def lot_features(tables: BillingTables) -> DataFrame:
    """Per lot: consumption level, summer-to-winter ratio, month-to-month variation and meter count.

    Built from each account's calendar-month totals, summed over the lot's accounts per month; lots whose
    accounts have fewer than twelve months with reads get no features.
    """
    monthly = (monthly_totals(tables.meter_reads)
               .join(tables.accounts.select(*ACCOUNT, "lot_no").where(F.col("lot_no").isNotNull()), ACCOUNT))
    per_month = (monthly.groupBy("lot_no", "year", "month")
                 .agg(F.sum("total").cast("double").alias("total"), F.sum("n_meters").alias("meters"),
                      F.count_distinct(*ACCOUNT).alias("accounts")))
    t = F.greatest(F.coalesce(F.col("total"), F.lit(0.0)), F.lit(0.0))
    per_lot = per_month.groupBy("lot_no").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg(t).alias("level"),
        F.avg(F.when(F.col("month").isin(*SUMMER_MONTHS), t)).alias("summer"),
        F.avg(F.when(F.col("month").isin(*WINTER_MONTHS), t)).alias("winter"),
        F.stddev_pop(t).alias("spread"),
        F.max("meters").alias("meters"),
        F.max("accounts").alias("accounts"))
    return per_lot.where(F.col("n_months") >= MIN_MONTHS).select(
        "lot_no", "n_months",
        F.log1p("level").alias("log_level"),
        (F.log1p(F.coalesce("summer", "level")) - F.log1p(F.coalesce("winter", "level"))).alias("log_season"),
        F.coalesce(F.try_divide(F.col("spread"), F.col("level")), F.lit(0.0)).alias("variation"),
        F.log1p("meters").alias("log_meters"),
        F.log1p("accounts").alias("log_accounts"))


def labelled_lots(tables: BillingTables) -> DataFrame:
    """Lots with their features and, where the category gives one, the unit type as label (1 = residential)."""
    types = tables.lots.select("lot_no", unit_type(F.col("misc_2")).alias("unit_type"))
    return (lot_features(tables).join(types, "lot_no")
            .withColumn("label", F.when(F.col("unit_type") == RESIDENTIAL, 1.0)
                        .when(F.col("unit_type") == NON_RESIDENTIAL, 0.0)))


def fit_unit_type_model(train: DataFrame):
    assembler = VectorAssembler(inputCols=LOT_FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assembler, model]).fit(train)


def predict_unit_type(model, lots: DataFrame) -> DataFrame:
    scored = model.transform(lots).withColumn("p_residential", vector_to_array("probability")[1])
    return scored.select(
        "lot_no",
        F.when(F.col("p_residential") >= 0.5, F.lit(RESIDENTIAL)).otherwise(F.lit(NON_RESIDENTIAL))
        .alias("predicted_unit_type"),
        "p_residential")


def unit_type_classifier(tables: BillingTables) -> DataFrame:
    """Predicted unit type of premises whose category gives none, from their consumption pattern."""
    # Fitting reads the features several times; a reliable checkpoint computes them once.
    lots = labelled_lots(tables).checkpoint()
    model = fit_unit_type_model(lots.where(F.col("label").isNotNull()))
    return predict_unit_type(model, lots.where(F.col("unit_type").isNull()))


def unit_type_holdout_accuracy(tables: BillingTables, fraction: float = 0.2, seed: int = 11) -> float:
    """Accuracy on a random `fraction` of labelled lots left out of training."""
    lots = labelled_lots(tables).where(F.col("label").isNotNull()).withColumn(
        "held_out", holdout_flag(["lot_no"], fraction, seed)).cache()
    model = fit_unit_type_model(lots.where(~F.col("held_out")))
    scored = predict_unit_type(model, lots.where(F.col("held_out"))).join(lots.select("lot_no", "unit_type"), "lot_no")
    row = scored.agg(F.avg((F.col("predicted_unit_type") == F.col("unit_type")).cast("double"))).first()
    lots.unpersist()
    return float(row[0]) if row[0] is not None else float("nan")


# Winter averages.

def winter_season_reads(meter_reads: DataFrame) -> DataFrame:
    """Per account and winter season (December to March, named by the year that ends it): mean, median and
    count of the consumption of its distinct reads."""
    reads = (meter_reads.where(F.col("read_dt").isNotNull() & F.col("consumption").isNotNull()
                               & F.month("read_dt").isin(*WINTER_MONTHS))
             .select(*ACCOUNT, "ub_meter_con_id", "read_dt", "consumption").distinct())
    season = F.year("read_dt") + F.when(F.month("read_dt") == 12, 1).otherwise(0)
    return (reads.groupBy(*ACCOUNT, season.alias("season"))
            .agg(F.avg(F.col("consumption").cast("double")).alias("per_read"),
                 F.percentile_approx(F.col("consumption").cast("double"), 0.5, 1000).alias("median_read"),
                 F.count(F.lit(1)).alias("n_reads")))


def winter_ratio(pairs: DataFrame) -> float:
    """The median ratio of stored average to mean winter read: the estimator's one learned coefficient."""
    ratio = F.try_divide(F.col("target"), F.col("per_read"))
    row = pairs.where((F.col("target") > 0) & (F.col("per_read") > 0)).agg(F.percentile_approx(ratio, 0.5, 10000)).first()
    return float(row[0]) if row[0] is not None else 1.0


def winter_estimator_inputs(tables: BillingTables, params: ReportParams) -> DataFrame:
    """Per account: its billing-year winter features and, where stored, its billing-year winter average."""
    features = winter_season_reads(tables.meter_reads).where(F.col("season") == params.billing_year)
    target = (usage.billing_year_winter_average(tables.winter_averages, params.year_start, params.year_end)
              .select(*ACCOUNT, F.col("winter_average").cast("double").alias("target")))
    return features.join(target, ACCOUNT, "left")


def winter_average_estimator(tables: BillingTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Estimated billing-year winter average of residential water accounts that have winter reads but no
    stored average: the mean winter read scaled by the ratio learned from accounts that have both."""
    inputs = winter_estimator_inputs(tables, params).checkpoint()
    k = winter_ratio(inputs.where(F.col("target").isNotNull()))
    water = (services.water_services(tables, params.cycles)
             .where((unit_type(F.col("st_category")) == RESIDENTIAL) & F.col("acct_num").isNotNull())
             .select(*ACCOUNT, "acct_num").distinct())
    return (water.join(inputs.where(F.col("target").isNull()), ACCOUNT)
            .select("acct_num", F.greatest(F.col("per_read") * F.lit(k), F.lit(0.0)).alias("estimate")))


def winter_estimator_holdout_error(tables: BillingTables, params: ReportParams = ReportParams(),
                                   fraction: float = 0.2, seed: int = 5) -> float:
    """Median relative error on a random `fraction` of accounts with both features and a stored average."""
    both = (winter_estimator_inputs(tables, params).where(F.col("target").isNotNull())
            .withColumn("held_out", holdout_flag(ACCOUNT, fraction, seed)).cache())
    k = winter_ratio(both.where(~F.col("held_out")))
    test = both.where(F.col("held_out") & (F.col("target") > 0))
    err = F.abs(F.greatest(F.col("per_read") * F.lit(k), F.lit(0.0)) - F.col("target")) / F.col("target")
    row = test.agg(F.percentile_approx(err, 0.5, 10000)).first()
    both.unpersist()
    return float(row[0]) if row[0] is not None else float("nan")


def winter_average_recompute(tables: BillingTables) -> DataFrame:
    """Stored winter averages beside the mean consumption of the winter reads that precede them.

    The season ending in March of the effective year is compared with each stored row; reads are reduced
    per account and season before the join, so the history is never joined row to row.
    """
    seasons = winter_season_reads(tables.meter_reads)
    stored = tables.winter_averages.where(F.col("effective_date").isNotNull()).withColumn(
        "season", F.year("effective_date"))
    joined = stored.join(seasons, [*ACCOUNT, "season"], "left")
    recomputed = F.round(F.col("per_read"), 2)
    return joined.select(
        *ACCOUNT, account_number(F.col("cust_no"), F.col("cust_sequence")).alias("acct_num"), "effective_date",
        F.col("winter_average").alias("stored_average"),
        recomputed.alias("recomputed_average"),
        (F.col("winter_average").cast("double") - recomputed).alias("difference"),
        F.coalesce("n_reads", F.lit(0)).alias("n_winter_reads"))


# Read scoring and forecasting.

MIN_HISTORY = 6
ANOMALY_SCORE = 3.5


def read_anomaly_scores(tables: BillingTables) -> DataFrame:
    """Each distinct dated read scored against its meter's own history on the account.

    The baseline is the median consumption of the meter's reads and the spread a robust scale from the
    interquartile range (at least one unit); both come from one mergeable percentile sketch per meter.
    score = (consumption - median) / spread. Negative reads and |score| above 3.5 are flagged. Reads without
    consumption and those of meters with fewer than six reads have no score.
    """
    keys = [*ACCOUNT, "ub_meter_con_id"]
    reads = (tables.meter_reads.where(F.col("read_dt").isNotNull())
             .select(*keys, "read_dt", "consumption").distinct())
    q = F.percentile_approx(F.col("consumption").cast("double"), [0.25, 0.5, 0.75], 1000)
    base = (reads.groupBy(*keys).agg(q.alias("q"), F.count("consumption").alias("n_history"))
            .where(F.col("n_history") >= MIN_HISTORY)
            .select(*keys, "n_history", F.col("q")[1].alias("baseline"),
                    F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(1.0)).alias("spread")))
    scored = reads.join(base, keys, "left")
    score = (F.col("consumption").cast("double") - F.col("baseline")) / F.col("spread")
    return scored.select(
        *ACCOUNT, account_number(F.col("cust_no"), F.col("cust_sequence")).alias("acct_num"),
        "ub_meter_con_id", "read_dt", "consumption", "baseline", "spread", score.alias("score"),
        F.coalesce((F.abs(score) > ANOMALY_SCORE) | (F.col("consumption") < 0), F.lit(False)).alias("is_anomaly"))


def consumption_forecast(tables: BillingTables, horizon: int = 3) -> DataFrame:
    """Forecast each active account's consumption for the `horizon` months after the newest month read.

    Seasonal: the mean of the same calendar month in all earlier years, the one k years back weighted by 1 / k,
    scaled by the trend of the last twelve months against the twelve before (bounded to 0.5 to 2). Without that
    month on file, the mean of the last twelve months, or of all months if none of those was read. One
    aggregate per account finds all of it.
    """
    active = tables.accounts.where(is_active(F.col("acct_status"))).select(*ACCOUNT).distinct()
    newest = tables.meter_reads.agg(F.max(F.year("read_dt") * 12 + F.month("read_dt") - 1)).first()[0] or 0
    monthly = (monthly_totals(tables.meter_reads).where(F.col("total").isNotNull()).join(active, ACCOUNT)
               .select(*ACCOUNT, (F.lit(newest) - (F.col("year") * 12 + F.col("month") - 1)).alias("age"),
                       F.col("total").cast("double").alias("total")))

    def same_month(ahead: int):
        """Weighted mean of the months that lie whole years before the month `ahead` of the newest."""
        back = F.when((F.col("age") + ahead) % 12 == 0, (F.col("age") + ahead) / 12)
        return F.sum(F.col("total") / back) / F.sum(1 / back)

    recent, prior = F.col("age") < 12, (F.col("age") >= 12) & (F.col("age") < 24)
    seasons = F.array(*[F.struct(F.lit(ahead).alias("horizon"), same_month(ahead).alias("seasonal_mean"))
                        for ahead in range(1, horizon + 1)])
    found = monthly.groupBy(*ACCOUNT).agg(
        F.sum(F.when(recent, F.col("total"))).alias("recent"), F.sum(F.when(prior, F.col("total"))).alias("prior"),
        F.coalesce(F.avg(F.when(recent, F.col("total"))), F.avg("total")).alias("recent_mean"), seasons.alias("seasons"))
    factor = F.when((F.col("recent") > 0) & (F.col("prior") > 0),
                    F.least(F.greatest(F.col("recent") / F.col("prior"), F.lit(0.5)), F.lit(2.0))).otherwise(F.lit(1.0))
    out = found.select(*ACCOUNT, "recent_mean", factor.alias("trend"), F.inline("seasons"))
    target = F.lit(newest) + F.col("horizon")
    return out.select(
        *ACCOUNT, F.floor(target / 12).cast("int").alias("year"), (target % 12 + 1).cast("int").alias("month"), "horizon",
        F.greatest(F.coalesce(F.col("seasonal_mean") * F.col("trend"), "recent_mean"), F.lit(0.0)).alias("forecast"),
        F.when(F.col("seasonal_mean").isNotNull(), F.lit("SEASONAL")).otherwise(F.lit("RECENT MEAN")).alias("method"))


# Allocation of shared totals.

# Sub-buckets per address group when numbering rows, so a hot address is ranked by many tasks.
ALLOCATION_SALT = 256


def sewer_total_allocation(report: DataFrame) -> DataFrame:
    """Report rows with the address total split among the sewer accounts that repeat it.

    The accounts of one address and billing type share its total equally, to the cent, and each account's share is
    split among its own rows. Leftover cents go to the first accounts in the order of a hash of their number, then
    to the first rows by rate code, so the shares add up exactly to the total. Accounts are numbered within
    sub-buckets of that hash and offset by the sub-bucket counts, so even an address with a large share of all
    accounts is ranked in parallel. `n_sharing` is the number of accounts.
    """
    rows = report.withColumn("_addr", F.upper("serv_addr")).withColumn("_acct", F.coalesce("acct_num", F.lit("")))
    group, account = ["_addr", "billing_type"], ["_addr", "billing_type", "_acct"]
    shared = rows.where(F.col("_addr").isNotNull() & F.col("consumption").isNotNull())
    accounts = (shared.groupBy(*account).agg(F.count(F.lit(1)).alias("_rows"),
                                             F.max((F.col("consumption") * 100).cast("decimal(38,0)")).alias("_total"))
                .withColumn("_salt", F.pmod(F.xxhash64("_acct"), F.lit(ALLOCATION_SALT))))
    counts = accounts.groupBy(*group, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    offsets = (counts.withColumn("_offset", F.sum("_n").over(Window.partitionBy(*group).orderBy("_salt")) - F.col("_n"))
               .withColumn("n_sharing", F.sum("_n").over(Window.partitionBy(*group))).drop("_n"))
    place = F.col("_offset") + F.row_number().over(Window.partitionBy(*group, "_salt").orderBy("_acct"))

    def share(total: str, parts: str, rank: str):
        """The part of `total` cents for the one at `rank` of `parts`; the first get a cent of the rest each."""
        rest = f"pmod({total}, {parts})"
        return F.expr(f"cast(({total} - {rest}) div {parts} as decimal(38,0)) + if({rank} <= {rest}, 1, 0)")

    shares = (accounts.join(offsets, [*group, "_salt"]).withColumn("_place", place)
              .select(*account, "_rows", "n_sharing", share("_total", "n_sharing", "_place").alias("_share")))
    order = [F.col(c).asc_nulls_first() for c in ("serv_code", "cycle", "st_category", "city", "state", "zip")]
    numbered = (shared.join(shares, account)
                .withColumn("_row", F.row_number().over(Window.partitionBy(*account).orderBy(*order))))
    allocated = numbered.select(*REPORT_COLUMNS, "n_sharing",
                                (share("_share", "_rows", "_row") / 100).cast("decimal(38,2)").alias("allocated_consumption"))
    rest = (rows.where(F.col("_addr").isNull() | F.col("consumption").isNull())
            .select(*REPORT_COLUMNS, F.lit(1).cast("bigint").alias("n_sharing"),
                    F.col("consumption").alias("allocated_consumption")))
    return allocated.unionByName(rest)
