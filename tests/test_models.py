"""Learned estimates on held-out data, and the allocation and scoring rules on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rillbill.plans import models, report
from rillbill.sources.schemas import METER_READS
from rillbill.sources.tables import load_tables
from tests.golden import golden_tables


def test_unit_type_classifier_holdout_accuracy(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    assert models.unit_type_holdout_accuracy(tables) >= 0.85
    predicted = models.unit_type_classifier(tables).collect()
    assert all(0.0 <= r.p_residential <= 1.0 for r in predicted)
    assert {r.predicted_unit_type for r in predicted} <= {"RESIDENTIAL", "NON-RESIDENTIAL"}


def test_winter_average_estimator_holdout_error(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    assert models.winter_estimator_holdout_error(tables) <= 0.20
    assert all(r.estimate >= 0 for r in models.winter_average_estimator(tables).collect())


def test_allocation_adds_up_to_each_address_total(spark):
    rows = report.sewer_only_report(golden_tables(spark))
    out = models.sewer_total_allocation(rows)
    assert out.count() == rows.count()
    birch = out.where(F.col("serv_addr") == "20 N Birch Ave").collect()
    # Two accounts share 21.00; the one with two rate codes splits its half between them.
    assert sorted(r.allocated_consumption for r in birch) == [Decimal("5.25"), Decimal("5.25"), Decimal("10.50")]
    assert {r.n_sharing for r in birch} == {2}
    alder = out.where((F.col("serv_addr") == "10  Alder St") & (F.col("billing_type") == "WINTER AVERAGE")).collect()
    assert sum(r.allocated_consumption for r in alder) == Decimal("28.00")


def test_allocation_spreads_leftover_cents(spark):
    rows = report.sewer_only_report(golden_tables(spark))
    three = rows.where(F.col("serv_addr") == "20 N Birch Ave").withColumn(
        "consumption", F.lit(Decimal("10.03")).cast("decimal(38,2)"))
    by_account: dict[str, list[Decimal]] = {}
    for row in models.sewer_total_allocation(three).collect():
        by_account.setdefault(row.acct_num, []).append(row.allocated_consumption)
    assert sorted(sum(shares) for shares in by_account.values()) == [Decimal("5.01"), Decimal("5.02")]
    assert all(max(shares) - min(shares) <= Decimal("0.01") for shares in by_account.values())


def test_anomaly_scores_flag_a_spike(spark):
    # An invented meter read monthly at 10 units, with one read of 90.
    reads = []
    for i in range(12):
        when = dt.datetime(2023, i + 1, 15)
        cons = Decimal("90.00") if i == 6 else Decimal("10.00") + i % 2
        reads.append((4, 1, 41, when, i + 1, 2023, cons, None, "A", None, when))
    tables = golden_tables(spark).replace(meter_reads=spark.createDataFrame(reads, METER_READS))
    scored = {r.read_dt.month: r for r in models.read_anomaly_scores(tables).collect()}
    assert scored[7].is_anomaly and not any(scored[m].is_anomaly for m in scored if m != 7)


def test_forecast_repeats_a_flat_season(spark):
    # An invented account read every month of three years with the same usage per calendar month.
    reads = []
    for y in (2021, 2022, 2023):
        for m in range(1, 13):
            when = dt.datetime(y, m, 10)
            reads.append((4, 1, 41, when, m, y, Decimal(m).quantize(Decimal("0.01")), None, "A", None, when))
    tables = golden_tables(spark).replace(meter_reads=spark.createDataFrame(reads, METER_READS))
    got = {(r.year, r.month): (r.forecast, r.method) for r in models.consumption_forecast(tables).collect()}
    assert got == {(2024, 1): (1.0, "SEASONAL"), (2024, 2): (2.0, "SEASONAL"), (2024, 3): (3.0, "SEASONAL")}


def test_usage_quantiles_within_two_percent_of_exact(spark, data_dir):
    from rillbill.plans import approx, consumption
    from rillbill.functions.classify import unit_type
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    got = {r.unit_type: r for r in approx.approx_usage_quantiles(tables).collect()}
    rows = (consumption.monthly_totals(tables.meter_reads).where("year = 2023 AND total IS NOT NULL")
            .join(tables.accounts.select("cust_no", "cust_sequence", "lot_no"), ["cust_no", "cust_sequence"])
            .join(tables.lots.select("lot_no", unit_type(F.col("misc_2")).alias("unit_type")), "lot_no")
            .select("unit_type", F.col("total").cast("double").alias("t")).toPandas())
    for unit, group in rows.groupby("unit_type", dropna=False):
        values = sorted(group["t"])
        row = got[None if unit != unit else unit]
        assert row.n_months == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = next(v for i, v in enumerate(values) if i + 1 >= q * len(values))
            assert abs(est - exact) <= 0.02 * abs(exact) + 1e-9


def test_sample_is_a_reproducible_subset(spark):
    from rillbill.plans.audits import sampled_rows
    rows = spark.range(20000).withColumn("v", F.col("id") % 7)
    a = {tuple(r) for r in sampled_rows(rows, 0.05, 7).collect()}
    b = {tuple(r) for r in sampled_rows(rows.repartition(13), 0.05, 7).collect()}
    assert a == b
    assert abs(len(a) - 1000) <= 3 * (20000 * 0.05 * 0.95) ** 0.5 + 1
    assert a != {tuple(r) for r in sampled_rows(rows, 0.05, 8).collect()}


def test_winter_recompute_matches_a_hand_count(spark):
    # An invented account with two meters read through one winter, and one stored average.
    reads = []
    for meter, values in ((41, (10, 12, 14, 16, 30)), (42, (2, 2, 2, 2, 90))):
        for (y, m), v in zip(((2023, 12), (2024, 1), (2024, 2), (2024, 3), (2024, 4)), values):
            when = dt.datetime(y, m, 5)
            reads.append((4, 1, meter, when, m, y, Decimal(v).quantize(Decimal("0.01")), None, "A", None, when))
    reads.append(reads[0])  # an exact repeat counts once
    winters = [(4, 1, Decimal("7.50"), dt.date(2024, 7, 1)), (4, 1, Decimal("3.00"), dt.date(2019, 7, 1))]
    from rillbill.sources.schemas import WINTER_AVERAGES
    tables = golden_tables(spark).replace(meter_reads=spark.createDataFrame(reads, METER_READS),
                                          winter_averages=spark.createDataFrame(winters, WINTER_AVERAGES))
    got = {r.effective_date.year: r for r in models.winter_average_recompute(tables).collect()}
    assert got[2024].recomputed_average == 7.5 and got[2024].n_winter_reads == 8
    assert got[2024].difference == 0.0
    assert got[2019].recomputed_average is None and got[2019].n_winter_reads == 0
