"""Invariants that must hold on any panel, checked on the sf0.01 panel, and plan checks."""

from __future__ import annotations

import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwise import jobs
from cartwise.functions import share_thousandths
from cartwise.plans import cadence, income, loyalty
from cartwise.plans.trips import current_trips, paid_trips
from cartwise.sources.panel import read_table

D = decimal.Decimal


@pytest.fixture(scope="module")
def current(spark, medium_panel):
    return current_trips(read_table(spark, medium_panel, "trips")).cache()


def test_retailer_spend_sums_to_household_spend(current):
    regular = cadence.regular_shopper_trips(current)
    shares = loyalty.wallet_shares(regular).groupBy("hh_id").agg(F.sum("spend").alias("s"))
    totals = loyalty.household_spend(regular)
    diff = shares.join(totals, "hh_id").where(~F.col("s").eqNullSafe(F.col("spend")))
    assert diff.count() == 0


def test_paid_trips_give_one_gap_fewer_per_household(current):
    gaps = cadence.trip_gaps(current).groupBy("hh_id").agg(F.count(F.lit(1)).alias("g"))
    paid = paid_trips(current).groupBy("hh_id").agg(F.count(F.lit(1)).alias("p"))
    joined = paid.join(gaps, "hh_id", "left").where(F.coalesce("g", F.lit(0)) != F.col("p") - 1)
    assert joined.count() == 0


def test_full_coverage_implies_contiguous(current):
    full = cadence.regular_shoppers(current, "full").select("hh_id")
    contiguous = cadence.regular_shoppers(current).select("hh_id")
    assert full.join(contiguous, "hh_id", "left_anti").count() == 0


def test_bands_partition_households_with_adjusted_income(spark, medium_panel):
    households = read_table(spark, medium_panel, "households")
    banded = income.banded_households(households).count()
    valid = income.adjusted_income_values(households).where(F.col("adjusted_income").isNotNull()).count()
    assert banded == valid
    assert sum(r.n_households for r in income.income_band_counts(households).collect()) == valid


def test_results_ignore_partitioning(spark, medium_panel):
    before = sorted(jobs.wallet_share(spark, medium_panel).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.wallet_share(spark, medium_panel).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


@settings(max_examples=25, deadline=None)
@given(
    part=st.integers(min_value=-10**7, max_value=10**7),
    total=st.integers(min_value=-10**7, max_value=10**7).filter(lambda t: t != 0),
)
def test_share_rounding_matches_decimal(spark, part, total):
    a, b = D(part) / 100, D(total) / 100
    got = spark.createDataFrame([(a, b)], "a decimal(12,2), b decimal(12,2)").select(
        share_thousandths("a", "b").alias("k")
    ).collect()[0].k
    exact = a / b
    sign = -1 if exact < 0 else 1
    assert got == sign * int((abs(exact) * 1000).quantize(D("1"), rounding=decimal.ROUND_HALF_UP))


PLAN_JOBS = [
    "trip_gaps", "lapsed_households", "skipped_months", "regular_shoppers", "retailer_switch_counts",
    "wallet_share", "two_retailer_loyalists", "cohort_demographics", "cohort_income", "loyalists_by_state",
    "monthly_items_vs_trips", "monthly_avg_gap", "basket_unit_price", "product_unit_price",
    "private_label_monthly_share", "private_label_share_by_department", "department_monthly_spend",
    "promotion_rate_by_month", "household_shopping_profile", "retailer_scorecard", "load_delay_profile",
    "trip_quality_report", "purchase_quality_report", "income_band_monthly_spend", "income_band_profile",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, medium_panel, name):
    df = getattr(jobs, name)(spark, medium_panel)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert forbidden not in plan
