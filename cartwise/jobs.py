"""Runnable jobs: each reads a panel folder and returns one analysis.

Every function takes a ``SparkSession`` and the folder holding the panel's
tables (``households``, ``trips``, ``purchases``, ``products``) and returns a
lazy DataFrame, except jobs that write tables, which do their writes and
return the written result read back.  Parameters default to the study's
constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.plans import (
    affinity,
    approx,
    cadence,
    census,
    demand,
    demographics,
    income,
    lapse_risk,
    loyalty,
    monthly,
    price_index,
    prices,
    private_label,
    profiles,
    quality,
    recommendations,
    replenishment,
    reports,
    retailer_prices,
    segments,
)
from cartwise.plans import trips as trip_plans
from cartwise.session import job_output_dir
from cartwise.sources.load import load_panel as _load_panel
from cartwise.sources.panel import read_table
from cartwise.sources.sinks import write_table
from cartwise.streaming import trip_streams
from cartwise.streaming.current_table import CURRENT_COLUMNS


def _current(spark: SparkSession, panel_dir: str) -> DataFrame:
    return trip_plans.current_trips(read_table(spark, panel_dir, "trips"))


def _shares(spark: SparkSession, panel_dir: str) -> DataFrame:
    return loyalty.wallet_shares(cadence.regular_shopper_trips(_current(spark, panel_dir)))


# Census ---------------------------------------------------------------------

def trip_count(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Distinct trips recorded."""
    return census.trip_count(read_table(spark, panel_dir, "trips"))


def household_count(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Households in the panel."""
    return census.household_count(read_table(spark, panel_dir, "households"))


def stores_per_retailer(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Known stores per retailer."""
    return census.stores_per_retailer(read_table(spark, panel_dir, "trips"))


def products_per_category(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Products per category."""
    return census.products_per_category(read_table(spark, panel_dir, "products"))


def products_per_module(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Products per module."""
    return census.products_per_module(read_table(spark, panel_dir, "products"))


def catalog_by_department(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Catalogue size per department."""
    return census.catalog_by_department(read_table(spark, panel_dir, "products"))


def purchase_count(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Purchase lines."""
    return census.purchase_count(read_table(spark, panel_dir, "purchases"))


def promoted_purchase_count(spark: SparkSession, panel_dir: str, include_deals: bool = False) -> DataFrame:
    """Purchase lines bought under a promotion."""
    return census.promoted_purchase_count(read_table(spark, panel_dir, "purchases"), include_deals)


# Trips and cadence ------------------------------------------------------------

def current_trips_table(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Current row per trip, computed from all deliveries (no writes)."""
    return _current(spark, panel_dir)


def trip_calendar(spark: SparkSession, panel_dir: str, paid_only: bool = False) -> DataFrame:
    """Current trips with calendar keys."""
    return trip_plans.trip_calendar(_current(spark, panel_dir), paid_only)


def trip_gaps(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Days since each household's previous paid trip."""
    return cadence.trip_gaps(_current(spark, panel_dir))


def lapsed_household_count(spark: SparkSession, panel_dir: str, days: int = 90) -> DataFrame:
    """Households that once went more than ``days`` between paid trips."""
    return cadence.lapsed_household_count(_current(spark, panel_dir), days)


def lapsed_households(spark: SparkSession, panel_dir: str, days: int = 90) -> DataFrame:
    """Lapsed households with their longest gap."""
    return cadence.lapsed_households(_current(spark, panel_dir), days)


def active_months(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Months in which each household shopped."""
    return cadence.active_months(_current(spark, panel_dir))


def skipped_months(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Skipped months between successive active months."""
    return cadence.skipped_months(_current(spark, panel_dir))


def regular_shoppers(spark: SparkSession, panel_dir: str, coverage: str = "contiguous") -> DataFrame:
    """Households that shop every month."""
    return cadence.regular_shoppers(_current(spark, panel_dir), coverage)


def regular_shopper_trips(spark: SparkSession, panel_dir: str) -> DataFrame:
    """All current trips of regular shoppers."""
    return cadence.regular_shopper_trips(_current(spark, panel_dir))


def household_monthly_spend(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Spend, trips and retailers per household and month."""
    return cadence.household_monthly_spend(_current(spark, panel_dir))


def retailer_switch_counts(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Retailer transitions between successive trips."""
    return cadence.retailer_switch_counts(_current(spark, panel_dir))


# Loyalty ----------------------------------------------------------------------

def household_spend(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Each regular shopper's total spend."""
    return loyalty.household_spend(cadence.regular_shopper_trips(_current(spark, panel_dir)))


def wallet_share(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Spend and rounded share per regular shopper and retailer."""
    return loyalty.wallet_share(_shares(spark, panel_dir))


def single_retailer_loyalists(spark: SparkSession, panel_dir: str, threshold: float = 80) -> DataFrame:
    """Regular shoppers with one retailer holding at least ``threshold`` percent."""
    return loyalty.single_retailer_loyalists(_shares(spark, panel_dir), threshold)


def top_retailers(spark: SparkSession, panel_dir: str, k: int = 2) -> DataFrame:
    """Each regular shopper's ``k`` largest retailers."""
    return loyalty.top_retailers(_shares(spark, panel_dir), k).drop("share_k")


def two_retailer_loyalists(spark: SparkSession, panel_dir: str, k: int = 2, threshold: float = 80) -> DataFrame:
    """Regular shoppers whose top ``k`` retailers hold more than ``threshold`` percent."""
    return loyalty.two_retailer_loyalists(_shares(spark, panel_dir), k, threshold)


def loyalty_rate(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Cohort sizes relative to all regular shoppers."""
    current = _current(spark, panel_dir)
    shares = loyalty.wallet_shares(cadence.regular_shopper_trips(current))
    return loyalty.loyalty_rate(shares, cadence.regular_shoppers(current))


def loyalist_profile_tests(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Whether the loyalist cohorts' demographics differ from those of other regular shoppers."""
    current = _current(spark, panel_dir)
    members = loyalty.cohorts(loyalty.wallet_shares(cadence.regular_shopper_trips(current)))
    return demographics.loyalist_profile_tests(read_table(spark, panel_dir, "households"), cadence.regular_shoppers(current), members)


def cohort_demographics(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Cohort members per race."""
    households = read_table(spark, panel_dir, "households")
    return loyalty.cohort_demographics(households, loyalty.cohorts(_shares(spark, panel_dir)))


def cohort_income(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Mean income of all households and of each cohort."""
    households = read_table(spark, panel_dir, "households")
    return loyalty.cohort_income(households, loyalty.cohorts(_shares(spark, panel_dir)))


def single_loyalists_per_retailer(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Single-retailer loyalists per retailer, most first."""
    households = read_table(spark, panel_dir, "households")
    counts = loyalty.single_loyalists_per_retailer(households, _shares(spark, panel_dir))
    return counts.orderBy(F.desc("n_loyalists"), "tc_retailer_code")


def two_loyalists_per_retailer(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Two-retailer loyalists per top retailer, most first."""
    counts = loyalty.two_loyalists_per_retailer(_shares(spark, panel_dir))
    return counts.orderBy(F.desc("n_loyalists"), "tc_retailer_code")


def loyalists_by_state(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Cohort members per state."""
    households = read_table(spark, panel_dir, "households")
    return loyalty.loyalists_by_state(households, loyalty.cohorts(_shares(spark, panel_dir)))


def retailer_churn_by_month(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Households joining and leaving each retailer per month."""
    return loyalty.retailer_churn_by_month(_current(spark, panel_dir))


# Monthly behaviour ------------------------------------------------------------

def dated_purchases(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Purchase lines with their trip's household and date."""
    return monthly.dated_purchases(read_table(spark, panel_dir, "purchases"), _current(spark, panel_dir))


def monthly_avg_items(spark: SparkSession, panel_dir: str, grain: str = "month") -> DataFrame:
    """Mean items per household and period."""
    return monthly.monthly_avg_items(read_table(spark, panel_dir, "purchases"), _current(spark, panel_dir), grain)


def monthly_avg_lines(spark: SparkSession, panel_dir: str, grain: str = "month") -> DataFrame:
    """Mean dated lines per household and period."""
    return monthly.monthly_avg_lines(read_table(spark, panel_dir, "purchases"), _current(spark, panel_dir), grain)


def monthly_avg_trips(spark: SparkSession, panel_dir: str, grain: str = "month") -> DataFrame:
    """Mean trips per household and period."""
    return monthly.monthly_avg_trips(_current(spark, panel_dir), grain)


def monthly_avg_gap(spark: SparkSession, panel_dir: str, grain: str = "month") -> DataFrame:
    """Mean days between paid trips per period."""
    return monthly.monthly_avg_gap(_current(spark, panel_dir), grain)


def monthly_items_vs_trips(spark: SparkSession, panel_dir: str, grain: str = "month") -> DataFrame:
    """Items, lines and trips per household by period."""
    return monthly.monthly_items_vs_trips(
        read_table(spark, panel_dir, "purchases"), _current(spark, panel_dir), grain
    )


def items_trips_correlation(spark: SparkSession, panel_dir: str, grain: str = "month") -> DataFrame:
    """Correlation of monthly items with monthly trips per household."""
    series = monthly.monthly_items_vs_trips(read_table(spark, panel_dir, "purchases"), _current(spark, panel_dir), grain)
    return monthly.items_trips_correlation(series)


# Prices -------------------------------------------------------------------------

def basket_unit_price(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Price per item and items of each basket."""
    return prices.basket_unit_price(read_table(spark, panel_dir, "purchases"))


def product_unit_price(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Price per item, units and baskets of each product."""
    return prices.product_unit_price(read_table(spark, panel_dir, "purchases"))


def price_quantity_correlation(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Correlation of basket price per item with basket size."""
    return prices.price_quantity_correlation(prices.basket_unit_price(read_table(spark, panel_dir, "purchases")))


def basket_price_literal(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Basket listing with the price per item as text."""
    return prices.basket_price_literal(read_table(spark, panel_dir, "purchases"))


def department_price_index(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Chained monthly price index per department over products sold in both months."""
    return price_index.department_price_index(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir)
    )


def category_affinity(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Categories that share baskets, with lift."""
    return affinity.category_affinity(read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"))


def retailer_price_comparison(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Price level of each retailer against the same products elsewhere."""
    return retailer_prices.retailer_price_comparison(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir)
    )


def replenishment_reminders(spark: SparkSession, panel_dir: str, min_days: int = 3) -> DataFrame:
    """When each household will need a category again."""
    return replenishment.replenishment_reminders(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir), min_days
    )


# Private label ----------------------------------------------------------------

def private_label_products(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Store-brand products."""
    return private_label.private_label_products(read_table(spark, panel_dir, "products"))


def private_label_per_category(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Private-label products per category, most first."""
    counts = private_label.private_label_per_category(read_table(spark, panel_dir, "products"))
    return counts.orderBy(F.desc("n_private"), "group_at_prod_id")


def private_label_penetration(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Private-label share of each category's catalogue, largest first."""
    shares = private_label.private_label_penetration(read_table(spark, panel_dir, "products"))
    return shares.orderBy(F.desc("share_pct"), "group_at_prod_id")


def private_label_purchase_count(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Private-label lines with a known price."""
    return private_label.private_label_purchase_count(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products")
    )


def private_label_dated_purchases(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Private-label lines with product detail and trip date."""
    return private_label.private_label_dated_purchases(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir)
    )


def private_label_monthly_share(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Private-label share of line spend per month."""
    return private_label.private_label_monthly_share(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir)
    )


def private_label_share_by_department(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Private-label share of line spend per department and month."""
    return private_label.private_label_share_by_department(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir)
    )


def private_label_household_share(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Each household's private-label share of line spend, with its income band."""
    return private_label.private_label_household_share(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"),
        _current(spark, panel_dir), read_table(spark, panel_dir, "households"),
    )


def private_label_line_sample(spark: SparkSession, panel_dir: str) -> DataFrame:
    """First ten private-label lines in a fixed order."""
    return private_label.private_label_line_sample(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products")
    )


# Income -------------------------------------------------------------------------

def adjusted_income(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Size-adjusted income with a rank across all households."""
    return income.adjusted_income(read_table(spark, panel_dir, "households"))


def median_adjusted_income(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Lower median of adjusted income."""
    return income.median_adjusted_income(read_table(spark, panel_dir, "households"))


def median_income_range(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Two thirds of the median to twice the median."""
    return income.median_income_range(income.median_adjusted_income(read_table(spark, panel_dir, "households")))


def income_band_counts(spark: SparkSession, panel_dir: str, low: float = income.LOW_CUTOFF,
                       high: float = income.HIGH_CUTOFF) -> DataFrame:
    """Households per income band."""
    return income.income_band_counts(read_table(spark, panel_dir, "households"), low, high)


def income_band_trips(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Current trips of each band's households, written to one folder for each band."""
    trips = income.income_band_trips(read_table(spark, panel_dir, "households"), _current(spark, panel_dir))
    path = job_output_dir(spark, "income_band_trips", panel_dir)
    return write_table(trips.hint("rebalance", "band"), path, partition_by="band").select(*trips.columns)


def income_band_monthly_spend(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Distribution of household monthly spend per band and month."""
    return income.income_band_monthly_spend(read_table(spark, panel_dir, "households"), _current(spark, panel_dir))


def income_band_profile(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Shopping profile of each income band."""
    current = _current(spark, panel_dir)
    shares = loyalty.wallet_shares(cadence.regular_shopper_trips(current))
    return income.income_band_profile(
        read_table(spark, panel_dir, "households"), current, loyalty.single_retailer_loyalists(shares)
    )


# Quality and profiles -------------------------------------------------------------

def trip_quality_report(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Counts of trip delivery defects."""
    return quality.trip_quality_report(read_table(spark, panel_dir, "trips"), read_table(spark, panel_dir, "households"))


def purchase_quality_report(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Counts of purchase line defects."""
    return quality.purchase_quality_report(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "trips"),
        read_table(spark, panel_dir, "products"),
    )


def household_shopping_profile(spark: SparkSession, panel_dir: str) -> DataFrame:
    """One profile row per shopping household."""
    return profiles.household_shopping_profile(read_table(spark, panel_dir, "purchases"), _current(spark, panel_dir))


def loyalist_retention_by_quarter(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Single-retailer loyalists per retailer and quarter: retained, new and lost."""
    return loyalty.loyalist_retention_by_quarter(_current(spark, panel_dir))


def cohort_promotion_use(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Coupon and deal use of each loyalist cohort beside all regular shoppers."""
    regular_trips = cadence.regular_shopper_trips(_current(spark, panel_dir))
    return loyalty.cohort_promotion_use(
        loyalty.wallet_shares(regular_trips), regular_trips, read_table(spark, panel_dir, "purchases")
    )


def household_retailer_tenure(spark: SparkSession, panel_dir: str) -> DataFrame:
    """How long each household stays with each retailer."""
    return profiles.household_retailer_tenure(_current(spark, panel_dir))


def retailer_scorecard(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Per-retailer trips, households, spend, stores and loyalists."""
    current = _current(spark, panel_dir)
    shares = loyalty.wallet_shares(cadence.regular_shopper_trips(current))
    per_retailer = loyalty.single_loyalists_per_retailer(read_table(spark, panel_dir, "households"), shares)
    return profiles.retailer_scorecard(current, per_retailer)


def promotion_rate_by_month(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Share of lines and spend under promotion per month."""
    return profiles.promotion_rate_by_month(read_table(spark, panel_dir, "purchases"), _current(spark, panel_dir))


def department_monthly_spend(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Line spend, items and households per department and month."""
    return profiles.department_monthly_spend(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir)
    )


def basket_size_by_retailer(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Basket size and price per item per retailer and month."""
    return profiles.basket_size_by_retailer(read_table(spark, panel_dir, "purchases"), _current(spark, panel_dir))


def load_delay_profile(spark: SparkSession, panel_dir: str) -> DataFrame:
    """How late trip rows arrive, per trip month."""
    return profiles.load_delay_profile(read_table(spark, panel_dir, "trips"))


# Approximate ----------------------------------------------------------------------

def approx_households_per_retailer_month(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Estimated distinct households per retailer and month."""
    return approx.approx_households_per_retailer_month(_current(spark, panel_dir))


def approx_median_adjusted_income(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Approximate quartiles of adjusted income."""
    return approx.approx_median_adjusted_income(read_table(spark, panel_dir, "households"))


def approx_band_spend_quantiles(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Approximate quartiles of monthly spend per band and month."""
    return approx.approx_band_spend_quantiles(read_table(spark, panel_dir, "households"), _current(spark, panel_dir))


# Jobs that write tables ---------------------------------------------------------

def load_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Typed tables and a quarantine of rejected rows; per-table counts."""
    return _load_panel(spark, panel_dir, job_output_dir(spark, "load_panel", panel_dir))


def current_trips(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The current trips table, after merging the deliveries that are new since the last call."""
    return trip_streams.current_trips_table(spark, panel_dir).select(*CURRENT_COLUMNS)


def panel_census_report(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Census written as CSV, with product counts beside it."""
    return reports.panel_census_report(spark, panel_dir, job_output_dir(spark, "panel_census_report", panel_dir))


def enriched_purchase_lines(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Wide purchase lines written by month."""
    return reports.enriched_purchase_lines(
        spark, panel_dir, job_output_dir(spark, "enriched_purchase_lines", panel_dir)
    )


def loyalty_report(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The loyalty study, written for reporting."""
    return reports.loyalty_report(spark, panel_dir, job_output_dir(spark, "loyalty_report", panel_dir))


def cadence_report(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Shopping regularity summary, with gap tables written."""
    return reports.cadence_report(spark, panel_dir, job_output_dir(spark, "cadence_report", panel_dir))


def monthly_behaviour_report(spark: SparkSession, panel_dir: str, grain: str = "month") -> DataFrame:
    """The monthly behaviour study, written as report files."""
    return reports.monthly_behaviour_report(
        spark, panel_dir, job_output_dir(spark, f"monthly_behaviour_report_{grain}", panel_dir), grain
    )


def private_label_report(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The private-label study, written as report files."""
    return reports.private_label_report(spark, panel_dir, job_output_dir(spark, "private_label_report", panel_dir))


def income_report(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The income study, written per band."""
    return reports.income_report(spark, panel_dir, job_output_dir(spark, "income_report", panel_dir))


def receipt_reconciliation(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Receipt totals against line totals per retailer, with every trip's status written."""
    return reports.receipt_reconciliation(spark, panel_dir, job_output_dir(spark, "receipt_reconciliation", panel_dir))


def brand_loyalty_report(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Reach, repeat buyers and need share of every brand, written as a report."""
    return reports.brand_loyalty_report(spark, panel_dir, job_output_dir(spark, "brand_loyalty_report", panel_dir))


def band_spend_by_quarter(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Quantiles of household monthly spend per income band and quarter, from stored monthly sketches."""
    return reports.band_spend_by_quarter(spark, panel_dir, job_output_dir(spark, "band_spend_by_quarter", panel_dir))


def panel_weights(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Weights that make regular shoppers stand for the panel, with weighted loyalty rates written."""
    return reports.panel_weights(spark, panel_dir, job_output_dir(spark, "panel_weights", panel_dir))


# Streams ----------------------------------------------------------------------------

def current_trips_stream(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Current trips kept from trips read as a stream."""
    return trip_streams.current_trips_stream(spark, panel_dir)


def retailer_month_trips_stream(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Running retailer-month totals from trips read as a stream."""
    return trip_streams.retailer_month_trips_stream(spark, panel_dir)


def lapse_alerts_stream(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Lapse alerts from trips read as a stream."""
    return trip_streams.lapse_alerts_stream(spark, panel_dir)


# Learned models ---------------------------------------------------------------------

def household_loyalty_segments(spark: SparkSession, panel_dir: str, k: int = 4) -> DataFrame:
    """Households clustered by cadence, spend and retailer concentration."""
    return segments.household_loyalty_segments(
        _current(spark, panel_dir), read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "households"), k
    )


def lapse_risk_scores(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Each regular shopper's learned risk of a lapse in the next quarter."""
    return lapse_risk.lapse_risk_scores(_current(spark, panel_dir), read_table(spark, panel_dir, "households"))


def lapse_risk_evaluation(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Held-out accuracy and calibration of the lapse-risk model."""
    return lapse_risk.lapse_risk_evaluation(_current(spark, panel_dir), read_table(spark, panel_dir, "households"))


def product_recommendations(spark: SparkSession, panel_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best products for each household that it hasn't bought."""
    return recommendations.product_recommendations(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir), k
    )


def recommendation_evaluation(spark: SparkSession, panel_dir: str, k: int = 10) -> DataFrame:
    """Held-out hits of the learned recommendations and of a popularity list."""
    return recommendations.recommendation_evaluation(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir), k
    )


def category_demand_forecast(spark: SparkSession, panel_dir: str, weeks: int = 4) -> DataFrame:
    """Weekly items per category: a test on the last ``weeks`` and a forecast for as many to come."""
    return demand.category_demand_forecast(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), _current(spark, panel_dir), weeks
    )
