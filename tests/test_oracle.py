"""Each job against the DuckDB SQL that states its result, on two panels.

The ``odd`` panel is a small copy of the tables with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from cartwise import jobs
from cartwise.plans import (
    affinity,
    brands,
    cadence,
    census,
    income,
    loyalty,
    monthly,
    price_index,
    prices,
    private_label,
    profiles,
    quality,
    reconciliation,
    replenishment,
    reports,
    retailer_prices,
    trips,
)
from cartwise.sources.load import LOAD_PANEL_SQL
from tests.oracle import assert_same

CASES = {
    "trip_count": (jobs.trip_count, census.TRIP_COUNT_SQL),
    "household_count": (jobs.household_count, census.HOUSEHOLD_COUNT_SQL),
    "stores_per_retailer": (jobs.stores_per_retailer, census.STORES_PER_RETAILER_SQL),
    "products_per_category": (jobs.products_per_category, census.PRODUCTS_PER_CATEGORY_SQL),
    "products_per_module": (jobs.products_per_module, census.PRODUCTS_PER_MODULE_SQL),
    "catalog_by_department": (jobs.catalog_by_department, census.CATALOG_BY_DEPARTMENT_SQL),
    "purchase_count": (jobs.purchase_count, census.PURCHASE_COUNT_SQL),
    "promoted_purchase_count": (jobs.promoted_purchase_count, census.PROMOTED_PURCHASE_COUNT_SQL),
    "current_trips": (jobs.current_trips_table, trips.CURRENT_TRIPS_SQL),
    "trip_calendar": (jobs.trip_calendar, trips.TRIP_CALENDAR_SQL),
    "trip_gaps": (jobs.trip_gaps, cadence.TRIP_GAPS_SQL),
    "lapsed_household_count": (jobs.lapsed_household_count, cadence.LAPSED_HOUSEHOLD_COUNT_SQL),
    "lapsed_households": (jobs.lapsed_households, cadence.LAPSED_HOUSEHOLDS_SQL),
    "active_months": (jobs.active_months, cadence.ACTIVE_MONTHS_SQL),
    "skipped_months": (jobs.skipped_months, cadence.SKIPPED_MONTHS_SQL),
    "regular_shoppers": (jobs.regular_shoppers, cadence.REGULAR_SHOPPERS_SQL),
    "regular_shopper_trips": (jobs.regular_shopper_trips, cadence.REGULAR_SHOPPER_TRIPS_SQL),
    "household_monthly_spend": (jobs.household_monthly_spend, cadence.HOUSEHOLD_MONTHLY_SPEND_SQL),
    "retailer_switch_counts": (jobs.retailer_switch_counts, cadence.RETAILER_SWITCH_COUNTS_SQL),
    "household_spend": (jobs.household_spend, loyalty.HOUSEHOLD_SPEND_SQL),
    "wallet_share": (jobs.wallet_share, loyalty.WALLET_SHARE_SQL),
    "single_retailer_loyalists": (jobs.single_retailer_loyalists, loyalty.SINGLE_RETAILER_LOYALISTS_SQL),
    "top_retailers": (jobs.top_retailers, loyalty.TOP_RETAILERS_SQL),
    "two_retailer_loyalists": (jobs.two_retailer_loyalists, loyalty.TWO_RETAILER_LOYALISTS_SQL),
    "loyalty_rate": (jobs.loyalty_rate, loyalty.LOYALTY_RATE_SQL),
    "cohort_demographics": (jobs.cohort_demographics, loyalty.COHORT_DEMOGRAPHICS_SQL),
    "cohort_income": (jobs.cohort_income, loyalty.COHORT_INCOME_SQL),
    "single_loyalists_per_retailer": (jobs.single_loyalists_per_retailer, loyalty.SINGLE_LOYALISTS_PER_RETAILER_SQL),
    "two_loyalists_per_retailer": (jobs.two_loyalists_per_retailer, loyalty.TWO_LOYALISTS_PER_RETAILER_SQL),
    "loyalists_by_state": (jobs.loyalists_by_state, loyalty.LOYALISTS_BY_STATE_SQL),
    "dated_purchases": (jobs.dated_purchases, monthly.DATED_PURCHASES_SQL),
    "monthly_avg_items": (jobs.monthly_avg_items, monthly.MONTHLY_AVG_ITEMS_SQL),
    "monthly_avg_lines": (jobs.monthly_avg_lines, monthly.MONTHLY_AVG_LINES_SQL),
    "monthly_avg_trips": (jobs.monthly_avg_trips, monthly.MONTHLY_AVG_TRIPS_SQL),
    "monthly_avg_gap": (jobs.monthly_avg_gap, monthly.MONTHLY_AVG_GAP_SQL),
    "monthly_items_vs_trips": (jobs.monthly_items_vs_trips, monthly.MONTHLY_ITEMS_VS_TRIPS_SQL),
    "items_trips_correlation": (jobs.items_trips_correlation, monthly.ITEMS_TRIPS_CORRELATION_SQL),
    "basket_unit_price": (jobs.basket_unit_price, prices.BASKET_UNIT_PRICE_SQL),
    "product_unit_price": (jobs.product_unit_price, prices.PRODUCT_UNIT_PRICE_SQL),
    "price_quantity_correlation": (jobs.price_quantity_correlation, prices.PRICE_QUANTITY_CORRELATION_SQL),
    "basket_price_literal": (jobs.basket_price_literal, prices.BASKET_PRICE_LITERAL_SQL),
    "private_label_products": (jobs.private_label_products, private_label.PRIVATE_LABEL_PRODUCTS_SQL),
    "private_label_per_category": (jobs.private_label_per_category, private_label.PRIVATE_LABEL_PER_CATEGORY_SQL),
    "private_label_penetration": (jobs.private_label_penetration, private_label.PRIVATE_LABEL_PENETRATION_SQL),
    "private_label_purchase_count": (
        jobs.private_label_purchase_count, private_label.PRIVATE_LABEL_PURCHASE_COUNT_SQL),
    "private_label_dated_purchases": (
        jobs.private_label_dated_purchases, private_label.PRIVATE_LABEL_DATED_PURCHASES_SQL),
    "private_label_monthly_share": (jobs.private_label_monthly_share, private_label.PRIVATE_LABEL_MONTHLY_SHARE_SQL),
    "private_label_share_by_department": (
        jobs.private_label_share_by_department, private_label.PRIVATE_LABEL_SHARE_BY_DEPARTMENT_SQL),
    "private_label_line_sample": (jobs.private_label_line_sample, private_label.PRIVATE_LABEL_LINE_SAMPLE_SQL),
    "adjusted_income": (jobs.adjusted_income, income.ADJUSTED_INCOME_SQL),
    "median_adjusted_income": (jobs.median_adjusted_income, income.MEDIAN_ADJUSTED_INCOME_SQL),
    "median_income_range": (jobs.median_income_range, income.MEDIAN_INCOME_RANGE_SQL),
    "income_band_counts": (jobs.income_band_counts, income.INCOME_BAND_COUNTS_SQL),
    "income_band_trips": (jobs.income_band_trips, income.INCOME_BAND_TRIPS_SQL),
    "income_band_monthly_spend": (jobs.income_band_monthly_spend, income.INCOME_BAND_MONTHLY_SPEND_SQL),
    "income_band_profile": (jobs.income_band_profile, income.INCOME_BAND_PROFILE_SQL),
    "trip_quality_report": (jobs.trip_quality_report, quality.TRIP_QUALITY_REPORT_SQL),
    "purchase_quality_report": (jobs.purchase_quality_report, quality.PURCHASE_QUALITY_REPORT_SQL),
    "household_shopping_profile": (jobs.household_shopping_profile, profiles.HOUSEHOLD_SHOPPING_PROFILE_SQL),
    "retailer_scorecard": (jobs.retailer_scorecard, profiles.RETAILER_SCORECARD_SQL),
    "household_retailer_tenure": (jobs.household_retailer_tenure, profiles.HOUSEHOLD_RETAILER_TENURE_SQL),
    "basket_size_by_retailer": (jobs.basket_size_by_retailer, profiles.BASKET_SIZE_BY_RETAILER_SQL),
    "retailer_churn_by_month": (jobs.retailer_churn_by_month, loyalty.RETAILER_CHURN_BY_MONTH_SQL),
    "loyalist_retention_by_quarter": (jobs.loyalist_retention_by_quarter, loyalty.LOYALIST_RETENTION_BY_QUARTER_SQL),
    "cohort_promotion_use": (jobs.cohort_promotion_use, loyalty.COHORT_PROMOTION_USE_SQL),
    "private_label_household_share": (
        jobs.private_label_household_share, private_label.PRIVATE_LABEL_HOUSEHOLD_SHARE_SQL),
    "promotion_rate_by_month": (jobs.promotion_rate_by_month, profiles.PROMOTION_RATE_BY_MONTH_SQL),
    "department_monthly_spend": (jobs.department_monthly_spend, profiles.DEPARTMENT_MONTHLY_SPEND_SQL),
    "load_delay_profile": (jobs.load_delay_profile, profiles.LOAD_DELAY_PROFILE_SQL),
    "load_panel": (jobs.load_panel, LOAD_PANEL_SQL),
    "current_trips_upsert": (jobs.current_trips, trips.CURRENT_TRIPS_SQL),
    "panel_census_report": (jobs.panel_census_report, census.PANEL_CENSUS_REPORT_SQL),
    "enriched_purchase_lines": (jobs.enriched_purchase_lines, profiles.ENRICHED_PURCHASE_LINES_SQL),
    "loyalty_report": (jobs.loyalty_report, reports.LOYALTY_REPORT_SQL),
    "cadence_report": (jobs.cadence_report, reports.CADENCE_REPORT_SQL),
    "monthly_behaviour_report": (jobs.monthly_behaviour_report, reports.MONTHLY_BEHAVIOUR_REPORT_SQL),
    "private_label_report": (jobs.private_label_report, private_label.PRIVATE_LABEL_REPORT_SQL),
    "income_report": (jobs.income_report, income.INCOME_REPORT_SQL),
    "current_trips_stream": (jobs.current_trips_stream, trips.CURRENT_STREAM_SQL),
    "retailer_month_trips_stream": (jobs.retailer_month_trips_stream, trips.RETAILER_MONTH_TRIPS_SQL),
    "receipt_reconciliation": (jobs.receipt_reconciliation, reconciliation.RECEIPT_RECONCILIATION_SQL),
    "brand_loyalty_report": (jobs.brand_loyalty_report, brands.BRAND_LOYALTY_SQL),
    "category_affinity": (jobs.category_affinity, affinity.CATEGORY_AFFINITY_SQL),
    "department_price_index": (jobs.department_price_index, price_index.DEPARTMENT_PRICE_INDEX_SQL),
    "retailer_price_comparison": (jobs.retailer_price_comparison, retailer_prices.RETAILER_PRICE_COMPARISON_SQL),
    "replenishment_reminders": (jobs.replenishment_reminders, replenishment.REPLENISHMENT_REMINDERS_SQL),
    "lapse_alerts_stream": (jobs.lapse_alerts_stream, cadence.LAPSED_HOUSEHOLDS_SQL),
}


def _with(job, **params):
    def run(spark, panel_dir):
        return job(spark, panel_dir, **params)

    return run


# Non-default parameters.
CASES.update({
    "trip_calendar_paid_only": (_with(jobs.trip_calendar, paid_only=True), trips.PAID_TRIP_CALENDAR_SQL),
    "promoted_purchase_count_with_deals": (
        _with(jobs.promoted_purchase_count, include_deals=True), census.PROMOTED_OR_DEAL_PURCHASE_COUNT_SQL),
    "regular_shoppers_full": (_with(jobs.regular_shoppers, coverage="full"), cadence.REGULAR_SHOPPERS_FULL_SQL),
    "monthly_avg_items_by_year_month": (
        _with(jobs.monthly_avg_items, grain="year_month"), monthly.MONTHLY_AVG_ITEMS_BY_YEAR_MONTH_SQL),
    "monthly_avg_lines_by_year_month": (
        _with(jobs.monthly_avg_lines, grain="year_month"), monthly.MONTHLY_AVG_LINES_BY_YEAR_MONTH_SQL),
    "monthly_avg_trips_by_year_month": (
        _with(jobs.monthly_avg_trips, grain="year_month"), monthly.MONTHLY_AVG_TRIPS_BY_YEAR_MONTH_SQL),
    "monthly_items_vs_trips_by_year_month": (
        _with(jobs.monthly_items_vs_trips, grain="year_month"), monthly.MONTHLY_ITEMS_VS_TRIPS_BY_YEAR_MONTH_SQL),
})


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_medium(spark, medium_panel, name):
    job, sql = CASES[name]
    assert_same(job(spark, medium_panel), medium_panel, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd_panel, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_panel), odd_panel, sql)
