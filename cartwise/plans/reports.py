"""End-to-end studies that write their tables and reports.

Each study first reduces the trip deliveries to a current trips table
written clustered by household and then reads that table back, so the
deduplication runs once and its lineage is cut before the many analyses
that share it.  Outputs go to
``<out_dir>/<table>``; rerunning a study replaces what it wrote.  Each
function returns the study's summary DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.plans import (
    brands,
    cadence,
    census,
    demographics,
    income,
    loyalty,
    monthly,
    prices,
    private_label,
    profiles,
    reconciliation,
    spend_sketches,
)
from cartwise.plans.trips import CURRENT_TRIPS_CTE, current_trips
from cartwise.sources.panel import read_table
from cartwise.sources.sinks import read_csv, write_bucketed, write_csv, write_range_clustered, write_table


def merged_current_trips(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Current trips written under ``out_dir/current_trips`` and read back.

    Rebuilt from all deliveries on every run (the stored table is replaced),
    so a rerun sees changed input.  Rows are range-clustered on (household,
    date, trip), so per-household reads prune files and even a household
    with a large share of the trips is written by several tasks.
    """
    return write_range_clustered(current_trips(trips), os.path.join(out_dir, "current_trips"),
                                 ["hh_id", "trip_date", "tc_id"])


def _csv(df: DataFrame, out_dir: str, name: str) -> None:
    write_csv(df.coalesce(1), os.path.join(out_dir, name))


def _stored_csv(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """As ``_csv``, read back for later steps."""
    _csv(df, out_dir, name)
    return read_csv(df.sparkSession, os.path.join(out_dir, name), df.schema)


def panel_census_report(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Census figures as CSV, with product counts per category and per module beside it."""
    products = read_table(spark, panel_dir, "products")
    report = census.panel_census(
        read_table(spark, panel_dir, "trips"),
        read_table(spark, panel_dir, "households"),
        products,
        read_table(spark, panel_dir, "purchases"),
    )
    _csv(report, out_dir, "census")
    _csv(census.products_per_category(products), out_dir, "products_per_category")
    _csv(census.products_per_module(products), out_dir, "products_per_module")
    return spark.read.option("header", True).schema("metric string, value bigint").csv(
        os.path.join(out_dir, "census")
    )


def enriched_purchase_lines(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Wide purchase lines written partitioned by ``year_month`` (reruns replace their months)."""
    # joined on the trip alone, so not clustered by household first
    current = current_trips(read_table(spark, panel_dir, "trips"))
    lines = profiles.enriched_purchase_lines(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"), current
    )
    path = os.path.join(out_dir, "enriched_purchase_lines")
    written = write_table(lines.hint("rebalance", "year_month"), path, partition_by="year_month")
    return written.select(*[F.col(c).cast(lines.schema[c].dataType) for c in lines.columns])


def receipt_reconciliation(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Trips and amounts per retailer and status.

    Every trip is written to ``<out_dir>/trips`` with its receipt and line
    total, in a folder for each status; those that differ are in
    ``status=receipt_higher`` and ``status=receipt_lower``.
    """
    trips = reconciliation.trip_reconciliation(
        read_table(spark, panel_dir, "purchases"), current_trips(read_table(spark, panel_dir, "trips"))
    )
    written = write_table(trips.hint("rebalance", "status"), os.path.join(out_dir, "trips"), partition_by="status")
    return reconciliation.receipt_reconciliation(written)


def brand_loyalty_report(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Loyalty figures of every brand and category, written as ``<out_dir>/brands``."""
    report = brands.brand_loyalty(
        read_table(spark, panel_dir, "purchases"), read_table(spark, panel_dir, "products"),
        current_trips(read_table(spark, panel_dir, "trips")),
    )
    return write_table(report, os.path.join(out_dir, "brands"))


def panel_weights(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Weights of the regular shoppers, written as ``<out_dir>/weights``.

    ``<out_dir>/loyalty_rate`` holds the loyalty rates with and without them.
    Both cohorts are drawn from ``<out_dir>/wallet_shares``, so that the trips
    are joined and summed once and no task sorts them several times over.
    """
    current = merged_current_trips(spark, read_table(spark, panel_dir, "trips"), out_dir)
    regular = cadence.regular_shoppers(current)
    weights = write_table(demographics.panel_weights(read_table(spark, panel_dir, "households"), regular), os.path.join(out_dir, "weights"))
    shares = write_table(loyalty.wallet_shares(cadence.regular_shopper_trips(current)), os.path.join(out_dir, "wallet_shares"))
    rates = loyalty.loyalty_rate(shares, regular)
    _csv(demographics.weighted_loyalty_rate(rates, loyalty.cohorts(shares), weights), out_dir, "loyalty_rate")
    return weights


def band_spend_by_quarter(spark: SparkSession, panel_dir: str, out_dir: str, keep_other_months: bool = False) -> DataFrame:
    """Spend quantiles per band and quarter, merged from monthly sketches stored in ``<out_dir>/sketches``.

    With ``keep_other_months`` the panel is one load of several: its months
    are replaced and those of other loads stay.
    """
    spends = income.band_monthly_spends(read_table(spark, panel_dir, "households"), current_trips(read_table(spark, panel_dir, "trips")))
    sketches = spend_sketches.band_spend_sketches(spends)
    stored = write_table(
        sketches.hint("rebalance", "year_month"), os.path.join(out_dir, "sketches"), partition_by="year_month",
        keep_other_partitions=keep_other_months,
    )
    return spend_sketches.merged_spend_quantiles(stored, spend_sketches.quarter())


def loyalty_report(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """The loyalty study: wallet shares, both cohorts and their profile, one row per cohort."""
    households = read_table(spark, panel_dir, "households")
    current = merged_current_trips(spark, read_table(spark, panel_dir, "trips"), out_dir)
    regular = write_table(cadence.regular_shoppers(current), os.path.join(out_dir, "regular_shoppers"))
    regular_trips = current.join(regular.select("hh_id"), "hh_id", "left_semi")
    shares = write_table(loyalty.wallet_shares(regular_trips), os.path.join(out_dir, "wallet_shares"))
    single = write_table(loyalty.single_retailer_loyalists(shares), os.path.join(out_dir, "single_retailer_loyalists"))
    two = write_table(loyalty.two_retailer_loyalists(shares), os.path.join(out_dir, "two_retailer_loyalists"))
    members = (
        single.select(F.lit("single").alias("cohort"), "hh_id")
        .unionByName(two.select(F.lit("two").alias("cohort"), "hh_id"))
        .distinct()
    )
    _csv(loyalty.cohort_demographics(households, members), out_dir, "cohort_demographics")
    _csv(loyalty.cohort_income(households, members), out_dir, "cohort_income")
    _csv(loyalty.loyalists_by_state(households, members), out_dir, "loyalists_by_state")

    per_retailer = (
        loyalty.single_loyalists_per_retailer(households, shares).withColumn("cohort", F.lit("single"))
        .unionByName(loyalty.two_loyalists_per_retailer(shares).withColumn("cohort", F.lit("two")))
    )
    top = per_retailer.groupBy("cohort").agg(
        F.min_by(F.struct("tc_retailer_code", "n_loyalists"),
                 F.struct((-F.col("n_loyalists")).alias("n"), F.col("tc_retailer_code").alias("r"))).alias("_top")
    )
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_loyal"))
    incomes = members.join(households.select("hh_id", "hh_income"), "hh_id").groupBy("cohort").agg(
        F.avg("hh_income").alias("avg_income")
    )
    names = spark.createDataFrame([("single",), ("two",)], "cohort string")
    n_regular = regular.agg(F.count(F.lit(1)).alias("n_regular"))
    return (
        F.broadcast(names)
        .join(sizes, "cohort", "left")
        .join(incomes, "cohort", "left")
        .join(top, "cohort", "left")
        .crossJoin(F.broadcast(n_regular))
        .select(
            "cohort",
            F.coalesce("n_loyal", F.lit(0)).cast("long").alias("n_loyal"),
            F.col("n_regular").cast("long"),
            F.col("avg_income").cast("double"),
            F.col("_top.tc_retailer_code").alias("top_retailer"),
            F.col("_top.n_loyalists").cast("long").alias("n_top"),
        )
    )


def cadence_report(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Shopping regularity in one row; trip gaps and lapsed households written as tables."""
    households = read_table(spark, panel_dir, "households")
    current = merged_current_trips(spark, read_table(spark, panel_dir, "trips"), out_dir)
    gaps = write_table(cadence.trip_gaps(current), os.path.join(out_dir, "trip_gaps"))
    write_table(cadence.lapsed_households(current), os.path.join(out_dir, "lapsed_households"))
    months = cadence.active_months(current)
    spans = months.groupBy("hh_id").agg(
        F.min("year_month").alias("first"), F.max("year_month").alias("last"), F.count(F.lit(1)).alias("n")
    )
    bounds = months.agg(F.min("year_month").alias("lo"), F.max("year_month").alias("hi"))
    span_len = (
        (F.floor(F.col("last") / 100) * 12 + F.col("last") % 100)
        - (F.floor(F.col("first") / 100) * 12 + F.col("first") % 100) + 1
    )
    contiguous = span_len == F.col("n")
    full = contiguous & (F.col("first") == F.col("lo")) & (F.col("last") == F.col("hi"))
    regular = spans.crossJoin(F.broadcast(bounds)).agg(
        F.count(F.lit(1)).alias("n_shoppers"),
        F.count_if(contiguous).alias("n_regular"),
        F.count_if(full).alias("n_full"),
    )
    lapsed = gaps.where(F.col("gap_days") > 90).agg(F.count_distinct("hh_id").alias("n_lapsed"))
    gap_mean = gaps.agg(F.avg("gap_days").alias("avg_gap_days"))
    n_households = households.agg(F.count(F.lit(1)).alias("n_households"))
    return (
        n_households.crossJoin(regular).crossJoin(lapsed).crossJoin(gap_mean)
        .select(
            F.col("n_households").cast("long"),
            F.col("n_shoppers").cast("long"),
            F.col("n_lapsed").cast("long"),
            F.col("n_regular").cast("long"),
            F.col("n_full").cast("long"),
            F.col("avg_gap_days").cast("double"),
        )
    )


def monthly_behaviour_report(spark: SparkSession, panel_dir: str, out_dir: str, grain: str = "month") -> DataFrame:
    """Monthly series with gaps; series, correlations and basket prices written as CSV.

    Lines are summed per trip first, and these totals and the trips are stored
    in buckets of ``tc_id``, on which they meet.  Each series is worked out
    once; later ones start from the stored results of earlier ones.
    """
    lines = read_table(spark, panel_dir, "purchases").select("tc_id", "quantity_at_tc_prod_id", "total_price_paid_at_tc_prod_id")
    baskets = write_bucketed(monthly.basket_totals(lines), os.path.join(out_dir, "basket_totals"), "tc_id")
    current = write_bucketed(current_trips(read_table(spark, panel_dir, "trips")), os.path.join(out_dir, "current_trips"), "tc_id")
    households = write_table(monthly.household_periods(baskets, current, grain), os.path.join(out_dir, "household_periods"))
    _csv(monthly.monthly_avg_items(lines, current, grain, households), out_dir, "monthly_avg_items")
    _csv(monthly.monthly_avg_lines(lines, current, grain, households), out_dir, "monthly_avg_lines")
    trips = _stored_csv(monthly.monthly_avg_trips(current, grain), out_dir, "monthly_avg_trips")
    gaps = _stored_csv(monthly.monthly_avg_gap(current, grain), out_dir, "monthly_avg_gap")
    series = monthly.monthly_items_vs_trips(lines, current, grain, households, trips)
    behaviour = _stored_csv(monthly.monthly_behaviour(series, gaps), out_dir, "monthly_behaviour")
    _csv(monthly.items_trips_correlation(behaviour), out_dir, "items_trips_correlation")
    unit_prices = write_table(prices.basket_unit_price(baskets), os.path.join(out_dir, "basket_unit_price"))
    _csv(prices.price_quantity_correlation(unit_prices), out_dir, "price_quantity_correlation")
    return behaviour


def private_label_report(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Monthly private-label share with a stability flag; catalogue reports written beside it."""
    purchases = read_table(spark, panel_dir, "purchases")
    products = read_table(spark, panel_dir, "products")
    current = merged_current_trips(spark, read_table(spark, panel_dir, "trips"), out_dir)
    write_table(private_label.private_label_products(products), os.path.join(out_dir, "private_label_products"))
    _csv(private_label.private_label_per_category(products), out_dir, "private_label_per_category")
    _csv(private_label.private_label_penetration(products), out_dir, "private_label_penetration")
    write_table(
        private_label.private_label_dated_purchases(purchases, products, current),
        os.path.join(out_dir, "private_label_dated_purchases"),
    )
    share = write_table(
        private_label.private_label_monthly_share(purchases, products, current),
        os.path.join(out_dir, "private_label_monthly_share"),
    )
    return private_label.with_stability(share)


def income_report(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Income bands with the median range and trips per band; band tables written per band."""
    households = read_table(spark, panel_dir, "households")
    current = merged_current_trips(spark, read_table(spark, panel_dir, "trips"), out_dir)
    write_table(income.adjusted_income(households), os.path.join(out_dir, "adjusted_income"))
    # three bands hold all trips; ranges keep a band's files few and each task's share of it small
    by_range = income.income_band_trips(households, current).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "band", "hh_id", "tc_id"
    )
    band_trips = write_table(by_range, os.path.join(out_dir, "income_band_trips"), partition_by="band")
    _csv(income.income_band_monthly_spend(households, current), out_dir, "income_band_monthly_spend")
    trips_per_band = band_trips.groupBy("band").agg(F.count(F.lit(1)).alias("_n"))
    summary = income.income_band_counts(households).crossJoin(
        F.broadcast(income.median_income_range(income.median_adjusted_income(households)))
    )
    return summary.join(trips_per_band, "band", "left").select(
        "band", "n_households", "pct", "median_income", "lower_bound", "upper_bound",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_trips"),
    )


CADENCE_REPORT_SQL = CURRENT_TRIPS_CTE + """,
am AS (SELECT DISTINCT hh_id, year(trip_date) * 12 + month(trip_date) AS m FROM dt),
sp AS (SELECT hh_id, min(m) AS lo, max(m) AS hi, count(*) AS n FROM am GROUP BY hh_id),
g0 AS (SELECT hh_id, trip_date - lag(trip_date) OVER (PARTITION BY hh_id ORDER BY trip_date, tc_id) AS gap FROM pt)
SELECT CAST((SELECT count(*) FROM households) AS BIGINT) AS n_households,
       CAST((SELECT count(DISTINCT hh_id) FROM dt) AS BIGINT) AS n_shoppers,
       CAST((SELECT count(DISTINCT hh_id) FROM g0 WHERE gap > 90) AS BIGINT) AS n_lapsed,
       CAST((SELECT count(*) FROM sp WHERE hi - lo + 1 = n) AS BIGINT) AS n_regular,
       CAST((SELECT count(*) FROM sp WHERE hi - lo + 1 = n AND lo = (SELECT min(m) FROM am)
                                      AND hi = (SELECT max(m) FROM am)) AS BIGINT) AS n_full,
       (SELECT CAST(avg(gap) AS DOUBLE) FROM g0 WHERE gap IS NOT NULL) AS avg_gap_days
"""

LOYALTY_REPORT_SQL = loyalty.WALLET_CTE + """,
spr AS (SELECT 'single' AS cohort, tc_retailer_code, count(DISTINCT hh_id) AS n FROM single
        WHERE hh_id IN (SELECT hh_id FROM households) GROUP BY tc_retailer_code
        UNION ALL
        SELECT 'two', tc_retailer_code, count(DISTINCT hh_id) FROM top
        WHERE hh_id IN (SELECT hh_id FROM two) GROUP BY tc_retailer_code),
tp AS (SELECT cohort, tc_retailer_code, n FROM
        (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY n DESC, tc_retailer_code) AS r FROM spr) WHERE r = 1)
SELECT c.cohort, CAST((SELECT count(*) FROM members m WHERE m.cohort = c.cohort) AS BIGINT) AS n_loyal,
       CAST((SELECT count(*) FROM reg) AS BIGINT) AS n_regular,
       (SELECT CAST(avg(h.hh_income) AS DOUBLE) FROM members m JOIN households h ON h.hh_id = m.hh_id
        WHERE m.cohort = c.cohort) AS avg_income,
       tp.tc_retailer_code AS top_retailer, CAST(tp.n AS BIGINT) AS n_top
FROM (VALUES ('single'), ('two')) c(cohort) LEFT JOIN tp ON tp.cohort = c.cohort
"""

MONTHLY_BEHAVIOUR_REPORT_SQL = monthly.items_vs_trips_sql("month") + """,
g0 AS (SELECT hh_id, trip_date, trip_date - lag(trip_date) OVER (PARTITION BY hh_id ORDER BY trip_date, tc_id) AS gap
       FROM pt),
hg AS (SELECT CAST(month(trip_date) AS INT) AS period, hh_id, avg(gap) AS g FROM g0 WHERE gap IS NOT NULL GROUP BY ALL),
ag AS (SELECT period, CAST(avg(g) AS DOUBLE) AS avg_gap_days FROM hg GROUP BY period)
SELECT mv.period, mv.avg_items, mv.avg_lines, mv.avg_trips, ag.avg_gap_days FROM mv LEFT JOIN ag ON ag.period = mv.period
"""
