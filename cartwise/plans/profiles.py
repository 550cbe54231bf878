"""Wider views: enriched lines, household profiles, retailer scorecards and
monthly promotion, department and load-delay summaries.

Aggregations by retailer, department or month run on few, skewed keys
(one chain holds a quarter of trips), so they are plain grouped aggregates
that Spark combines on the map side; distinct counts within those groups
are split by Spark into a (group, value) stage first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import (
    is_private_label,
    parse_trip_date,
    pct,
    rounded_money_ratio,
    utc_date,
    year_month,
    year_month_index,
)
from cartwise.plans.cadence import lapsed_households
from cartwise.plans.loyalty import WALLET_CTE
from cartwise.plans.trips import CURRENT_TRIPS_CTE, dated_trips

QTY = "quantity_at_tc_prod_id"
PRICE = "total_price_paid_at_tc_prod_id"


def enriched_purchase_lines(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Every purchase line with its trip, household, retailer, month and product hierarchy."""
    trips = current.select(
        "tc_id", "hh_id", "tc_retailer_code", "trip_date", year_month("trip_date").alias("year_month")
    )
    prods = products.select(
        "prod_id",
        "department_at_prod_id",
        "group_at_prod_id",
        "module_at_prod_id",
        is_private_label().alias("is_private"),
    )
    joined = purchases.join(trips, "tc_id", "left").join(prods, "prod_id", "left")
    return joined.select(
        "tc_id",
        "hh_id",
        "tc_retailer_code",
        "trip_date",
        "year_month",
        "prod_id",
        "department_at_prod_id",
        "group_at_prod_id",
        "module_at_prod_id",
        F.coalesce("is_private", F.lit(False)).alias("is_private"),
        QTY,
        PRICE,
        "coupon_value_at_tc_prod_id",
        "deal_flag_at_tc_prod_id",
    )


def household_shopping_profile(purchases: DataFrame, current: DataFrame, days: int = 90) -> DataFrame:
    """One row per shopping household: span, trips, spend, retailers, items, lapse flag."""
    trips = dated_trips(current)
    per_trip_items = purchases.groupBy("tc_id").agg(F.sum(QTY).alias("_items"))
    with_items = trips.join(per_trip_items, "tc_id", "left")
    profile = with_items.groupBy("hh_id").agg(
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.sum("tc_total_spent").cast("decimal(22,2)").alias("spend"),
        F.count_distinct("tc_retailer_code").cast("long").alias("n_retailers"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("n_items"),
    )
    lapsed = lapsed_households(current, days).select("hh_id", F.lit(True).alias("_lapsed"))
    return profile.join(lapsed, "hh_id", "left").select(
        "hh_id",
        "first_date",
        "last_date",
        "n_trips",
        "spend",
        "n_retailers",
        "n_items",
        F.coalesce("_lapsed", F.lit(False)).alias("is_lapsed"),
    )


def retailer_scorecard(current: DataFrame, single_per_retailer: DataFrame) -> DataFrame:
    """Trips, households, spend, known stores and single-retailer loyalists per retailer.

    Trips are summed per (retailer, household) and stores counted per
    (retailer, store) before the per-retailer totals, so the distinct counts
    need no expansion of the trip rows and a large retailer combines on the
    map side.
    """
    store = F.col("tc_retailer_code_store_code")
    per_household = current.groupBy("tc_retailer_code", "hh_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("tc_total_spent").alias("_s")
    )
    per = per_household.groupBy("tc_retailer_code").agg(
        F.sum("_n").cast("long").alias("n_trips"),
        F.count("hh_id").cast("long").alias("n_households"),
        F.sum("_s").cast("decimal(22,2)").alias("spend"),
    )
    stores = (
        current.where(store != 0).groupBy("tc_retailer_code", store.alias("_store")).agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("tc_retailer_code").agg(F.count(F.lit(1)).alias("n_stores"))
    )
    return per.join(stores, "tc_retailer_code", "left").join(single_per_retailer, "tc_retailer_code", "left").select(
        "tc_retailer_code",
        "n_trips",
        "n_households",
        "spend",
        F.coalesce("n_stores", F.lit(0)).cast("long").alias("n_stores"),
        F.coalesce("n_loyalists", F.lit(0)).cast("long").alias("n_single_loyalists"),
    )


def household_retailer_tenure(current: DataFrame) -> DataFrame:
    """How long each household stays with each retailer.

    Over dated current trips of known households: first and last month at
    the retailer, the span in months between them, the months with a trip
    there, trips and receipt spend.  A long span with few active months is
    an occasional shopper; a long span fully covered is a loyal one.
    """
    trips = dated_trips(current).withColumn("year_month", year_month("trip_date"))
    per = trips.groupBy("hh_id", "tc_retailer_code").agg(
        F.min("year_month").alias("first_year_month"),
        F.max("year_month").alias("last_year_month"),
        F.count_distinct("year_month").cast("long").alias("n_months"),
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.sum("tc_total_spent").cast("decimal(22,2)").alias("spend"),
    )
    span = year_month_index("last_year_month") - year_month_index("first_year_month") + 1
    return per.select(
        "hh_id",
        "tc_retailer_code",
        F.col("first_year_month").cast("int"),
        F.col("last_year_month").cast("int"),
        span.cast("int").alias("span_months"),
        "n_months",
        "n_trips",
        "spend",
    )


def _dated_trip_keys(current: DataFrame) -> DataFrame:
    return current.where(F.col("trip_date").isNotNull()).select(
        "tc_id", "hh_id", year_month("trip_date").alias("year_month")
    )


def promotion_rate_by_month(purchases: DataFrame, current: DataFrame) -> DataFrame:
    """Lines and spend bought with a coupon or on a deal, per month.

    Lines are counted per trip first (map-side combined), so the join with
    trips moves one row per trip.
    """
    per_trip = purchases.groupBy("tc_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("coupon_value_at_tc_prod_id") != 0).alias("_coupon"),
        F.count_if(F.col("deal_flag_at_tc_prod_id") == 1).alias("_deal"),
        F.sum("coupon_value_at_tc_prod_id").alias("_value"),
    )
    per = per_trip.join(_dated_trip_keys(current), "tc_id").groupBy("year_month").agg(
        F.sum("_lines").cast("long").alias("n_lines"),
        F.sum("_coupon").cast("long").alias("n_coupon"),
        F.sum("_deal").cast("long").alias("n_deal"),
        F.sum("_value").cast("decimal(22,2)").alias("coupon_value"),
    )
    return per.select(
        "year_month",
        "n_lines",
        "n_coupon",
        "n_deal",
        "coupon_value",
        pct("n_coupon", "n_lines").alias("pct_coupon"),
        pct("n_deal", "n_lines").alias("pct_deal"),
    )


def department_monthly_spend(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Line spend, items and buying households per department and month (known products).

    Lines meet the catalogue first and are summed per trip and department
    before the join with trips.
    """
    lines = purchases.join(products.select("prod_id", "department_at_prod_id"), "prod_id")
    per_trip = lines.groupBy("tc_id", "department_at_prod_id").agg(
        F.sum(PRICE).alias("_spend"), F.sum(QTY).alias("_items")
    )
    joined = per_trip.join(_dated_trip_keys(current), "tc_id")
    return joined.groupBy("department_at_prod_id", "year_month").agg(
        F.sum("_spend").cast("decimal(22,2)").alias("spend"),
        F.sum("_items").cast("long").alias("n_items"),
        F.count_distinct("hh_id").cast("long").alias("n_households"),
    )


def basket_size_by_retailer(purchases: DataFrame, current: DataFrame) -> DataFrame:
    """Basket size and price per item per retailer and month.

    Over dated current trips that have purchase lines: baskets, mean items
    and lines per basket, and the quantity-weighted price per item (rounded
    to cents half away from zero; NULL when the items sum to 0).  Lines are
    summed per trip before meeting the trips.
    """
    per_trip = purchases.groupBy("tc_id").agg(
        F.sum(QTY).alias("_items"), F.count(F.lit(1)).alias("_lines"), F.sum(PRICE).alias("_paid")
    )
    trips = current.where(F.col("trip_date").isNotNull()).select(
        "tc_id", "tc_retailer_code", year_month("trip_date").alias("year_month")
    )
    per = per_trip.join(trips, "tc_id").groupBy("tc_retailer_code", "year_month").agg(
        F.count(F.lit(1)).cast("long").alias("n_baskets"),
        F.avg("_items").cast("double").alias("avg_items"),
        F.avg("_lines").cast("double").alias("avg_lines"),
        F.sum("_items").cast("long").alias("n_items"),
        F.sum("_paid").cast("decimal(22,2)").alias("_paid"),
    )
    return per.select(
        "tc_retailer_code", "year_month", "n_baskets", "avg_items", "avg_lines", "n_items",
        rounded_money_ratio("_paid", "n_items").alias("unit_price"),
    )


def load_delay_profile(trips: DataFrame) -> DataFrame:
    """Days from trip to delivery per trip month, with late and re-sent rows.

    A row is a re-send when another row of its trip was loaded earlier:
    the first load time per trip comes from a map-side combined aggregate
    joined back on ``tc_id``, not from a window holding a trip's copies in
    one task.
    """
    dated = trips.select(
        "tc_id", "loaded_at", parse_trip_date("tc_date").alias("trip_date")
    ).where(F.col("trip_date").isNotNull())
    first_load = trips.groupBy("tc_id").agg(F.min("loaded_at").alias("_first"))
    rows = dated.join(first_load, "tc_id").select(
        year_month("trip_date").alias("year_month"),
        F.datediff(utc_date("loaded_at"), F.col("trip_date")).alias("delay_days"),
        (F.col("loaded_at") > F.col("_first")).alias("_resent"),
    )
    return rows.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > 30).cast("long").alias("n_late_30"),
        F.count_if("_resent").cast("long").alias("n_resent"),
    )


ENRICHED_PURCHASE_LINES_SQL = CURRENT_TRIPS_CTE + """
SELECT p.tc_id, c.hh_id, c.tc_retailer_code, c.trip_date,
       CAST(year(c.trip_date) * 100 + month(c.trip_date) AS INT) AS year_month, p.prod_id,
       r.department_at_prod_id, r.group_at_prod_id, r.module_at_prod_id,
       coalesce(upper(trim(r.brand_at_prod_id)) = 'CTL BR', false) AS is_private,
       p.quantity_at_tc_prod_id, p.total_price_paid_at_tc_prod_id, p.coupon_value_at_tc_prod_id,
       p.deal_flag_at_tc_prod_id
FROM purchases p LEFT JOIN ct c ON c.tc_id = p.tc_id LEFT JOIN products r ON r.prod_id = p.prod_id
"""

HOUSEHOLD_SHOPPING_PROFILE_SQL = CURRENT_TRIPS_CTE + """,
g0 AS (SELECT hh_id, trip_date, lag(trip_date) OVER (PARTITION BY hh_id ORDER BY trip_date, tc_id) AS prev_date
       FROM pt),
lapsed AS (SELECT hh_id FROM g0 GROUP BY hh_id HAVING max(trip_date - prev_date) > 90),
items AS (SELECT tc_id, sum(quantity_at_tc_prod_id) AS items FROM purchases GROUP BY tc_id)
SELECT d.hh_id, min(d.trip_date) AS first_date, max(d.trip_date) AS last_date, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(sum(d.tc_total_spent) AS DECIMAL(22,2)) AS spend,
       CAST(count(DISTINCT d.tc_retailer_code) AS BIGINT) AS n_retailers,
       CAST(coalesce(sum(i.items), 0) AS BIGINT) AS n_items,
       d.hh_id IN (SELECT hh_id FROM lapsed) AS is_lapsed
FROM dt d LEFT JOIN items i ON i.tc_id = d.tc_id
GROUP BY d.hh_id
"""

PROMOTION_RATE_BY_MONTH_SQL = CURRENT_TRIPS_CTE + """,
l AS (SELECT p.*, CAST(year(c.trip_date) * 100 + month(c.trip_date) AS INT) AS year_month
      FROM purchases p JOIN ct c ON c.tc_id = p.tc_id WHERE c.trip_date IS NOT NULL)
SELECT year_month, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE coupon_value_at_tc_prod_id <> 0) AS BIGINT) AS n_coupon,
       CAST(count(*) FILTER (WHERE deal_flag_at_tc_prod_id = 1) AS BIGINT) AS n_deal,
       CAST(sum(coupon_value_at_tc_prod_id) AS DECIMAL(22,2)) AS coupon_value,
       100.0 * count(*) FILTER (WHERE coupon_value_at_tc_prod_id <> 0) / count(*) AS pct_coupon,
       100.0 * count(*) FILTER (WHERE deal_flag_at_tc_prod_id = 1) / count(*) AS pct_deal
FROM l GROUP BY year_month
"""

DEPARTMENT_MONTHLY_SPEND_SQL = CURRENT_TRIPS_CTE + """
SELECT r.department_at_prod_id, CAST(year(c.trip_date) * 100 + month(c.trip_date) AS INT) AS year_month,
       CAST(sum(p.total_price_paid_at_tc_prod_id) AS DECIMAL(22,2)) AS spend,
       CAST(sum(p.quantity_at_tc_prod_id) AS BIGINT) AS n_items,
       CAST(count(DISTINCT c.hh_id) AS BIGINT) AS n_households
FROM purchases p JOIN ct c ON c.tc_id = p.tc_id JOIN products r ON r.prod_id = p.prod_id
WHERE c.trip_date IS NOT NULL
GROUP BY ALL
"""

LOAD_DELAY_PROFILE_SQL = """
WITH d AS (SELECT tc_id, loaded_at,
                  CASE WHEN regexp_full_match(tc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       THEN CAST(try_strptime(tc_date, '%Y-%m-%d') AS DATE) END AS trip_date FROM trips),
f AS (SELECT tc_id, min(loaded_at) AS first_load FROM trips GROUP BY tc_id)
SELECT CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS year_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - trip_date) AS INT) AS max_delay_days,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - trip_date > 30) AS BIGINT) AS n_late_30,
       CAST(count(*) FILTER (WHERE d.loaded_at > f.first_load) AS BIGINT) AS n_resent
FROM d JOIN f ON f.tc_id = d.tc_id
WHERE trip_date IS NOT NULL
GROUP BY ALL
"""

RETAILER_SCORECARD_SQL = WALLET_CTE + """,
spr AS (SELECT tc_retailer_code, count(DISTINCT hh_id) AS n FROM single
        WHERE hh_id IN (SELECT hh_id FROM households) GROUP BY tc_retailer_code)
SELECT c.tc_retailer_code, CAST(count(*) AS BIGINT) AS n_trips, CAST(count(DISTINCT c.hh_id) AS BIGINT) AS n_households,
       CAST(sum(c.tc_total_spent) AS DECIMAL(22,2)) AS spend,
       CAST(count(DISTINCT c.tc_retailer_code_store_code) FILTER (WHERE c.tc_retailer_code_store_code <> 0) AS BIGINT)
         AS n_stores,
       CAST(coalesce(spr.n, 0) AS BIGINT) AS n_single_loyalists
FROM ct c LEFT JOIN spr ON spr.tc_retailer_code = c.tc_retailer_code
GROUP BY c.tc_retailer_code, spr.n
"""

HOUSEHOLD_RETAILER_TENURE_SQL = CURRENT_TRIPS_CTE + """,
t AS (SELECT hh_id, tc_retailer_code, CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS ym, tc_total_spent
      FROM dt)
SELECT hh_id, tc_retailer_code, min(ym) AS first_year_month, max(ym) AS last_year_month,
       CAST((max(ym) // 100 * 12 + max(ym) % 100) - (min(ym) // 100 * 12 + min(ym) % 100) + 1 AS INT) AS span_months,
       CAST(count(DISTINCT ym) AS BIGINT) AS n_months, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(sum(tc_total_spent) AS DECIMAL(22,2)) AS spend
FROM t GROUP BY hh_id, tc_retailer_code
"""

BASKET_SIZE_BY_RETAILER_SQL = CURRENT_TRIPS_CTE + """,
b AS (SELECT tc_id, sum(quantity_at_tc_prod_id) AS items, count(*) AS lines,
             sum(total_price_paid_at_tc_prod_id) AS paid FROM purchases GROUP BY tc_id),
j AS (SELECT c.tc_retailer_code, CAST(year(c.trip_date) * 100 + month(c.trip_date) AS INT) AS year_month, b.*
      FROM b JOIN ct c ON c.tc_id = b.tc_id WHERE c.trip_date IS NOT NULL),
g AS (SELECT tc_retailer_code, year_month, count(*) AS n_baskets, avg(items) AS avg_items, avg(lines) AS avg_lines,
             sum(items) AS n_items, sum(paid) AS paid FROM j GROUP BY ALL)
SELECT tc_retailer_code, year_month, CAST(n_baskets AS BIGINT) AS n_baskets, CAST(avg_items AS DOUBLE) AS avg_items,
       CAST(avg_lines AS DOUBLE) AS avg_lines, CAST(n_items AS BIGINT) AS n_items,
       CAST(CASE WHEN paid IS NULL OR n_items IS NULL OR n_items = 0 THEN NULL
            ELSE CAST((CASE WHEN (paid < 0) <> (n_items < 0) THEN -1 ELSE 1 END)
                 * ((CAST(abs(paid) * 100 AS HUGEINT) * 2 + abs(n_items)) // (abs(n_items) * 2)) AS DECIMAL(24,0)) / 100
            END AS DECIMAL(22,2)) AS unit_price
FROM g
"""
