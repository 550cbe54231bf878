"""Private label: the store's own brand in the catalogue and in spending.

A product is private label when its trimmed brand equals ``CTL BR``
ignoring case.  Catalogue figures come from the product table alone.  Spend
figures attach each line's private-label flag (only the flag and join key
of the catalogue travel, and Spark broadcasts that side when its measured
size allows), sum the lines per trip, and only then join current trips for
the month, so the trip join moves one row per trip.  Spend per department
takes the month first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import is_private_label, pct, share_thousandths, thousandths_to_pct, year_month
from cartwise.plans.income import banded_households
from cartwise.plans.trips import CURRENT_TRIPS_CTE

PRICE = "total_price_paid_at_tc_prod_id"
LINE_COLUMNS = [
    "tc_id",
    "prod_id",
    "quantity_at_tc_prod_id",
    "total_price_paid_at_tc_prod_id",
    "coupon_value_at_tc_prod_id",
    "deal_flag_at_tc_prod_id",
]
PRODUCT_COLUMNS = [
    "brand_at_prod_id",
    "department_at_prod_id",
    "group_at_prod_id",
    "module_at_prod_id",
    "amount_at_prod_id",
]


def private_label_products(products: DataFrame) -> DataFrame:
    """Store-brand products, all columns as stored."""
    return products.where(is_private_label("brand_at_prod_id"))


def private_label_per_category(products: DataFrame) -> DataFrame:
    """Private-label products per category (NULL category kept)."""
    return private_label_products(products).groupBy("group_at_prod_id").agg(
        F.count_distinct("prod_id").cast("long").alias("n_private")
    )


def private_label_penetration(products: DataFrame) -> DataFrame:
    """Private-label share of each category's catalogue, rounded like wallet shares."""
    counts = products.where(F.col("group_at_prod_id").isNotNull()).groupBy("group_at_prod_id").agg(
        F.count_distinct("prod_id").cast("long").alias("n_products"),
        F.count_distinct(F.when(is_private_label(), F.col("prod_id"))).cast("long").alias("n_private"),
    )
    return counts.where(F.col("n_private") > 0).select(
        "group_at_prod_id",
        "n_products",
        "n_private",
        thousandths_to_pct(share_thousandths("n_private", "n_products")).alias("share_pct"),
    )


def private_label_purchase_count(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Private-label lines with a known price, orphans included."""
    private_ids = private_label_products(products).select("prod_id")
    lines = purchases.where(F.col(PRICE).isNotNull()).join(private_ids, "prod_id", "left_semi")
    return lines.agg(F.count(F.lit(1)).cast("long").alias("n_lines"))


def private_label_dated_purchases(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Private-label lines with product detail and their trip's date; orphans drop."""
    private = private_label_products(products)
    trips = current.select("tc_id", "tc_date", "trip_date")
    return (
        purchases.select(*LINE_COLUMNS)
        .join(private, "prod_id")
        .join(trips, "tc_id")
        .select(*LINE_COLUMNS, *PRODUCT_COLUMNS, "tc_date", "trip_date")
    )


def _trip_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Private and total line spend per trip, summed before meeting trips.

    The catalogue's flag is attached first (the catalogue side is small
    enough for Spark to broadcast when its measured size allows), then lines
    are summed per trip on the map side, so the join with trips moves one
    row per trip instead of one per line.
    """
    flags = products.select("prod_id", is_private_label().alias("is_private"))
    lines = purchases.select("tc_id", "prod_id", PRICE).join(flags, "prod_id", "left")
    return lines.groupBy("tc_id").agg(
        F.sum(F.when(F.col("is_private"), F.col(PRICE))).alias("_private"),
        F.sum(PRICE).alias("_total"),
    )


def _dated_trip_months(current: DataFrame) -> DataFrame:
    return current.where(F.col("trip_date").isNotNull()).select("tc_id", year_month("trip_date").alias("year_month"))


def _share_aggs():
    return [
        F.coalesce(F.sum("_private"), F.lit(0)).cast("decimal(22,2)").alias("private_spend"),
        F.sum("_total").cast("decimal(22,2)").alias("total_spend"),
    ]


def private_label_monthly_share(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Private-label share of line spend per month; unknown products count in the total."""
    spend = _trip_spend(purchases, products).join(_dated_trip_months(current), "tc_id")
    per_month = spend.groupBy("year_month").agg(*_share_aggs())
    return per_month.select(
        "year_month",
        "private_spend",
        "total_spend",
        pct("private_spend", "total_spend").alias("share_pct"),
    )


def private_label_share_by_department(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Private-label share of line spend per department and month (known products).

    A trip has nearly as many departments as lines, so sums per trip would
    save no rows.  Lines take their month first: product, month and price are
    all that moves on to the catalogue, and departments are met last.
    """
    months = _dated_trip_months(current)
    lines = purchases.select("tc_id", "prod_id", F.col(PRICE).alias("_total")).join(months, "tc_id").drop("tc_id")
    flags = products.select("prod_id", "department_at_prod_id", is_private_label().alias("is_private"))
    spend = lines.join(flags, "prod_id").withColumn("_private", F.when(F.col("is_private"), F.col("_total")))
    per = spend.groupBy("department_at_prod_id", "year_month").agg(*_share_aggs())
    return per.select(
        "department_at_prod_id",
        "year_month",
        "private_spend",
        "total_spend",
        pct("private_spend", "total_spend").alias("share_pct"),
    )


def private_label_household_share(
    purchases: DataFrame, products: DataFrame, current: DataFrame, households: DataFrame
) -> DataFrame:
    """Each shopping household's private-label share of its line spend, with its income band.

    Over lines of dated current trips of known households; unknown products
    count in the total only.  ``band`` is the size-adjusted income band
    (NULL when the household has none or is not in the household table).
    """
    trips = current.where(F.col("trip_date").isNotNull() & F.col("hh_id").isNotNull()).select("tc_id", "hh_id")
    spend = _trip_spend(purchases, products).join(trips, "tc_id")
    per = spend.groupBy("hh_id").agg(*_share_aggs())
    return per.join(banded_households(households), "hh_id", "left").select(
        "hh_id",
        "band",
        "private_spend",
        "total_spend",
        pct("private_spend", "total_spend").alias("share_pct"),
    )


def with_stability(monthly_share: DataFrame, tolerance_pct: float = 2.0) -> DataFrame:
    """Mark every month stable when all non-NULL shares lie within ``tolerance_pct`` points."""
    spread = monthly_share.agg((F.max("share_pct") - F.min("share_pct")).alias("_spread"))
    return monthly_share.crossJoin(F.broadcast(spread)).select(
        *monthly_share.columns,
        F.coalesce(F.col("_spread") <= F.lit(tolerance_pct), F.lit(True)).alias("is_stable"),
    )


def private_label_line_sample(purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` private-label lines in a fixed order, with their brand.

    ``orderBy`` followed by ``limit`` runs as a per-partition top-n and a
    final merge, never a full sort.
    """
    private = private_label_products(products).select("prod_id", "brand_at_prod_id")
    lines = purchases.select(*LINE_COLUMNS).join(private, "prod_id")
    ordered = lines.orderBy(
        F.col("tc_id").asc(),
        F.col("prod_id").asc(),
        F.col("quantity_at_tc_prod_id").asc(),
        F.col(PRICE).asc_nulls_first(),
        F.col("coupon_value_at_tc_prod_id").asc(),
        F.col("deal_flag_at_tc_prod_id").asc(),
    )
    return ordered.limit(n).select(*LINE_COLUMNS, "brand_at_prod_id")


_PRIVATE = "upper(trim(brand_at_prod_id)) = 'CTL BR'"

PRIVATE_LABEL_PRODUCTS_SQL = f"SELECT * FROM products WHERE {_PRIVATE}"

PRIVATE_LABEL_PER_CATEGORY_SQL = f"""
SELECT group_at_prod_id, CAST(count(DISTINCT prod_id) AS BIGINT) AS n_private
FROM products WHERE {_PRIVATE} GROUP BY group_at_prod_id
"""

PRIVATE_LABEL_PENETRATION_SQL = f"""
WITH c AS (SELECT group_at_prod_id, count(DISTINCT prod_id) AS n_products,
                  count(DISTINCT prod_id) FILTER (WHERE {_PRIVATE}) AS n_private
           FROM products WHERE group_at_prod_id IS NOT NULL GROUP BY group_at_prod_id)
SELECT group_at_prod_id, CAST(n_products AS BIGINT) AS n_products, CAST(n_private AS BIGINT) AS n_private,
       CAST((CAST(n_private AS HUGEINT) * 2000 + n_products) // (CAST(n_products AS HUGEINT) * 2) AS DOUBLE) / 10
         AS share_pct
FROM c WHERE n_private > 0
"""

PRIVATE_LABEL_PURCHASE_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_lines FROM purchases
WHERE total_price_paid_at_tc_prod_id IS NOT NULL
  AND prod_id IN (SELECT prod_id FROM products WHERE {_PRIVATE})
"""

PRIVATE_LABEL_DATED_PURCHASES_SQL = CURRENT_TRIPS_CTE + f"""
SELECT p.tc_id, p.prod_id, p.quantity_at_tc_prod_id, p.total_price_paid_at_tc_prod_id,
       p.coupon_value_at_tc_prod_id, p.deal_flag_at_tc_prod_id, r.brand_at_prod_id, r.department_at_prod_id,
       r.group_at_prod_id, r.module_at_prod_id, r.amount_at_prod_id, c.tc_date, c.trip_date
FROM purchases p JOIN products r ON r.prod_id = p.prod_id JOIN ct c ON c.tc_id = p.tc_id
WHERE {_PRIVATE.replace('brand_at_prod_id', 'r.brand_at_prod_id')}
"""

_FLAGGED_CTE = CURRENT_TRIPS_CTE + f""",
fl AS (SELECT p.total_price_paid_at_tc_prod_id AS price, CAST(year(c.trip_date) * 100 + month(c.trip_date) AS INT)
              AS year_month, c.hh_id, r.prod_id AS known, r.department_at_prod_id,
              coalesce(upper(trim(r.brand_at_prod_id)) = 'CTL BR', false) AS is_private
       FROM purchases p JOIN ct c ON c.tc_id = p.tc_id LEFT JOIN products r ON r.prod_id = p.prod_id
       WHERE c.trip_date IS NOT NULL)
"""

PRIVATE_LABEL_MONTHLY_SHARE_SQL = _FLAGGED_CTE + """,
m AS (SELECT year_month, CAST(coalesce(sum(price) FILTER (WHERE is_private), 0) AS DECIMAL(22,2)) AS private_spend,
             CAST(sum(price) AS DECIMAL(22,2)) AS total_spend FROM fl GROUP BY year_month)
SELECT year_month, private_spend, total_spend,
       100.0 * CAST(private_spend AS DOUBLE) / nullif(CAST(total_spend AS DOUBLE), 0) AS share_pct FROM m
"""

PRIVATE_LABEL_SHARE_BY_DEPARTMENT_SQL = _FLAGGED_CTE + """,
m AS (SELECT department_at_prod_id, year_month,
             CAST(coalesce(sum(price) FILTER (WHERE is_private), 0) AS DECIMAL(22,2)) AS private_spend,
             CAST(sum(price) AS DECIMAL(22,2)) AS total_spend FROM fl WHERE known IS NOT NULL GROUP BY ALL)
SELECT department_at_prod_id, year_month, private_spend, total_spend,
       100.0 * CAST(private_spend AS DOUBLE) / nullif(CAST(total_spend AS DOUBLE), 0) AS share_pct FROM m
"""

PRIVATE_LABEL_REPORT_SQL = _FLAGGED_CTE + """,
m AS (SELECT year_month, CAST(coalesce(sum(price) FILTER (WHERE is_private), 0) AS DECIMAL(22,2)) AS private_spend,
             CAST(sum(price) AS DECIMAL(22,2)) AS total_spend FROM fl GROUP BY year_month),
s AS (SELECT *, 100.0 * CAST(private_spend AS DOUBLE) / nullif(CAST(total_spend AS DOUBLE), 0) AS share_pct FROM m)
SELECT year_month, private_spend, total_spend, share_pct,
       coalesce((SELECT max(share_pct) - min(share_pct) FROM s) <= 2, true) AS is_stable FROM s
"""

PRIVATE_LABEL_LINE_SAMPLE_SQL = f"""
SELECT p.tc_id, p.prod_id, p.quantity_at_tc_prod_id, p.total_price_paid_at_tc_prod_id,
       p.coupon_value_at_tc_prod_id, p.deal_flag_at_tc_prod_id, r.brand_at_prod_id
FROM purchases p JOIN products r ON r.prod_id = p.prod_id
WHERE {_PRIVATE.replace('brand_at_prod_id', 'r.brand_at_prod_id')}
ORDER BY p.tc_id, p.prod_id, p.quantity_at_tc_prod_id, p.total_price_paid_at_tc_prod_id NULLS FIRST,
         p.coupon_value_at_tc_prod_id, p.deal_flag_at_tc_prod_id
LIMIT 10
"""

PRIVATE_LABEL_HOUSEHOLD_SHARE_SQL = _FLAGGED_CTE + """,
bands AS (SELECT hh_id, CASE WHEN adj < 10 THEN 'low' WHEN adj <= 18 THEN 'medium' WHEN adj > 18 THEN 'high' END AS band
          FROM (SELECT hh_id, CASE WHEN hh_size > 0 AND hh_income IS NOT NULL
                                   THEN round(CAST(hh_income AS DOUBLE) / sqrt(hh_size), 3) END AS adj FROM households)),
m AS (SELECT hh_id, CAST(coalesce(sum(price) FILTER (WHERE is_private), 0) AS DECIMAL(22,2)) AS private_spend,
             CAST(sum(price) AS DECIMAL(22,2)) AS total_spend FROM fl WHERE hh_id IS NOT NULL GROUP BY hh_id)
SELECT m.hh_id, b.band, m.private_spend, m.total_spend,
       100.0 * CAST(m.private_spend AS DOUBLE) / nullif(CAST(m.total_spend AS DOUBLE), 0) AS share_pct
FROM m LEFT JOIN bands b ON b.hh_id = m.hh_id AND b.band IS NOT NULL
"""
