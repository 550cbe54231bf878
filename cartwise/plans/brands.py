"""Brand loyalty within product categories: reach, repeat buying and share of the buyers' spend.

Lines are shuffled by household and category, so that one place holds all
brands that a household buys in a category.  There they become one row for each
brand, and the set of brands is a window over those few rows.  Lines aren't
summed before that shuffle: they come spread by trip, where few of them share a
household and a brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import pct
from cartwise.functions.text import WHITE_SPACE
from cartwise.plans.trips import CURRENT_TRIPS_CTE

CATEGORY = "group_at_prod_id"


def household_brands(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """What each household buys of each brand in a category, beside its whole set of brands there.

    ``repeats`` tells whether lines stand on two or more trips, ``n_brands``
    and ``category_spend`` cover all brands of the household in the category,
    and ``first_brand`` is true for one of them.
    """
    brands = products.select(
        "prod_id", CATEGORY, F.upper(F.trim("brand_at_prod_id", F.lit(WHITE_SPACE))).alias("brand")
    ).where(F.col(CATEGORY).isNotNull() & F.col("brand").isNotNull())
    trips = current.where(F.col("hh_id").isNotNull()).select("tc_id", "hh_id")
    lines = purchases.select("tc_id", "prod_id", "total_price_paid_at_tc_prod_id").join(brands, "prod_id").join(trips, "tc_id")
    # this shuffle and the first window's sort also serve the second window
    by_trip = Window.partitionBy("hh_id", CATEGORY, "brand").orderBy("tc_id")
    all_lines = by_trip.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bought = lines.repartition("hh_id", CATEGORY).select(
        "hh_id", CATEGORY, "brand",
        (F.col("tc_id") != F.max("tc_id").over(all_lines)).alias("repeats"),
        F.coalesce(F.sum("total_price_paid_at_tc_prod_id").over(all_lines), F.lit(0)).cast("decimal(22,2)").alias("spend"),
        F.row_number().over(by_trip).alias("_line"),
    ).where(F.col("_line") == 1).drop("_line")
    own = Window.partitionBy("hh_id", CATEGORY)
    return bought.withColumns({
        "n_brands": F.count(F.lit(1)).over(own),
        "category_spend": F.sum("spend").over(own),
        "first_brand": F.col("brand") == F.min("brand").over(own),
    })


def brand_loyalty(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Loyalty figures of every brand in every category it is bought in.

    ``n_loyal`` counts the repeat buyers who have no other brand in the
    category, ``reach_pct`` is the share of the category's households that buy
    the brand, ``need_share_pct`` the brand's share of its buyers' category
    spend (NULL if they spent nothing).
    """
    households = household_brands(purchases, products, current)
    brands = households.groupBy(CATEGORY, "brand").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if("repeats").alias("n_repeat"),
        F.count_if(F.col("repeats") & (F.col("n_brands") == 1)).alias("n_loyal"),
        F.count_if("first_brand").alias("_first"),
        F.sum("spend").cast("decimal(22,2)").alias("spend"),
        F.sum("category_spend").alias("_need"),
    )
    # each household has one first brand, so these add up to the category's households
    reached = F.sum("_first").over(Window.partitionBy(CATEGORY))
    return brands.withColumn("_reached", reached).select(
        CATEGORY, "brand", "n_buyers", "n_repeat", "n_loyal",
        pct("n_buyers", "_reached").alias("reach_pct"), "spend", pct("spend", "_need").alias("need_share_pct"),
    )


BRAND_LOYALTY_SQL = CURRENT_TRIPS_CTE + """,
l AS (SELECT hh_id, tc_id, group_at_prod_id, upper(trim(brand_at_prod_id, E' \\t\\n\\r\\f\\x0b')) AS brand,
             total_price_paid_at_tc_prod_id AS paid
      FROM purchases JOIN ct USING (tc_id) JOIN products USING (prod_id)
      WHERE hh_id IS NOT NULL AND group_at_prod_id IS NOT NULL AND brand_at_prod_id IS NOT NULL),
b AS (SELECT group_at_prod_id, brand, hh_id, count(DISTINCT tc_id) AS trips, coalesce(sum(paid), 0) AS spend FROM l GROUP BY ALL),
c AS (SELECT group_at_prod_id, hh_id, count(*) AS brands, sum(spend) AS need FROM b GROUP BY ALL),
g AS (SELECT group_at_prod_id, count(*) AS households FROM c GROUP BY ALL)
SELECT group_at_prod_id, brand, CAST(count(*) AS BIGINT) AS n_buyers,
       CAST(count(*) FILTER (trips > 1) AS BIGINT) AS n_repeat,
       CAST(count(*) FILTER (trips > 1 AND brands = 1) AS BIGINT) AS n_loyal,
       100.0::DOUBLE * count(*) / any_value(households) AS reach_pct,
       CAST(sum(spend) AS DECIMAL(22,2)) AS spend,
       CASE WHEN sum(need) <> 0 THEN 100.0::DOUBLE * sum(spend) / sum(need) END AS need_share_pct
FROM b JOIN c USING (group_at_prod_id, hh_id) JOIN g USING (group_at_prod_id) GROUP BY group_at_prod_id, brand
"""
