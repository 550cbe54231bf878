"""Panel census: how many trips, households, stores, products and lines.

All counts are single aggregates that Spark splits into map-side partial
and final steps; distinct counts on skewed keys (one retailer holds a
quarter of trips) are expanded by Spark into a two-level aggregation, so no
key is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trip_count(trips: DataFrame) -> DataFrame:
    """Distinct trip ids among all deliveries."""
    return trips.agg(F.count_distinct("tc_id").cast("long").alias("n_trips"))


def household_count(households: DataFrame) -> DataFrame:
    """Rows of the household table, shoppers or not."""
    return households.agg(F.count(F.lit(1)).cast("long").alias("n_households"))


def _known_store(trips: DataFrame) -> DataFrame:
    store = F.col("tc_retailer_code_store_code")
    return trips.where(store.isNotNull() & (store != 0))


def stores_per_retailer(trips: DataFrame) -> DataFrame:
    """Distinct known stores (code not 0) per retailer; retailers with none are absent."""
    return _known_store(trips).groupBy("tc_retailer_code").agg(
        F.count_distinct("tc_retailer_code_store_code").cast("long").alias("n_stores")
    )


def products_per_category(products: DataFrame) -> DataFrame:
    """Distinct products per category (group); NULL forms its own row."""
    return products.groupBy("group_at_prod_id").agg(F.count_distinct("prod_id").cast("long").alias("n_products"))


def products_per_module(products: DataFrame) -> DataFrame:
    """Distinct products per module; NULL forms its own row."""
    return products.groupBy("module_at_prod_id").agg(F.count_distinct("prod_id").cast("long").alias("n_products"))


def catalog_by_department(products: DataFrame) -> DataFrame:
    """Catalogue size per department: groups, modules and products."""
    return products.groupBy("department_at_prod_id").agg(
        F.count_distinct("group_at_prod_id").cast("long").alias("n_groups"),
        F.count_distinct("module_at_prod_id").cast("long").alias("n_modules"),
        F.count_distinct("prod_id").cast("long").alias("n_products"),
    )


def purchase_count(purchases: DataFrame) -> DataFrame:
    """Purchase lines, identical lines each counted."""
    return purchases.agg(F.count(F.lit(1)).cast("long").alias("n_lines"))


def promoted(include_deals: bool = False):
    """Predicate of a promoted line: a non-zero coupon, or also a deal."""
    coupon = F.coalesce(F.col("coupon_value_at_tc_prod_id") != 0, F.lit(False))
    if include_deals:
        return coupon | F.coalesce(F.col("deal_flag_at_tc_prod_id") == 1, F.lit(False))
    return coupon


def promoted_purchase_count(purchases: DataFrame, include_deals: bool = False) -> DataFrame:
    """Lines bought with a coupon (and, optionally, on a deal)."""
    return purchases.agg(F.count_if(promoted(include_deals)).cast("long").alias("n_lines"))


def panel_census(trips: DataFrame, households: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """The seven census figures as ``metric, value`` rows.

    Each table is scanned once: all figures of a table come from one
    aggregate, and the four one-row results are stacked.
    """
    store = F.col("tc_retailer_code_store_code")
    t = trips.agg(
        F.count_distinct("tc_id").alias("n_trips"),
        F.count_distinct(F.when(store.isNotNull() & (store != 0), F.struct("tc_retailer_code", store))).alias(
            "n_stores"
        ),
    )
    h = households.agg(F.count(F.lit(1)).alias("n_households"))
    p = products.agg(
        (F.count_distinct("group_at_prod_id") + F.max(F.col("group_at_prod_id").isNull().cast("int"))).alias(
            "n_categories"
        ),
        (F.count_distinct("module_at_prod_id") + F.max(F.col("module_at_prod_id").isNull().cast("int"))).alias(
            "n_modules"
        ),
    )
    lines = purchases.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(promoted(False)).alias("n_promoted_lines"),
    )

    def stack(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value"))
                                for n in names])).alias("m")
        ).select("m.metric", "m.value")

    return (
        stack(t, ["n_trips", "n_stores"])
        .unionByName(stack(h, ["n_households"]))
        .unionByName(stack(p, ["n_categories", "n_modules"]))
        .unionByName(stack(lines, ["n_lines", "n_promoted_lines"]))
    )


TRIP_COUNT_SQL = "SELECT CAST(count(DISTINCT tc_id) AS BIGINT) AS n_trips FROM trips"

HOUSEHOLD_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_households FROM households"

STORES_PER_RETAILER_SQL = """
SELECT tc_retailer_code, CAST(count(DISTINCT tc_retailer_code_store_code) AS BIGINT) AS n_stores
FROM trips WHERE tc_retailer_code_store_code <> 0 GROUP BY tc_retailer_code
"""

PRODUCTS_PER_CATEGORY_SQL = """
SELECT group_at_prod_id, CAST(count(DISTINCT prod_id) AS BIGINT) AS n_products FROM products GROUP BY group_at_prod_id
"""

PRODUCTS_PER_MODULE_SQL = """
SELECT module_at_prod_id, CAST(count(DISTINCT prod_id) AS BIGINT) AS n_products FROM products GROUP BY module_at_prod_id
"""

CATALOG_BY_DEPARTMENT_SQL = """
SELECT department_at_prod_id, CAST(count(DISTINCT group_at_prod_id) AS BIGINT) AS n_groups,
       CAST(count(DISTINCT module_at_prod_id) AS BIGINT) AS n_modules,
       CAST(count(DISTINCT prod_id) AS BIGINT) AS n_products
FROM products GROUP BY department_at_prod_id
"""

PURCHASE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_lines FROM purchases"

PROMOTED_PURCHASE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_lines FROM purchases WHERE coupon_value_at_tc_prod_id <> 0
"""

PANEL_CENSUS_REPORT_SQL = """
SELECT 'n_trips' AS metric, CAST(count(DISTINCT tc_id) AS BIGINT) AS value FROM trips
UNION ALL SELECT 'n_households', count(*) FROM households
UNION ALL SELECT 'n_stores', count(*) FROM (SELECT DISTINCT tc_retailer_code, tc_retailer_code_store_code FROM trips
                                           WHERE tc_retailer_code_store_code <> 0)
UNION ALL SELECT 'n_categories', count(*) FROM (SELECT DISTINCT group_at_prod_id FROM products)
UNION ALL SELECT 'n_modules', count(*) FROM (SELECT DISTINCT module_at_prod_id FROM products)
UNION ALL SELECT 'n_lines', count(*) FROM purchases
UNION ALL SELECT 'n_promoted_lines', count(*) FROM purchases WHERE coupon_value_at_tc_prod_id <> 0
"""

PROMOTED_OR_DEAL_PURCHASE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_lines FROM purchases
WHERE coupon_value_at_tc_prod_id <> 0 OR deal_flag_at_tc_prod_id = 1
"""
