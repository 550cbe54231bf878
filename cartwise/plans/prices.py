"""Prices paid per item, per basket and per product.

A line's price is its total, not a unit price, so the price per item of a
basket or product is a quantity-weighted ratio of sums, rounded to cents
half away from zero with exact decimal arithmetic.  Aggregations combine on
the map side, so a product holding a tenth of all lines is summed in
pieces before its single final row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import money_text, pearson_r, rounded_money_ratio

QTY = "quantity_at_tc_prod_id"
PRICE = "total_price_paid_at_tc_prod_id"


def _basket_sums(purchases: DataFrame, key: str, *extra) -> DataFrame:
    return purchases.groupBy(key).agg(
        F.sum(QTY).cast("long").alias("n_items"),
        F.sum(PRICE).cast("decimal(22,2)").alias("_paid"),
        *extra,
    )


def basket_unit_price(purchases: DataFrame) -> DataFrame:
    """Price per item and item count of each basket (``tc_id`` in purchases)."""
    sums = _basket_sums(purchases, "tc_id")
    return sums.select("tc_id", rounded_money_ratio("_paid", "n_items").alias("unit_price"), "n_items")


def product_unit_price(purchases: DataFrame) -> DataFrame:
    """Quantity-weighted price per item, units and baskets of each product."""
    sums = _basket_sums(purchases, "prod_id", F.count_distinct("tc_id").cast("long").alias("n_trips"))
    return sums.select(
        "prod_id", rounded_money_ratio("_paid", "n_items").alias("unit_price"), "n_items", "n_trips"
    )


def price_quantity_correlation(baskets: DataFrame) -> DataFrame:
    """Correlation of basket price per item with basket size, over complete rows."""
    complete = baskets.where(F.col("unit_price").isNotNull() & F.col("n_items").isNotNull())
    return complete.agg(F.count(F.lit(1)).cast("long").alias("n"), pearson_r("unit_price", "n_items").alias("pearson_r"))


def basket_price_literal(purchases: DataFrame) -> DataFrame:
    """Basket listing with one product id and the price per item as formatted text."""
    sums = _basket_sums(purchases, "tc_id", F.min("prod_id").alias("prod_id"))
    price = rounded_money_ratio("_paid", "n_items")
    return sums.select("tc_id", "prod_id", money_text(price).alias("price_text"), "n_items")


def _rounded_cents_sql(num: str, den: str) -> str:
    return f"""CASE WHEN {num} IS NULL OR {den} IS NULL OR {den} = 0 THEN NULL
        ELSE CAST((CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1 ELSE 1 END)
             * ((CAST(abs({num}) * 100 AS HUGEINT) * 2 + abs({den})) // (abs({den}) * 2)) AS DECIMAL(24,0)) / 100 END"""


BASKET_UNIT_PRICE_SQL = f"""
WITH b AS (SELECT tc_id, sum(quantity_at_tc_prod_id) AS n_items, sum(total_price_paid_at_tc_prod_id) AS paid
           FROM purchases GROUP BY tc_id)
SELECT tc_id, CAST({_rounded_cents_sql('paid', 'n_items')} AS DECIMAL(22,2)) AS unit_price,
       CAST(n_items AS BIGINT) AS n_items FROM b
"""

PRODUCT_UNIT_PRICE_SQL = f"""
WITH b AS (SELECT prod_id, sum(quantity_at_tc_prod_id) AS n_items, sum(total_price_paid_at_tc_prod_id) AS paid,
                  count(DISTINCT tc_id) AS n_trips
           FROM purchases GROUP BY prod_id)
SELECT prod_id, CAST({_rounded_cents_sql('paid', 'n_items')} AS DECIMAL(22,2)) AS unit_price,
       CAST(n_items AS BIGINT) AS n_items, CAST(n_trips AS BIGINT) AS n_trips FROM b
"""

PRICE_QUANTITY_CORRELATION_SQL = f"""
WITH b AS (SELECT tc_id, sum(quantity_at_tc_prod_id) AS n_items, sum(total_price_paid_at_tc_prod_id) AS paid
           FROM purchases GROUP BY tc_id),
u AS (SELECT CAST({_rounded_cents_sql('paid', 'n_items')} AS DOUBLE) AS unit_price, CAST(n_items AS DOUBLE) AS n_items
      FROM b),
c AS (SELECT * FROM u WHERE unit_price IS NOT NULL AND n_items IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(unit_price) > 0 AND stddev_samp(n_items) > 0
            THEN covar_samp(unit_price, n_items) / (stddev_samp(unit_price) * stddev_samp(n_items)) END AS pearson_r
FROM c
"""

BASKET_PRICE_LITERAL_SQL = f"""
WITH b AS (SELECT tc_id, min(prod_id) AS prod_id, sum(quantity_at_tc_prod_id) AS n_items,
                  sum(total_price_paid_at_tc_prod_id) AS paid
           FROM purchases GROUP BY tc_id)
SELECT tc_id, prod_id,
       printf('%,.2f', CAST({_rounded_cents_sql('paid', 'n_items')} AS DECIMAL(22,2))) AS price_text,
       CAST(n_items AS BIGINT) AS n_items FROM b
"""
