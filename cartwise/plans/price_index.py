"""A monthly price index per department over the products sold in both months.

Lines are summed per product and month first.  A product's price is then
compared with that in the department's month before, and the ratio of two
months is the mean of how the old and the new basket changed in price (the
Fisher index).  Ratios are chained from month to month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import year_month
from cartwise.plans.trips import CURRENT_TRIPS_CTE

DEPARTMENT = "department_at_prod_id"


def product_months(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Quantity and price paid per item of each product and month, from priced lines with a positive quantity."""
    lines = purchases.select(
        "tc_id", "prod_id", F.col("quantity_at_tc_prod_id").alias("quantity"), F.col("total_price_paid_at_tc_prod_id").alias("paid")
    ).where("quantity > 0 and paid is not null")
    trips = current.where(F.col("trip_date").isNotNull()).select("tc_id", year_month("trip_date").alias("year_month"))
    sums = lines.join(trips, "tc_id").groupBy("prod_id", "year_month").agg(
        F.sum("quantity").cast("double").alias("quantity"), F.sum("paid").cast("double").alias("paid")
    )
    return sums.join(products.select("prod_id", DEPARTMENT), "prod_id").select(
        DEPARTMENT, "prod_id", "year_month", "quantity", (F.col("paid") / F.col("quantity")).alias("price")
    )


def department_price_index(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """``price_ratio`` to the department's month before and the chained ``price_index``, 100 in its first month.

    Only the ``n_matched`` products sold in both months count.  The ratio is
    NULL, and the index unchanged, where no products match or their value
    isn't positive.
    """
    months = product_months(purchases, products, current)
    before = Window.partitionBy("prod_id").orderBy("year_month")
    compared = months.withColumn("old", F.lag(F.struct("year_month", "quantity", "price")).over(before))
    # one row for each department, month and month of a product's sale before
    old_price, old_quantity = F.col("old.price"), F.col("old.quantity")
    sums = compared.groupBy(DEPARTMENT, "year_month", F.col("old.year_month").alias("since")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("price") * old_quantity).alias("new_at_old"),
        F.sum(old_price * old_quantity).alias("old_at_old"),
        F.sum(F.col("price") * F.col("quantity")).alias("new_at_new"),
        F.sum(old_price * F.col("quantity")).alias("old_at_new"),
    )
    # only sales in the department's last month with sales are a match
    series = Window.partitionBy(DEPARTMENT).orderBy("year_month")
    values = ["new_at_old", "old_at_old", "new_at_new", "old_at_new"]
    listed = sums.groupBy(DEPARTMENT, "year_month").agg(F.collect_list(F.struct("since", "n", *values)).alias("sums")).withColumn(
        "last_month", F.lag("year_month").over(series)
    )
    match = F.get(F.filter("sums", lambda part: part["since"] == F.col("last_month")), F.lit(0))
    matched = listed.withColumn("match", match)
    positive = F.lit(True)
    for value in values:
        positive = positive & (F.col(f"match.{value}") > 0)
    laspeyres = F.col("match.new_at_old") / F.col("match.old_at_old")
    paasche = F.col("match.new_at_new") / F.col("match.old_at_new")
    ratios = matched.select(
        DEPARTMENT, "year_month", F.coalesce("match.n", F.lit(0)).cast("long").alias("n_matched"),
        F.when(positive, F.sqrt(laspeyres * paasche)).alias("price_ratio"),
    )
    return ratios.withColumn("price_index", 100 * F.coalesce(F.product("price_ratio").over(series), F.lit(1.0)))


DEPARTMENT_PRICE_INDEX_SQL = CURRENT_TRIPS_CTE + """,
m AS (SELECT department_at_prod_id AS d, prod_id, CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS ym,
             sum(quantity_at_tc_prod_id)::DOUBLE AS q,
             sum(total_price_paid_at_tc_prod_id)::DOUBLE / sum(quantity_at_tc_prod_id) AS p
      FROM purchases JOIN ct USING (tc_id) JOIN products USING (prod_id)
      WHERE trip_date IS NOT NULL AND quantity_at_tc_prod_id > 0 AND total_price_paid_at_tc_prod_id IS NOT NULL GROUP BY ALL),
s AS (SELECT d, ym, lag(ym) OVER (PARTITION BY d ORDER BY ym) AS last FROM (SELECT DISTINCT d, ym FROM m)),
r AS (SELECT s.d, s.ym, count(o.prod_id) AS n_matched, sum(n.p * o.q) AS a, sum(o.p * o.q) AS b,
             sum(n.p * n.q) FILTER (o.prod_id IS NOT NULL) AS c, sum(o.p * n.q) AS e
      FROM s JOIN m n ON n.d = s.d AND n.ym = s.ym LEFT JOIN m o ON o.prod_id = n.prod_id AND o.ym = s.last GROUP BY ALL),
t AS (SELECT *, CASE WHEN a > 0 AND b > 0 AND c > 0 AND e > 0 THEN sqrt(a / b * c / e) END AS ratio FROM r)
SELECT d AS department_at_prod_id, ym AS year_month, CAST(n_matched AS BIGINT) AS n_matched, ratio AS price_ratio,
       100 * coalesce(product(ratio) OVER (PARTITION BY d ORDER BY ym), 1) AS price_index
FROM t
"""
