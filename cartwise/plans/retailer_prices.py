"""Which chains are dear: what each retailer's shoppers paid, against the same products elsewhere in the same month.

Lines are summed per retailer, product and month first.  What other retailers
took for a product is then the month's total less the retailer's own part, so
no retailer is joined to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import year_month
from cartwise.plans.private_label import private_label_products
from cartwise.plans.trips import CURRENT_TRIPS_CTE


def retailer_price_comparison(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """``price_level`` of each retailer: 100 means that its shoppers paid what others charge, more means dearer.

    Only the ``n_matched`` products and months that another retailer sold,
    too, count.  Store brands differ between chains and are left out.
    """
    lines = purchases.select(
        "tc_id", "prod_id", F.col("quantity_at_tc_prod_id").alias("n"), F.col("total_price_paid_at_tc_prod_id").alias("paid")
    ).where("n > 0 and paid is not null")
    branded = lines.join(private_label_products(products).select("prod_id"), "prod_id", "left_anti")
    trips = current.where(F.col("trip_date").isNotNull()).select("tc_id", "tc_retailer_code", year_month("trip_date").alias("year_month"))
    cells = branded.join(trips, "tc_id").groupBy("tc_retailer_code", "prod_id", "year_month").agg(
        F.sum("n").alias("n"), F.sum("paid").alias("paid")
    )
    # one row for each retailer that sold the product in the month
    everywhere = Window.partitionBy("prod_id", "year_month")
    others = cells.withColumns({
        "_matched": F.count(F.lit(1)).over(everywhere) > 1,
        "_n": F.sum("n").over(everywhere) - F.col("n"),
        "_paid": F.sum("paid").over(everywhere) - F.col("paid"),
    })
    elsewhere = F.col("n") * F.try_divide(F.col("_paid").cast("double"), F.col("_n"))
    levels = others.groupBy("tc_retailer_code").agg(
        F.count_if("_matched").alias("n_matched"),
        F.coalesce(F.sum(F.when(F.col("_matched"), F.col("paid"))), F.lit(0)).cast("decimal(22,2)").alias("paid"),
        F.coalesce(F.sum(F.when(F.col("_matched"), elsewhere)), F.lit(0.0)).alias("paid_elsewhere"),
    )
    level = 100 * F.col("paid").cast("double") / F.col("paid_elsewhere")
    return levels.withColumn("price_level", F.when(F.col("paid_elsewhere") > 0, level))


RETAILER_PRICE_COMPARISON_SQL = CURRENT_TRIPS_CTE + """,
c AS (SELECT tc_retailer_code AS r, prod_id AS p, year(trip_date) * 100 + month(trip_date) AS m,
             sum(quantity_at_tc_prod_id) AS n, sum(total_price_paid_at_tc_prod_id) AS paid
      FROM purchases JOIN ct USING (tc_id)
      WHERE trip_date IS NOT NULL AND quantity_at_tc_prod_id > 0 AND total_price_paid_at_tc_prod_id IS NOT NULL
        AND prod_id NOT IN (SELECT prod_id FROM products WHERE upper(trim(brand_at_prod_id, E' \\t\\n\\r\\f\\x0b')) = 'CTL BR')
      GROUP BY ALL),
o AS (SELECT a.r, a.p, a.m, a.n, a.paid, sum(b.paid)::DOUBLE / sum(b.n) AS price
      FROM c a LEFT JOIN c b ON a.p = b.p AND a.m = b.m AND a.r <> b.r GROUP BY ALL)
SELECT r AS tc_retailer_code, CAST(count(price) AS BIGINT) AS n_matched,
       CAST(coalesce(sum(paid) FILTER (price IS NOT NULL), 0) AS DECIMAL(22,2)) AS paid,
       coalesce(sum(n * price), 0)::DOUBLE AS paid_elsewhere,
       CASE WHEN sum(n * price) > 0 THEN 100 * (sum(paid) FILTER (price IS NOT NULL))::DOUBLE / sum(n * price) END AS price_level
FROM o GROUP BY r
"""
