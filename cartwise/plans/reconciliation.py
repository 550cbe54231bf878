"""Receipt totals against purchase lines: do the two measures of spend agree?

Lines are summed per trip before they meet the trips, so the join moves one
row per trip.  Amounts are compared as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.plans.trips import CURRENT_TRIPS_CTE

PRICE = "total_price_paid_at_tc_prod_id"
COUPON = "coupon_value_at_tc_prod_id"


def trip_reconciliation(purchases: DataFrame, current: DataFrame) -> DataFrame:
    """Every current trip with its receipt total, its line total and one ``status``.

    A line total adds up the prices paid less coupons; lines without a price
    are left out.  The status is the first that applies: ``no_total`` (no
    receipt total), ``no_lines``, ``unpriced`` (a line has no price),
    ``equal``, ``receipt_higher`` or ``receipt_lower``.
    """
    lines = purchases.groupBy("tc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(PRICE).alias("_priced"),
        F.coalesce(F.sum(F.when(F.col(PRICE).isNotNull(), F.col(PRICE) - F.col(COUPON))), F.lit(0)).cast("decimal(22,2)").alias("line_total"),
    )
    receipt, total = F.col("tc_total_spent"), F.col("line_total")
    status = (
        F.when(receipt.isNull(), "no_total")
        .when(F.col("n_lines").isNull(), "no_lines")
        .when(F.col("_priced") < F.col("n_lines"), "unpriced")
        .when(receipt == total, "equal")
        .when(receipt > total, "receipt_higher")
        .otherwise("receipt_lower")
    )
    return current.join(lines, "tc_id", "left").select(
        "tc_id", "hh_id", "trip_date", "tc_retailer_code", "tc_total_spent",
        F.coalesce(total, F.lit(0)).cast("decimal(22,2)").alias("line_total"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        status.alias("status"),
    )


def receipt_reconciliation(reconciled: DataFrame) -> DataFrame:
    """Trips and both amounts per retailer and status; takes :func:`trip_reconciliation`."""
    return reconciled.groupBy("tc_retailer_code", "status").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.coalesce(F.sum("tc_total_spent"), F.lit(0)).cast("decimal(22,2)").alias("receipt_total"),
        F.sum("line_total").cast("decimal(22,2)").alias("line_total"),
    )


RECEIPT_RECONCILIATION_SQL = CURRENT_TRIPS_CTE + """,
l AS (SELECT tc_id, count(*) AS n, count(total_price_paid_at_tc_prod_id) AS priced,
             coalesce(sum(total_price_paid_at_tc_prod_id - coupon_value_at_tc_prod_id), 0) AS line_total
      FROM purchases GROUP BY tc_id),
s AS (SELECT tc_retailer_code, tc_total_spent, line_total,
             CASE WHEN tc_total_spent IS NULL THEN 'no_total' WHEN n IS NULL THEN 'no_lines'
                  WHEN priced < n THEN 'unpriced' WHEN tc_total_spent = line_total THEN 'equal'
                  WHEN tc_total_spent > line_total THEN 'receipt_higher' ELSE 'receipt_lower' END AS status
      FROM ct LEFT JOIN l USING (tc_id))
SELECT tc_retailer_code, status, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(coalesce(sum(tc_total_spent), 0) AS DECIMAL(22,2)) AS receipt_total,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2)) AS line_total
FROM s GROUP BY ALL
"""
