"""When each household will need a product category again, by its own buying rhythm."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.plans.trips import CURRENT_TRIPS_CTE

CATEGORY = "group_at_prod_id"


def purchase_days(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """The dates on which each household bought from each category; returns aside, one row for a date."""
    known = products.where(F.col(CATEGORY).isNotNull()).select("prod_id", CATEGORY)
    trips = current.where(F.col("hh_id").isNotNull() & F.col("trip_date").isNotNull()).select("tc_id", "hh_id", "trip_date")
    bought = purchases.where("quantity_at_tc_prod_id > 0").select("tc_id", "prod_id")
    return bought.join(known, "prod_id").join(trips, "tc_id").select("hh_id", CATEGORY, "trip_date").distinct()


def replenishment_reminders(
    purchases: DataFrame, products: DataFrame, current: DataFrame, min_days: int = 3, as_of: dt.date | None = None
) -> DataFrame:
    """Each household's rhythm in the categories that it bought on ``min_days`` or more days.

    ``typical_gap`` is the median number of days between successive purchase
    days, ``due_date`` the last one plus that gap (half days rounded up).
    ``is_due`` tells whether that is ``as_of`` (default: the day of the latest
    trip) or earlier; purchases after ``as_of`` don't count.
    """
    # one row
    today = current.agg(F.lit(as_of).cast("date").alias("_today") if as_of else F.max("trip_date").alias("_today"))
    days = purchase_days(purchases, products, current).crossJoin(F.broadcast(today)).where(F.col("trip_date") <= F.col("_today"))
    own = Window.partitionBy("hh_id", CATEGORY).orderBy("trip_date")
    rhythm = days.withColumn("_gap", F.datediff("trip_date", F.lag("trip_date").over(own))).groupBy("hh_id", CATEGORY).agg(
        F.count(F.lit(1)).alias("n_days"), F.max("trip_date").alias("last_date"),
        F.median("_gap").alias("typical_gap"), F.max("_today").alias("_today"),
    )
    due = F.date_add("last_date", F.floor(F.col("typical_gap") + 0.5).cast("int"))
    return rhythm.where(F.col("n_days") >= min_days).withColumn("due_date", due).select(
        "hh_id", CATEGORY, "n_days", "last_date", "typical_gap", "due_date", (F.col("due_date") <= F.col("_today")).alias("is_due")
    )


REPLENISHMENT_REMINDERS_SQL = CURRENT_TRIPS_CTE + """,
d AS (SELECT DISTINCT hh_id, group_at_prod_id, trip_date FROM purchases JOIN dt USING (tc_id) JOIN products USING (prod_id)
      WHERE group_at_prod_id IS NOT NULL AND quantity_at_tc_prod_id > 0),
g AS (SELECT *, trip_date - lag(trip_date) OVER (PARTITION BY hh_id, group_at_prod_id ORDER BY trip_date) AS gap FROM d),
r AS (SELECT hh_id, group_at_prod_id, count(*) AS n_days, max(trip_date) AS last_date, median(gap)::DOUBLE AS typical_gap
      FROM g GROUP BY ALL HAVING count(*) >= 3)
SELECT hh_id, group_at_prod_id, CAST(n_days AS BIGINT) AS n_days, last_date, typical_gap,
       last_date + CAST(floor(typical_gap + 0.5) AS INT) AS due_date,
       last_date + CAST(floor(typical_gap + 0.5) AS INT) <= (SELECT max(trip_date) FROM ct) AS is_due
FROM r
"""
