"""Monthly behaviour: items, lines, trips and gaps per household and month.

Means are taken over households present in a period; absent households are
not counted as zero.  ``grain="month"`` groups by month of the year (merging
years), ``grain="year_month"`` by calendar month.  Lines are attached to
their trip's household and date with one left join on ``tc_id``, after
being summed per trip where only totals are needed; the monthly results
themselves are tiny (one row per period).  A study that needs several of
them stores the totals per household and period once and passes them on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import pearson_r, period
from cartwise.plans.cadence import GAPS_CTE, shopping_day_gaps
from cartwise.plans.prices import PRICE, QTY
from cartwise.plans.trips import CURRENT_TRIPS_CTE, dated_trips


def dated_purchases(purchases: DataFrame, current: DataFrame) -> DataFrame:
    """Every purchase line with its trip's household and date; orphans get NULLs."""
    trip_keys = current.select("tc_id", "hh_id", "trip_date")
    lines = purchases.select("tc_id", "prod_id", "quantity_at_tc_prod_id")
    joined = lines.join(trip_keys, "tc_id", "left")
    return joined.select(
        "tc_id",
        "hh_id",
        "trip_date",
        F.year("trip_date").cast("int").alias("year"),
        F.month("trip_date").cast("int").alias("month"),
        "prod_id",
        "quantity_at_tc_prod_id",
    )


def basket_totals(purchases: DataFrame) -> DataFrame:
    """Items, amount paid and lines per trip id found in purchases (combined on the map side).

    Sums keep the names of their columns, so that the totals can stand in for
    the lines wherever these are only summed per trip.
    """
    return purchases.groupBy("tc_id").agg(
        F.sum(QTY).alias(QTY), F.sum(PRICE).alias(PRICE), F.count(F.lit(1)).alias("n_lines")
    )


def household_periods(baskets: DataFrame, current: DataFrame, grain: str = "month") -> DataFrame:
    """Items and dated lines per (period, household), from :func:`basket_totals`.

    Lines are summed per trip before meeting the trips, so the join moves
    one row per trip rather than one per line.  Lines of unknown trips keep a
    NULL household and period, as in :func:`dated_purchases`.
    """
    trips = current.select("tc_id", "hh_id", "trip_date")
    joined = baskets.join(trips, "tc_id", "left")
    return joined.groupBy(period("trip_date", grain).alias("period"), "hh_id").agg(
        F.sum(QTY).alias("items"),
        F.sum(F.when(F.col("trip_date").isNotNull(), F.col("n_lines")).otherwise(F.lit(0))).alias("n_lines"),
    )


def monthly_avg_items(purchases: DataFrame, current: DataFrame, grain: str = "month",
                      households: DataFrame | None = None) -> DataFrame:
    """Mean items per household and period; undated lines form a NULL period.

    ``households`` is the stored :func:`household_periods` of these tables, if there is one.
    """
    per = households or household_periods(basket_totals(purchases), current, grain)
    return per.groupBy("period").agg(F.avg("items").cast("double").alias("avg_items"))


def monthly_avg_lines(purchases: DataFrame, current: DataFrame, grain: str = "month",
                      households: DataFrame | None = None) -> DataFrame:
    """Mean dated lines per household and period (the NULL period has 0).

    ``households`` is as in :func:`monthly_avg_items`.
    """
    per = households or household_periods(basket_totals(purchases), current, grain)
    return per.groupBy("period").agg(F.avg("n_lines").cast("double").alias("avg_lines"))


def monthly_avg_trips(current: DataFrame, grain: str = "month") -> DataFrame:
    """Mean distinct trips per household and period, over dated current trips."""
    per = dated_trips(current).groupBy(period("trip_date", grain).alias("period"), "hh_id").agg(
        F.count_distinct("tc_id").alias("n_trips")
    )
    return per.groupBy("period").agg(F.avg("n_trips").cast("double").alias("avg_trips"))


def monthly_avg_gap(current: DataFrame, grain: str = "month") -> DataFrame:
    """Mean of household mean gaps; a gap belongs to the later trip's period.

    Every paid trip but a household's first has a gap; further trips of a day have 0.
    """
    n_gaps = F.col("n_trips") - F.col("gap_days").isNull().cast("int")
    per = shopping_day_gaps(current).groupBy(period("trip_date", grain).alias("period"), "hh_id").agg(
        F.try_divide(F.coalesce(F.sum("gap_days"), F.lit(0)), F.sum(n_gaps)).alias("g")
    )
    return per.where(F.col("g").isNotNull()).groupBy("period").agg(F.avg("g").cast("double").alias("avg_gap_days"))


def monthly_items_vs_trips(purchases: DataFrame, current: DataFrame, grain: str = "month",
                           households: DataFrame | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Items, lines and trips per household side by side, for periods present in all three.

    ``households`` is as in :func:`monthly_avg_items`, ``trips`` the stored :func:`monthly_avg_trips`.
    """
    # Trip ids are always present; stating it on both uses of the trips (the join
    # with the lines infers it anyway) lets them share one dedup shuffle.
    keyed = current.where(F.col("tc_id").isNotNull())
    per = households or household_periods(basket_totals(purchases), keyed, grain)
    items_lines = per.groupBy("period").agg(
        F.avg("items").cast("double").alias("avg_items"), F.avg("n_lines").cast("double").alias("avg_lines")
    )
    trips = trips or monthly_avg_trips(keyed, grain)
    return (
        items_lines.where(F.col("period").isNotNull())
        .join(trips, "period")
        .select("period", "avg_items", "avg_lines", "avg_trips")
    )


def items_trips_correlation(monthly: DataFrame) -> DataFrame:
    """Pearson correlation of ``avg_items`` with ``avg_trips`` across periods."""
    return monthly.agg(
        F.count(F.lit(1)).cast("long").alias("n"), pearson_r("avg_items", "avg_trips").alias("pearson_r")
    )


def monthly_behaviour(series: DataFrame, gaps: DataFrame) -> DataFrame:
    """:func:`monthly_items_vs_trips` with the mean gap of the same period (NULL without gaps)."""
    return series.join(gaps, "period", "left").select(
        "period", "avg_items", "avg_lines", "avg_trips", "avg_gap_days"
    )


def _period_sql(grain: str, col: str = "trip_date") -> str:
    if grain == "month":
        return f"CAST(month({col}) AS INT)"
    return f"CAST(year({col}) * 100 + month({col}) AS INT)"


DATED_LINES_CTE = CURRENT_TRIPS_CTE + """,
dl AS (SELECT p.tc_id, c.hh_id, c.trip_date, p.prod_id, p.quantity_at_tc_prod_id
       FROM purchases p LEFT JOIN ct c ON c.tc_id = p.tc_id)
"""

DATED_PURCHASES_SQL = DATED_LINES_CTE + """
SELECT tc_id, hh_id, trip_date, CAST(year(trip_date) AS INT) AS year, CAST(month(trip_date) AS INT) AS month,
       prod_id, quantity_at_tc_prod_id FROM dl
"""


def _items_lines_sql(grain: str) -> str:
    return DATED_LINES_CTE + f""",
hp AS (SELECT {_period_sql(grain)} AS period, hh_id, sum(quantity_at_tc_prod_id) AS items,
              count(trip_date) AS n_lines FROM dl GROUP BY ALL)
"""


def _trips_sql(grain: str) -> str:
    return f""",
tp AS (SELECT {_period_sql(grain)} AS period, hh_id, count(DISTINCT tc_id) AS n_trips FROM dt GROUP BY ALL),
atr AS (SELECT period, CAST(avg(n_trips) AS DOUBLE) AS avg_trips FROM tp GROUP BY period)
"""


MONTHLY_AVG_ITEMS_SQL = _items_lines_sql("month") + """
SELECT period, CAST(avg(items) AS DOUBLE) AS avg_items FROM hp GROUP BY period
"""

MONTHLY_AVG_LINES_SQL = _items_lines_sql("month") + """
SELECT period, CAST(avg(n_lines) AS DOUBLE) AS avg_lines FROM hp GROUP BY period
"""

MONTHLY_AVG_TRIPS_SQL = CURRENT_TRIPS_CTE + _trips_sql("month") + """
SELECT period, avg_trips FROM atr
"""

MONTHLY_AVG_GAP_SQL = GAPS_CTE + """,
hg AS (SELECT CAST(month(trip_date) AS INT) AS period, hh_id, avg(gap_days) AS g FROM gaps GROUP BY ALL)
SELECT period, CAST(avg(g) AS DOUBLE) AS avg_gap_days FROM hg GROUP BY period
"""


def items_vs_trips_sql(grain: str) -> str:
    return _items_lines_sql(grain) + _trips_sql(grain) + """,
il AS (SELECT period, CAST(avg(items) AS DOUBLE) AS avg_items, CAST(avg(n_lines) AS DOUBLE) AS avg_lines
       FROM hp GROUP BY period),
mv AS (SELECT il.period, il.avg_items, il.avg_lines, atr.avg_trips FROM il JOIN atr ON atr.period = il.period
       WHERE il.period IS NOT NULL)
"""


MONTHLY_ITEMS_VS_TRIPS_SQL = items_vs_trips_sql("month") + """
SELECT period, avg_items, avg_lines, avg_trips FROM mv
"""

ITEMS_TRIPS_CORRELATION_SQL = items_vs_trips_sql("month") + """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(avg_items) > 0 AND stddev_samp(avg_trips) > 0
            THEN covar_samp(avg_items, avg_trips) / (stddev_samp(avg_items) * stddev_samp(avg_trips)) END AS pearson_r
FROM mv
"""

# The same statements at calendar-month grain.
MONTHLY_AVG_ITEMS_BY_YEAR_MONTH_SQL = _items_lines_sql("year_month") + """
SELECT period, CAST(avg(items) AS DOUBLE) AS avg_items FROM hp GROUP BY period
"""

MONTHLY_AVG_LINES_BY_YEAR_MONTH_SQL = _items_lines_sql("year_month") + """
SELECT period, CAST(avg(n_lines) AS DOUBLE) AS avg_lines FROM hp GROUP BY period
"""

MONTHLY_AVG_TRIPS_BY_YEAR_MONTH_SQL = CURRENT_TRIPS_CTE + _trips_sql("year_month") + """
SELECT period, avg_trips FROM atr
"""

MONTHLY_ITEMS_VS_TRIPS_BY_YEAR_MONTH_SQL = items_vs_trips_sql("year_month") + """
SELECT period, avg_items, avg_lines, avg_trips FROM mv
"""
