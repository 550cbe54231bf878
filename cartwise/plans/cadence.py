"""Shopping cadence: gaps between trips, lapses, active and skipped months.

All functions take current trips (see :func:`cartwise.plans.trips.current_trips`).
Gaps are taken between shopping days, at most one row per household and day, in
a plain window by household.  Only results that name the previous trip pair
single trips, day by day (:func:`cartwise.operators.with_previous_split`), so
that no household's trips are gathered into one task.  Month
coverage is decided with one grouped aggregate (a household never skips a
month exactly when its distinct active months fill the span from its first
to its last active month), which needs no window at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import year_month, year_month_index
from cartwise.operators import with_previous, with_previous_split
from cartwise.plans.trips import CURRENT_TRIPS_CTE, dated_trips, paid_trips


def trip_gaps(current: DataFrame) -> DataFrame:
    """Days since the household's previous paid trip, one row per paid trip that has one.

    Paid trips are ordered by date, then ``tc_id``; same-day trips give 0.
    """
    paid = paid_trips(current).select("hh_id", "tc_id", "trip_date")
    paired = with_previous_split(paid, "hh_id", "trip_date", "tc_id", ["tc_id", "trip_date"])
    return paired.where(F.col("prev_tc_id").isNotNull()).select(
        "hh_id",
        "tc_id",
        "trip_date",
        "prev_tc_id",
        F.datediff("trip_date", "prev_trip_date").cast("int").alias("gap_days"),
    )


def shopping_day_gaps(current: DataFrame) -> DataFrame:
    """Each household's days with paid trips: ``n_trips`` and ``gap_days`` since the day before (NULL on the first)."""
    days = paid_trips(current).groupBy("hh_id", "trip_date").agg(F.count(F.lit(1)).alias("n_trips"))
    paired = with_previous(days, "hh_id", ["trip_date"], ["trip_date"])
    return paired.select("hh_id", "trip_date", "n_trips", F.datediff("trip_date", "prev_trip_date").alias("gap_days"))


def lapsed_households(current: DataFrame, days: int = 90) -> DataFrame:
    """Households whose longest gap between paid trips exceeds ``days``.

    ``gap_end_date`` is the later date of the longest gap (the earliest such
    date on ties); ``n_lapses`` counts gaps above ``days``.
    """
    lapses = shopping_day_gaps(current).where(F.col("gap_days") > days)
    longest_first = F.struct((-F.col("gap_days")).alias("g"), F.col("trip_date").alias("d"))
    return lapses.groupBy("hh_id").agg(
        F.max("gap_days").cast("int").alias("max_gap_days"),
        F.min_by("trip_date", longest_first).alias("gap_end_date"),
        F.count(F.lit(1)).cast("long").alias("n_lapses"),
    )


def lapsed_household_count(current: DataFrame, days: int = 90) -> DataFrame:
    """Number of households that once went more than ``days`` between paid trips."""
    lapses = shopping_day_gaps(current).where(F.col("gap_days") > days)
    return lapses.agg(F.count_distinct("hh_id").cast("long").alias("n_households"))


def active_months(current: DataFrame) -> DataFrame:
    """Each household's months with any dated trip, paid or not, with the trip count."""
    return (
        dated_trips(current)
        .groupBy("hh_id", year_month("trip_date").alias("year_month"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_trips"))
    )


def skipped_months(current: DataFrame) -> DataFrame:
    """Successive active months of a household more than one month apart."""
    months = active_months(current).select("hh_id", "year_month")
    paired = with_previous(months, "hh_id", ["year_month"], ["year_month"])
    gap = year_month_index("year_month") - year_month_index("prev_year_month")
    return paired.select(
        "hh_id",
        F.col("prev_year_month").cast("int"),
        "year_month",
        gap.cast("int").alias("gap_months"),
    ).where(F.col("gap_months") > 1)


def regular_shoppers(current: DataFrame, coverage: str = "contiguous") -> DataFrame:
    """Households that never skip a month between their first and last active month.

    ``coverage="full"`` also requires activity in every month from the
    earliest to the latest active month of all trips.
    """
    if coverage not in ("contiguous", "full"):
        raise ValueError(f"coverage must be 'contiguous' or 'full', not {coverage!r}")
    months = active_months(current)
    spans = months.groupBy("hh_id").agg(
        F.min("year_month").alias("first_year_month"),
        F.max("year_month").alias("last_year_month"),
        F.count(F.lit(1)).cast("long").alias("n_months"),
    )
    span_len = year_month_index("last_year_month") - year_month_index("first_year_month") + 1
    regular = spans.where(span_len == F.col("n_months"))
    if coverage == "full":
        # A single row: the panel's first and last active month.
        bounds = months.agg(F.min("year_month").alias("lo"), F.max("year_month").alias("hi"))
        regular = (
            regular.crossJoin(F.broadcast(bounds))
            .where((F.col("first_year_month") == F.col("lo")) & (F.col("last_year_month") == F.col("hi")))
            .drop("lo", "hi")
        )
    return regular.select("hh_id", F.col("first_year_month").cast("int"), F.col("last_year_month").cast("int"),
                          "n_months")


def regular_shopper_trips(current: DataFrame, coverage: str = "contiguous") -> DataFrame:
    """All current trips of regular shoppers (see :func:`regular_shoppers`), dated or not, paid or not."""
    regular = regular_shoppers(current, coverage).select("hh_id")
    return current.join(regular, "hh_id", "left_semi").select(
        "tc_id", "hh_id", "tc_date", "tc_retailer_code", "tc_retailer_code_store_code", "tc_total_spent"
    )


def household_monthly_spend(current: DataFrame) -> DataFrame:
    """Receipt spend, trips and retailers per household and month (dated trips)."""
    return (
        dated_trips(current)
        .groupBy("hh_id", year_month("trip_date").alias("year_month"))
        .agg(
            F.sum("tc_total_spent").cast("decimal(22,2)").alias("spend"),
            F.count(F.lit(1)).cast("long").alias("n_trips"),
            F.count_distinct("tc_retailer_code").cast("long").alias("n_retailers"),
        )
    )


def retailer_switch_counts(current: DataFrame) -> DataFrame:
    """Transitions between the retailers of successive dated trips of a household."""
    trips = dated_trips(current).select("hh_id", "tc_id", "trip_date", "tc_retailer_code")
    paired = with_previous_split(trips, "hh_id", "trip_date", "tc_id", ["tc_retailer_code"])
    # Retailer codes are never NULL, so only a household's first trip lacks a predecessor.
    pairs = paired.where(F.col("prev_tc_retailer_code").isNotNull())
    return pairs.groupBy(
        F.col("prev_tc_retailer_code").alias("from_retailer"),
        F.col("tc_retailer_code").alias("to_retailer"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_transitions"),
        F.count_distinct("hh_id").cast("long").alias("n_households"),
    )


TRIP_GAPS_SQL = CURRENT_TRIPS_CTE + """,
g AS (
  SELECT hh_id, tc_id, trip_date,
         lag(tc_id) OVER w AS prev_tc_id, lag(trip_date) OVER w AS prev_date
  FROM pt WINDOW w AS (PARTITION BY hh_id ORDER BY trip_date, tc_id))
SELECT hh_id, tc_id, trip_date, prev_tc_id, CAST(trip_date - prev_date AS INT) AS gap_days
FROM g WHERE prev_tc_id IS NOT NULL
"""

GAPS_CTE = CURRENT_TRIPS_CTE + """,
g0 AS (
  SELECT hh_id, tc_id, trip_date, lag(tc_id) OVER w AS prev_tc_id, lag(trip_date) OVER w AS prev_date
  FROM pt WINDOW w AS (PARTITION BY hh_id ORDER BY trip_date, tc_id)),
gaps AS (SELECT hh_id, tc_id, trip_date, CAST(trip_date - prev_date AS INT) AS gap_days
         FROM g0 WHERE prev_tc_id IS NOT NULL)
"""

LAPSED_HOUSEHOLD_COUNT_SQL = GAPS_CTE + """
SELECT CAST(count(DISTINCT hh_id) AS BIGINT) AS n_households FROM gaps WHERE gap_days > 90
"""

LAPSED_HOUSEHOLDS_SQL = GAPS_CTE + """,
m AS (SELECT hh_id, max(gap_days) AS max_gap_days, count(*) FILTER (WHERE gap_days > 90) AS n_lapses
      FROM gaps GROUP BY hh_id)
SELECT m.hh_id, CAST(m.max_gap_days AS INT) AS max_gap_days,
       (SELECT min(g.trip_date) FROM gaps g WHERE g.hh_id = m.hh_id AND g.gap_days = m.max_gap_days) AS gap_end_date,
       CAST(m.n_lapses AS BIGINT) AS n_lapses
FROM m WHERE m.max_gap_days > 90
"""

_ACTIVE_CTE = CURRENT_TRIPS_CTE + """,
am AS (SELECT hh_id, CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS year_month, count(*) AS n_trips
       FROM dt GROUP BY ALL)
"""

ACTIVE_MONTHS_SQL = _ACTIVE_CTE + """
SELECT hh_id, year_month, CAST(n_trips AS BIGINT) AS n_trips FROM am
"""

SKIPPED_MONTHS_SQL = _ACTIVE_CTE + """,
s AS (SELECT hh_id, year_month, lag(year_month) OVER (PARTITION BY hh_id ORDER BY year_month) AS prev_year_month
      FROM am)
SELECT hh_id, CAST(prev_year_month AS INT) AS prev_year_month, year_month,
       CAST((year_month // 100 * 12 + year_month % 100) - (prev_year_month // 100 * 12 + prev_year_month % 100) AS INT)
         AS gap_months
FROM s
WHERE prev_year_month IS NOT NULL
  AND (year_month // 100 * 12 + year_month % 100) - (prev_year_month // 100 * 12 + prev_year_month % 100) > 1
"""

_REGULAR_CTE = _ACTIVE_CTE + """,
sp AS (SELECT hh_id, min(year_month) AS first_year_month, max(year_month) AS last_year_month, count(*) AS n_months
       FROM am GROUP BY hh_id),
reg AS (SELECT * FROM sp
        WHERE (last_year_month // 100 * 12 + last_year_month % 100)
            - (first_year_month // 100 * 12 + first_year_month % 100) + 1 = n_months)
"""

REGULAR_SHOPPERS_SQL = _REGULAR_CTE + """
SELECT hh_id, CAST(first_year_month AS INT) AS first_year_month, CAST(last_year_month AS INT) AS last_year_month,
       CAST(n_months AS BIGINT) AS n_months FROM reg
"""

REGULAR_SHOPPERS_FULL_SQL = _REGULAR_CTE + """
SELECT hh_id, CAST(first_year_month AS INT) AS first_year_month, CAST(last_year_month AS INT) AS last_year_month,
       CAST(n_months AS BIGINT) AS n_months FROM reg
WHERE first_year_month = (SELECT min(year_month) FROM am) AND last_year_month = (SELECT max(year_month) FROM am)
"""

# Regular-shopper trips, reused by the loyalty SQL.
REGULAR_TRIPS_CTE = _REGULAR_CTE + """,
rt AS (SELECT tc_id, hh_id, tc_date, tc_retailer_code, tc_retailer_code_store_code, tc_total_spent
       FROM ct WHERE hh_id IN (SELECT hh_id FROM reg))
"""

REGULAR_SHOPPER_TRIPS_SQL = REGULAR_TRIPS_CTE + """
SELECT * FROM rt
"""

HOUSEHOLD_MONTHLY_SPEND_SQL = CURRENT_TRIPS_CTE + """
SELECT hh_id, CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS year_month,
       CAST(sum(tc_total_spent) AS DECIMAL(22,2)) AS spend, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(DISTINCT tc_retailer_code) AS BIGINT) AS n_retailers
FROM dt GROUP BY ALL
"""

RETAILER_SWITCH_COUNTS_SQL = CURRENT_TRIPS_CTE + """,
p AS (SELECT hh_id, tc_retailer_code AS to_retailer,
             lag(tc_retailer_code) OVER (PARTITION BY hh_id ORDER BY trip_date, tc_id) AS from_retailer
      FROM dt)
SELECT from_retailer, to_retailer, CAST(count(*) AS BIGINT) AS n_transitions,
       CAST(count(DISTINCT hh_id) AS BIGINT) AS n_households
FROM p WHERE from_retailer IS NOT NULL GROUP BY ALL
"""
