"""Current trips: one valid row per trip out of repeated and corrected deliveries.

Every trip analysis starts here.  A trip (``tc_id``) can be delivered more
than once: exact copies, and corrected re-sends with a later ``loaded_at``.
The current row is the latest load; ties go to the greatest total (NULL
lowest), then the greatest store code.  Its text date is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import parse_trip_date, year_month
from cartwise.operators import latest_per_key

# Ordering that picks the current delivery of a trip, most important first.
CURRENT_ORDER = ["loaded_at", "tc_total_spent", "tc_retailer_code_store_code"]

TRIP_COLUMNS = [
    "tc_id",
    "hh_id",
    "tc_date",
    "tc_retailer_code",
    "tc_retailer_code_store_code",
    "tc_total_spent",
    "loaded_at",
]


def current_trips(trips: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per distinct ``tc_id``: its current delivery plus ``trip_date`` and ``n_versions``.

    With ``copies``, ``trips`` holds already de-duplicated rows and that
    column says how often each was delivered, so ``n_versions`` still counts
    every delivery.
    """
    columns = TRIP_COLUMNS + ([copies] if copies else [])
    latest = latest_per_key(trips.select(*columns), "tc_id", CURRENT_ORDER, count_as="n_versions", weight=copies)
    return latest.select(
        "tc_id",
        "hh_id",
        "tc_date",
        parse_trip_date("tc_date").alias("trip_date"),
        "tc_retailer_code",
        "tc_retailer_code_store_code",
        "tc_total_spent",
        "loaded_at",
        F.col("n_versions").cast("long"),
    )


def dated_trips(current: DataFrame) -> DataFrame:
    """Current trips of a known household with a valid date, paid or not."""
    return current.where(F.col("hh_id").isNotNull() & F.col("trip_date").isNotNull())


def paid_trips(current: DataFrame) -> DataFrame:
    """Dated current trips with a non-NULL, non-zero receipt total."""
    return dated_trips(current).where(F.col("tc_total_spent").isNotNull() & (F.col("tc_total_spent") != 0))


def trip_calendar(current: DataFrame, paid_only: bool = False) -> DataFrame:
    """Each current trip with its date and calendar keys (``year``, ``month``, ``year_month``)."""
    df = current
    if paid_only:
        df = df.where(F.col("tc_total_spent").isNotNull() & (F.col("tc_total_spent") != 0))
    return df.select(
        "tc_id",
        "hh_id",
        "trip_date",
        F.year("trip_date").cast("int").alias("year"),
        F.month("trip_date").cast("int").alias("month"),
        year_month("trip_date").alias("year_month"),
        "tc_retailer_code",
        "tc_total_spent",
    )


# DuckDB: current trips as CTEs ``cur`` (latest delivery with n_versions) and
# ``ct`` (with the parsed trip_date).  Other SQL in the library builds on it.
CURRENT_TRIPS_CTE = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY tc_id ORDER BY loaded_at DESC,
                            tc_total_spent DESC NULLS LAST,
                            tc_retailer_code_store_code DESC) AS rn_,
         count(*) OVER (PARTITION BY tc_id) AS n_versions
  FROM trips),
ct AS (
  SELECT tc_id, hh_id, tc_date,
         CASE WHEN regexp_full_match(tc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(tc_date, '%Y-%m-%d') AS DATE) END AS trip_date,
         tc_retailer_code, tc_retailer_code_store_code, tc_total_spent, loaded_at, n_versions
  FROM ranked WHERE rn_ = 1),
dt AS (SELECT * FROM ct WHERE hh_id IS NOT NULL AND trip_date IS NOT NULL),
pt AS (SELECT * FROM dt WHERE tc_total_spent IS NOT NULL AND tc_total_spent <> 0)
"""

CURRENT_TRIPS_SQL = CURRENT_TRIPS_CTE + """
SELECT tc_id, hh_id, tc_date, trip_date, tc_retailer_code, tc_retailer_code_store_code,
       tc_total_spent, loaded_at, n_versions FROM ct
"""

TRIP_CALENDAR_SQL = CURRENT_TRIPS_CTE + """
SELECT tc_id, hh_id, trip_date, CAST(year(trip_date) AS INT) AS year,
       CAST(month(trip_date) AS INT) AS month,
       CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS year_month,
       tc_retailer_code, tc_total_spent
FROM ct
"""

CURRENT_STREAM_SQL = CURRENT_TRIPS_CTE + """
SELECT tc_id, hh_id, tc_date, tc_retailer_code, tc_retailer_code_store_code, tc_total_spent, loaded_at FROM ct
"""

RETAILER_MONTH_TRIPS_SQL = CURRENT_TRIPS_CTE + """
SELECT tc_retailer_code, CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS year_month,
       CAST(count(*) AS BIGINT) AS n_trips, CAST(count(DISTINCT hh_id) AS BIGINT) AS n_households,
       CAST(sum(tc_total_spent) AS DECIMAL(22,2)) AS spend
FROM ct WHERE trip_date IS NOT NULL GROUP BY ALL
"""

PAID_TRIP_CALENDAR_SQL = CURRENT_TRIPS_CTE + """
SELECT tc_id, hh_id, trip_date, CAST(year(trip_date) AS INT) AS year,
       CAST(month(trip_date) AS INT) AS month,
       CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS year_month,
       tc_retailer_code, tc_total_spent
FROM ct WHERE tc_total_spent IS NOT NULL AND tc_total_spent <> 0
"""
