"""Income adjusted for household size, its median, bands and band behaviour.

Adjusted income is the income bracket over the square root of household
size, rounded to three decimals; a size of 0 or below, or a missing income,
gives no adjusted income, no rank and no band.  Bands use fixed cut-offs:
``low`` below 10, ``medium`` 10 to 18 inclusive, ``high`` above 18.

The ranking across all households uses the partitioned global numbering
of :func:`cartwise.operators.global_row_number` rather than an
unpartitioned window.  Medians and percentiles are lower percentiles (a
value of the data, never an interpolation), computed from value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import pct, year_month
from cartwise.operators import global_row_number, lower_percentiles
from cartwise.plans.cadence import household_monthly_spend
from cartwise.plans.loyalty import WALLET_CTE
from cartwise.plans.trips import CURRENT_TRIPS_CTE, dated_trips

# Default band cut-offs on the rounded adjusted income.
LOW_CUTOFF = 10
HIGH_CUTOFF = 18


def adjusted_income_values(households: DataFrame) -> DataFrame:
    """``hh_id, hh_income, hh_size, adjusted_income`` for every household (no rank)."""
    size = F.col("hh_size")
    adjusted = F.when(
        size.isNotNull() & (size > 0) & F.col("hh_income").isNotNull(),
        F.round(F.col("hh_income").cast("double") / F.sqrt(size.cast("double")), 3),
    )
    return households.select("hh_id", "hh_income", "hh_size", adjusted.alias("adjusted_income"))


def adjusted_income(households: DataFrame) -> DataFrame:
    """Adjusted income with a gapless rank by (adjusted income, ``hh_id``)."""
    values = adjusted_income_values(households)
    ranked = global_row_number(
        values.where(F.col("adjusted_income").isNotNull()), ["adjusted_income", "hh_id"], "income_rank"
    )
    unranked = values.where(F.col("adjusted_income").isNull()).withColumn(
        "income_rank", F.lit(None).cast("long")
    )
    return ranked.unionByName(unranked).select(
        "hh_id", "hh_income", "hh_size", "adjusted_income", "income_rank"
    )


def median_adjusted_income(households: DataFrame) -> DataFrame:
    """Lower median of the non-NULL adjusted incomes, with their count."""
    values = adjusted_income_values(households).where(F.col("adjusted_income").isNotNull())
    one = values.withColumn("_all", F.lit(1))
    med = lower_percentiles(one, ["_all"], "adjusted_income", {"median_income": 0.5})
    n = values.agg(F.count(F.lit(1)).cast("long").alias("n"), F.lit(1).alias("_all"))
    return n.join(med, "_all", "left").select("n", F.col("median_income").cast("double"))


def median_income_range(median: DataFrame) -> DataFrame:
    """Two thirds of the median to twice the median."""
    m = F.col("median_income")
    return median.select(
        m, (F.lit(2.0) * m / F.lit(3.0)).alias("lower_bound"), (F.lit(2.0) * m).alias("upper_bound")
    )


def band(adjusted: str = "adjusted_income", low: float = LOW_CUTOFF, high: float = HIGH_CUTOFF):
    """Band label of an adjusted income: low, medium (both ends included) or high."""
    a = F.col(adjusted)
    return (
        F.when(a < low, F.lit("low"))
        .when(a <= high, F.lit("medium"))
        .when(a > high, F.lit("high"))
    )


def banded_households(households: DataFrame, low: float = LOW_CUTOFF, high: float = HIGH_CUTOFF) -> DataFrame:
    """``hh_id, band`` of every household with an adjusted income."""
    values = adjusted_income_values(households)
    return values.select("hh_id", band("adjusted_income", low, high).alias("band")).where(F.col("band").isNotNull())


def income_band_counts(households: DataFrame, low: float = LOW_CUTOFF, high: float = HIGH_CUTOFF) -> DataFrame:
    """Households per band and their share of all households, unbanded ones included."""
    values = adjusted_income_values(households).select(band("adjusted_income", low, high).alias("band"))
    counts = values.groupBy("band").agg(F.count(F.lit(1)).alias("n_households"))
    total = counts.agg(F.sum("n_households").alias("_all"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("band").isNotNull())
        .select("band", F.col("n_households").cast("long"), pct("n_households", "_all").alias("pct"))
    )


def income_band_trips(households: DataFrame, current: DataFrame) -> DataFrame:
    """Current trips of banded households with their month (NULL when undated)."""
    bands = banded_households(households)
    trips = current.select("hh_id", "tc_id", year_month("trip_date").alias("year_month"))
    return trips.join(bands, "hh_id").select("band", "hh_id", "tc_id", "year_month")


def band_monthly_spends(households: DataFrame, current: DataFrame) -> DataFrame:
    """``band, year_month, hh_id, spend`` for banded households' non-NULL monthly spends."""
    monthly = household_monthly_spend(current).where(F.col("spend").isNotNull())
    return monthly.join(banded_households(households), "hh_id").select("band", "year_month", "hh_id", "spend")


def income_band_monthly_spend(households: DataFrame, current: DataFrame) -> DataFrame:
    """Distribution of household monthly spend per band and month, with exact lower quartiles."""
    spends = band_monthly_spends(households, current)
    quartiles = lower_percentiles(
        spends, ["band", "year_month"], "spend", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, count_as="_n", sum_as="_total"
    )
    return quartiles.withColumns(
        {"n_households": F.col("_n").cast("long"), "total_spend": F.col("_total").cast("decimal(22,2)")}
    ).select(
        "band",
        "year_month",
        "n_households",
        "total_spend",
        (F.col("total_spend").cast("double") / F.col("n_households")).alias("avg_spend"),
        F.col("p25").cast("decimal(22,2)"),
        F.col("p50").cast("decimal(22,2)"),
        F.col("p75").cast("decimal(22,2)"),
    )


def income_band_profile(households: DataFrame, current: DataFrame, single_loyalists: DataFrame) -> DataFrame:
    """Per band: households, shoppers, trips per shopper, mean monthly spend, loyalists."""
    bands = banded_households(households)
    trips = dated_trips(current).groupBy("hh_id").agg(F.count(F.lit(1)).alias("_trips"))
    monthly = household_monthly_spend(current).groupBy("hh_id").agg(
        F.sum("spend").alias("_spend_sum"), F.count("spend").alias("_spend_n")
    )
    loyal = single_loyalists.select("hh_id").distinct().withColumn("_loyal", F.lit(1))
    joined = bands.join(trips, "hh_id", "left").join(monthly, "hh_id", "left").join(loyal, "hh_id", "left")
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).cast("long").alias("n_households"),
        F.count("_trips").cast("long").alias("n_shoppers"),
        F.avg("_trips").cast("double").alias("avg_trips"),
        F.try_divide(F.sum("_spend_sum").cast("double"), F.sum("_spend_n").cast("double")).alias("avg_monthly_spend"),
        F.count("_loyal").cast("long").alias("n_single_loyalists"),
    )


# DuckDB: adjusted incomes (``adj``), bands (``bands``) and the lower median (``med``).
_ADJUSTED_CTES = """
adj AS (SELECT hh_id, hh_income, hh_size,
               CASE WHEN hh_size > 0 AND hh_income IS NOT NULL
                    THEN round(CAST(hh_income AS DOUBLE) / sqrt(hh_size), 3) END AS adjusted_income
        FROM households),
bands AS (SELECT hh_id, CASE WHEN adjusted_income < 10 THEN 'low' WHEN adjusted_income <= 18 THEN 'medium'
                             WHEN adjusted_income > 18 THEN 'high' END AS band FROM adj),
med AS (SELECT count(*) AS n, quantile_disc(adjusted_income, 0.5) AS median_income
        FROM adj WHERE adjusted_income IS NOT NULL)
"""

ADJUSTED_CTE = "WITH" + _ADJUSTED_CTES

# Current trips together with the income CTEs.
TRIPS_AND_BANDS_CTE = CURRENT_TRIPS_CTE + "," + _ADJUSTED_CTES

ADJUSTED_INCOME_SQL = ADJUSTED_CTE + """
SELECT hh_id, hh_income, hh_size, adjusted_income,
       CASE WHEN adjusted_income IS NOT NULL
            THEN row_number() OVER (PARTITION BY adjusted_income IS NULL ORDER BY adjusted_income, hh_id) END
         AS income_rank
FROM adj
"""

MEDIAN_ADJUSTED_INCOME_SQL = ADJUSTED_CTE + """
SELECT CAST(n AS BIGINT) AS n, CAST(median_income AS DOUBLE) AS median_income FROM med
"""

MEDIAN_INCOME_RANGE_SQL = ADJUSTED_CTE + """
SELECT median_income, 2.0 * median_income / 3.0 AS lower_bound, 2.0 * median_income AS upper_bound FROM med
"""

INCOME_BAND_COUNTS_SQL = ADJUSTED_CTE + """
SELECT band, CAST(count(*) AS BIGINT) AS n_households,
       100.0 * count(*) / (SELECT count(*) FROM households) AS pct
FROM bands WHERE band IS NOT NULL GROUP BY band
"""

INCOME_BAND_TRIPS_SQL = TRIPS_AND_BANDS_CTE + """
SELECT b.band, c.hh_id, c.tc_id, CAST(year(c.trip_date) * 100 + month(c.trip_date) AS INT) AS year_month
FROM ct c JOIN bands b ON b.hh_id = c.hh_id WHERE b.band IS NOT NULL
"""

_BAND_MONTHLY_CTE = TRIPS_AND_BANDS_CTE + """,
hm AS (SELECT hh_id, CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS year_month,
              sum(tc_total_spent) AS spend FROM dt GROUP BY ALL),
bm AS (SELECT b.band, hm.year_month, hm.hh_id, hm.spend FROM hm JOIN bands b ON b.hh_id = hm.hh_id
       WHERE b.band IS NOT NULL AND hm.spend IS NOT NULL)
"""

INCOME_BAND_MONTHLY_SPEND_SQL = _BAND_MONTHLY_CTE + """
SELECT band, year_month, CAST(count(*) AS BIGINT) AS n_households, CAST(sum(spend) AS DECIMAL(22,2)) AS total_spend,
       CAST(sum(spend) AS DOUBLE) / count(*) AS avg_spend,
       CAST(quantile_disc(spend, 0.25) AS DECIMAL(22,2)) AS p25,
       CAST(quantile_disc(spend, 0.5) AS DECIMAL(22,2)) AS p50,
       CAST(quantile_disc(spend, 0.75) AS DECIMAL(22,2)) AS p75
FROM bm GROUP BY band, year_month
"""

INCOME_REPORT_SQL = TRIPS_AND_BANDS_CTE + """,
bc AS (SELECT band, count(*) AS n_households FROM bands WHERE band IS NOT NULL GROUP BY band),
bt AS (SELECT b.band, count(*) AS n_trips FROM ct c JOIN bands b ON b.hh_id = c.hh_id GROUP BY b.band)
SELECT bc.band, CAST(bc.n_households AS BIGINT) AS n_households,
       100.0 * bc.n_households / (SELECT count(*) FROM households) AS pct,
       CAST(med.median_income AS DOUBLE) AS median_income, 2.0 * med.median_income / 3.0 AS lower_bound,
       2.0 * med.median_income AS upper_bound, CAST(coalesce(bt.n_trips, 0) AS BIGINT) AS n_trips
FROM bc CROSS JOIN med LEFT JOIN bt ON bt.band = bc.band
"""

INCOME_BAND_PROFILE_SQL = WALLET_CTE + "," + _ADJUSTED_CTES + """,
tr AS (SELECT hh_id, count(*) AS n_trips FROM dt GROUP BY hh_id),
hm AS (SELECT hh_id, sum(tc_total_spent) AS spend FROM dt
       GROUP BY hh_id, CAST(year(trip_date) * 100 + month(trip_date) AS INT)),
ms AS (SELECT hh_id, sum(spend) AS s, count(spend) AS c FROM hm GROUP BY hh_id)
SELECT b.band, CAST(count(*) AS BIGINT) AS n_households, CAST(count(tr.n_trips) AS BIGINT) AS n_shoppers,
       CAST(avg(tr.n_trips) AS DOUBLE) AS avg_trips,
       CAST(sum(ms.s) AS DOUBLE) / nullif(sum(ms.c), 0) AS avg_monthly_spend,
       CAST(count(*) FILTER (WHERE b.hh_id IN (SELECT hh_id FROM single)) AS BIGINT) AS n_single_loyalists
FROM bands b LEFT JOIN tr ON tr.hh_id = b.hh_id LEFT JOIN ms ON ms.hh_id = b.hh_id
WHERE b.band IS NOT NULL
GROUP BY b.band
"""
