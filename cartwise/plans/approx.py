"""Approximate distinct counts and quantiles with bounded memory.

For panels too large for exact distinct counts or exact percentiles,
these use Spark's HyperLogLog++ (``approx_count_distinct``) and
Greenwald-Khanna (``percentile_approx``) sketches.  Both are mergeable
aggregate buffers of fixed size, so they combine on the map side and never
hold a group's values.  The default accuracies keep distinct counts within
a few tenths of a percent and quantile ranks within 1/10,000 of the group
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import year_month
from cartwise.plans.cadence import household_monthly_spend
from cartwise.plans.income import adjusted_income_values, banded_households
from cartwise.plans.trips import dated_trips

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_households_per_retailer_month(current: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct households and exact trips per retailer and month."""
    trips = dated_trips(current)
    return trips.groupBy("tc_retailer_code", year_month("trip_date").alias("year_month")).agg(
        F.approx_count_distinct("hh_id", rsd).cast("long").alias("n_households"),
        F.count(F.lit(1)).cast("long").alias("n_trips"),
    )


def approx_median_adjusted_income(households: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of adjusted income (values of the data) and the exact count."""
    values = adjusted_income_values(households).where(F.col("adjusted_income").isNotNull())
    q = F.percentile_approx("adjusted_income", [0.25, 0.5, 0.75], accuracy)
    return values.agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "n",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
    )


def approx_band_spend_quantiles(households: DataFrame, current: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of household monthly spend per band and month; counts and sums exact."""
    monthly = household_monthly_spend(current).where(F.col("spend").isNotNull())
    spends = monthly.join(banded_households(households), "hh_id")
    q = F.percentile_approx("spend", [0.25, 0.5, 0.75], accuracy)
    agg = spends.groupBy("band", "year_month").agg(
        F.count(F.lit(1)).cast("long").alias("n_households"),
        F.sum("spend").cast("decimal(22,2)").alias("total_spend"),
        q.alias("_q"),
    )
    return agg.select(
        "band",
        "year_month",
        "n_households",
        "total_spend",
        F.col("_q")[0].cast("decimal(22,2)").alias("p25"),
        F.col("_q")[1].cast("decimal(22,2)").alias("p50"),
        F.col("_q")[2].cast("decimal(22,2)").alias("p75"),
    )
