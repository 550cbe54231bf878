"""Quantiles of household spend from stored sketches, for panels that arrive month by month.

A KLL sketch is a small summary from which any quantile can be read, and
sketches of separate rows can be merged.  One sketch per income band and month
is stored; a new load replaces only the months that it holds, and quarters or
years are answered from the sketches without reading trips again.

The rank of a returned value is off by at most :func:`rank_error` of the rows
(with 99% confidence; 0.14% at the default size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 2000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def rank_error(size: int = SKETCH_SIZE) -> float:
    """The share of rows by which a value's rank may be off."""
    return 2.296 / size**0.9723


def band_spend_sketches(spends: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Households, total and ``sketch`` of ``spend`` for each income band and month (see ``band_monthly_spends``)."""
    return spends.groupBy("band", "year_month").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.sum("spend").cast("decimal(22,2)").alias("total_spend"),
        F.call_function("kll_sketch_agg_double", F.col("spend").cast("double"), F.lit(size)).alias("sketch"),
    )


def merged_spend_quantiles(sketches: DataFrame, period: Column) -> DataFrame:
    """Quartiles and the 95th percentile of household monthly spend per band and ``period`` (of ``year_month``)."""
    merged = sketches.groupBy("band", period.alias("period")).agg(
        F.sum("n_households").alias("n_household_months"),
        F.sum("total_spend").cast("decimal(22,2)").alias("total_spend"),
        F.call_function("kll_merge_agg_double", F.col("sketch")).alias("_merged"),
    )
    found = F.call_function("kll_sketch_get_quantile_double", F.col("_merged"), F.array(*map(F.lit, QUANTILES.values())))
    return merged.select(
        "band", "period", "n_household_months", "total_spend",
        *(F.get(found, F.lit(place)).cast("decimal(22,2)").alias(name) for place, name in enumerate(QUANTILES)),
    )


def quarter() -> Column:
    """The calendar quarter of ``year_month`` as year * 10 + quarter."""
    month = F.col("year_month") % 100
    return (F.floor(F.col("year_month") / 100) * 10 + F.ceil(month / 3)).cast("int")
