"""Do loyal households differ from other shoppers, and do regular shoppers stand for the whole panel?"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions import normalized_state
from cartwise.plans.income import adjusted_income_values, band

COHORTS = ("single", "two")
WEIGHTED_TRAITS = ["hh_race", "band", "hh_state"]
ROUNDS = 100
TOLERANCE = 1e-6


def household_traits(households: DataFrame) -> DataFrame:
    """``hh_id, hh_race, band, hh_size, hh_state`` of every household; the state normalised."""
    incomes = adjusted_income_values(households).select("hh_id", band().alias("band"))
    return households.select("hh_id", "hh_race", "hh_size", normalized_state("hh_state").alias("hh_state")).join(incomes, "hh_id")


def chi_square_tail(statistic: float, degrees: int) -> float:
    """Chance of ``statistic`` or more under a chi-square distribution with ``degrees`` degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    odd = degrees % 2
    tail = math.erfc(math.sqrt(half)) if odd else 0.0
    powers = (k + odd / 2 for k in range(degrees // 2))
    return min(1.0, tail + sum(math.exp(power * math.log(half) - half - math.lgamma(power + 1)) for power in powers))


def loyalist_profile_tests(households: DataFrame, regular: DataFrame, members: DataFrame) -> DataFrame:
    """Chi-square tests of each loyalist cohort against the other regular shoppers, for four traits.

    ``members`` holds ``cohort`` and ``hh_id``.  Households are counted per
    trait value first, so the tests themselves run on a few rows.  A trait
    with one value only, or a cohort without members or without others,
    has counts but no test.
    """
    flags = members.groupBy("hh_id").agg(*[F.max((F.col("cohort") == name).cast("int")).alias(name) for name in COHORTS])
    compared = household_traits(households).join(regular.select("hh_id").distinct(), "hh_id").join(flags, "hh_id", "left")
    traits = {"race": F.col("hh_race"), "band": F.col("band"), "size": F.col("hh_size").cast("string"), "state": F.col("hh_state")}
    spread = F.array(*[F.struct(F.lit(name).alias("trait"), value.alias("value")) for name, value in traits.items()])
    counts = (
        compared.select(*COHORTS, F.explode(spread).alias("of")).where(F.col("of.value").isNotNull()).groupBy("of.trait", "of.value")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COHORTS])
    )
    by_cohort = F.explode(F.array(*[F.struct(F.lit(name).alias("cohort"), F.col(name).alias("loyal")) for name in COHORTS]))
    cells = counts.select("trait", "value", "_n", by_cohort.alias("of")).select(
        "trait", "of.cohort", "of.loyal", (F.col("_n") - F.col("of.loyal")).alias("other")
    )
    sums = cells.groupBy("cohort", "trait").agg(
        F.sum("loyal").alias("n_loyal"), F.sum("other").alias("n_other"), F.count(F.lit(1)).alias("n_values"),
        F.collect_list(F.struct("loyal", "other")).alias("_cells"),
    )
    every = households.sparkSession.createDataFrame([(c, t) for c in COHORTS for t in traits], "cohort string, trait string")
    found = every.join(sums, ["cohort", "trait"], "left").fillna(0, ["n_loyal", "n_other", "n_values"])
    n = F.col("n_loyal") + F.col("n_other")

    def expected(cell: Column, side: str) -> Column:
        return (cell["loyal"] + cell["other"]) * F.col(f"n_{side}") / n

    def distance(total: Column, cell: Column) -> Column:
        return total + sum((F.pow(cell[side] - expected(cell, side), F.lit(2)) / expected(cell, side) for side in ("loyal", "other")), F.lit(0.0))

    testable = (F.col("n_loyal") > 0) & (F.col("n_other") > 0) & (F.col("n_values") > 1)
    tail = F.udf(lambda x, d: None if x is None else round(chi_square_tail(x, d), 6), "double")  # eight rows
    tested = found.withColumns({
        "chi_square": F.when(testable, F.aggregate("_cells", F.lit(0.0), distance)),
        "min_expected": F.when(testable, F.array_min(F.transform("_cells", lambda c: F.least(expected(c, "loyal"), expected(c, "other"))))),
    })
    return tested.select(
        "cohort", "trait", "n_loyal", "n_other", "n_values", "chi_square",
        tail("chi_square", F.col("n_values") - 1).alias("p_value"),
        F.when(testable, F.sqrt(F.col("chi_square") / n)).alias("cramers_v"), "min_expected",
    )


def raked(cells: pd.DataFrame, traits: list[str], rounds: int = ROUNDS, tolerance: float = TOLERANCE) -> np.ndarray:
    """The weight of one household of each cell, by iterative proportional fitting.

    ``cells`` has the traits' values, ``n_all`` households and ``n_regular``
    weighted ones.  In turn, each trait's classes are scaled to their share of
    all households, until a whole round changes nothing.
    """
    weights = np.where(cells["n_regular"] > 0, 1.0, 0.0)
    steps = []
    for trait in traits:
        codes = pd.factorize(cells[trait], use_na_sentinel=False)[0]
        held = np.bincount(codes, cells["n_regular"]) > 0
        sizes = np.where(held, np.bincount(codes, cells["n_all"]), 0)
        steps.append((codes, held, cells["n_all"].sum() * sizes / max(sizes.sum(), 1)))
    for _ in range(rounds):
        before = weights
        for codes, held, target in steps:
            present = np.bincount(codes, weights * cells["n_regular"])
            weights = weights * np.divide(target, present, out=np.zeros(len(target)), where=held)[codes]
        if np.all(np.abs(weights - before) <= tolerance * before):
            break
    return weights


def panel_weights(households: DataFrame, regular: DataFrame) -> DataFrame:
    """``hh_id, weight`` of the regular shoppers, so that they have the panel's races, income bands and states.

    Missing values are a class of their own; classes without a regular
    shopper are left out.  Households alike in all traits share one weight, so
    only the counts of the combinations are fitted: as many rows as there are
    races times bands times states, whatever the number of households.
    """
    members = regular.select("hh_id", F.lit(1).alias("_regular")).distinct()
    flagged = household_traits(households).join(members, "hh_id", "left")
    counts = flagged.groupBy(*WEIGHTED_TRAITS).agg(F.count(F.lit(1)).alias("n_all"), F.count("_regular").alias("n_regular"))

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(WEIGHTED_TRAITS, ignore_index=True)
        return cells[WEIGHTED_TRAITS].assign(weight=raked(cells, WEIGHTED_TRAITS))

    fitted = counts.withColumn("_all", F.lit(1)).groupBy("_all").applyInPandas(fit, "hh_race string, band string, hh_state string, weight double")
    shoppers = flagged.where("_regular = 1").alias("shopper").join(
        fitted.alias("cell"), reduce(and_, [F.col(f"shopper.{t}").eqNullSafe(F.col(f"cell.{t}")) for t in WEIGHTED_TRAITS])
    )
    return shoppers.select("hh_id", "weight")


def weighted_loyalty_rate(rates: DataFrame, members: DataFrame, weights: DataFrame) -> DataFrame:
    """The loyalty rates with ``weighted_pct`` beside ``pct``: the cohort's part of all weights."""
    total = weights.agg(F.sum("weight").alias("_all"))  # one row
    loyal = members.join(weights, "hh_id").groupBy("cohort").agg(F.sum("weight").alias("_loyal"))
    share = F.when(F.col("_all") > 0, F.round(100 * F.coalesce("_loyal", F.lit(0.0)) / F.col("_all"), 2))
    return rates.join(loyal, "cohort", "left").crossJoin(F.broadcast(total)).select(*rates.columns, share.alias("weighted_pct"))
