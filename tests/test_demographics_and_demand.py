"""Demographic tests, panel weights and demand forecasts, against plain Python and Spark's own test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest

from cartwise import jobs
from cartwise.plans import demand, demographics
from cartwise.sources.sinks import read_csv

HOUSEHOLDS = "hh_id bigint, hh_race string, hh_income int, hh_size int, hh_state string"


def made_up_households(spark, n=300):
    rng = random.Random(4)
    rows = [
        (i, rng.choice(["White", "White", "Black", None]), rng.choice([None, 3, 12, 20, 27]), rng.randint(0, 4), rng.choice(["NY", "ny ", "TX", None]))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, HOUSEHOLDS)


def test_profile_tests_match_those_of_spark(spark):
    households = made_up_households(spark)
    regular = spark.range(20, 900).withColumnRenamed("id", "hh_id")
    members = spark.createDataFrame([("single", i) for i in range(20, 400, 3)], "cohort string, hh_id bigint")
    found = {(row.cohort, row.trait): row for row in demographics.loyalist_profile_tests(households, regular, members).collect()}
    assert len(found) == 8
    assert found["two", "race"].n_loyal == 0 and found["two", "race"].chi_square is None
    known = demographics.household_traits(households).where("hh_id >= 20").selectExpr("*", "double(hh_id % 3 = 2) AS loyal")
    for trait, column in (("race", "hh_race"), ("band", "band"), ("size", "hh_size"), ("state", "hh_state")):
        rows = known.where(f"{column} IS NOT NULL").selectExpr(f"string({column}) AS value", "loyal")
        coded = VectorAssembler(inputCols=["code"], outputCol="features").transform(
            StringIndexer(inputCol="value", outputCol="code").fit(rows).transform(rows)
        )
        test = ChiSquareTest.test(coded, "features", "loyal", True).first()
        row = found["single", trait]
        assert row.chi_square == pytest.approx(test.statistic)
        assert row.p_value == pytest.approx(test.pValue, abs=1e-6)
        assert row.n_loyal + row.n_other == rows.count()


def test_weighted_shoppers_have_the_traits_of_the_panel(spark):
    households = made_up_households(spark)
    regular = spark.range(0, 300).where("id % 3 = 0 OR id < 90").withColumnRenamed("id", "hh_id")
    weights = {row.hh_id: row.weight for row in demographics.panel_weights(households, regular).collect()}
    traits = {row.hh_id: row for row in demographics.household_traits(households).collect()}
    assert weights.keys() == {row.hh_id for row in regular.collect()}
    assert sum(weights.values()) == pytest.approx(300)
    for trait in demographics.WEIGHTED_TRAITS:
        sums = defaultdict(float)
        for i, weight in weights.items():
            sums[traits[i][trait]] += weight
        assert dict(sums) == pytest.approx(Counter(row[trait] for row in traits.values()), rel=1e-4)


def test_weighted_rates_are_written_beside_the_others(spark, medium_panel, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "job_output_dir", lambda *_: str(tmp_path))
    assert jobs.panel_weights(spark, medium_panel).count() > 0
    rates = read_csv(spark, str(tmp_path / "loyalty_rate"), "cohort string, n_loyal bigint, n_regular bigint, pct double, weighted_pct double")
    assert {row.cohort: row.pct for row in rates.collect()} == {row.cohort: row.pct for row in jobs.loyalty_rate(spark, medium_panel).collect()}
    assert all(0 <= row.weighted_pct <= 100 for row in rates.collect())


def test_cohorts_are_weighted_from_stored_wallet_shares(spark, medium_panel, monkeypatch, tmp_path):
    read = []
    weighted = demographics.weighted_loyalty_rate
    monkeypatch.setattr(jobs, "job_output_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(demographics, "weighted_loyalty_rate", lambda rates, members, weights: read.extend(members.inputFiles()) or weighted(rates, members, weights))
    jobs.panel_weights(spark, medium_panel)
    assert read and all("/wallet_shares/" in path for path in read)
    stored = spark.read.parquet(str(tmp_path / "wallet_shares")).select("hh_id", "tc_retailer_code", "spend", "share_pct")
    assert sorted(stored.collect()) == sorted(jobs.wallet_share(spark, medium_panel).collect())


def test_forecast_averages_noise_and_follows_a_jump():
    rng = np.random.default_rng(2)
    noise = rng.integers(80, 120, 60)
    assert abs(demand.forecast(noise, 4) - 100) < 8
    assert demand.forecast(np.arange(0, 6000, 100), 4) == 5900
    assert demand.forecast(np.zeros(0), 4) == 0 <= demand.forecast(np.array([-3]), 4)


def test_forecast_rows_and_error(spark, medium_panel):
    rows = jobs.category_demand_forecast(spark, medium_panel).collect()
    tests = [row for row in rows if row.is_test]
    assert len(rows) == 2 * len(tests) == 8 * len({row.group_at_prod_id for row in rows})
    assert {row.week_start for row in tests} == {dt.date(2004, 11, 29) + dt.timedelta(weeks=i) for i in range(4)}
    assert sum(abs(row.forecast_items - row.n_items) for row in tests) <= sum(abs(row.naive_items - row.n_items) for row in tests)
    weekly = jobs.demand.weekly_items(*(jobs.read_table(spark, medium_panel, t) for t in ("purchases", "products")), jobs.current_trips_table(spark, medium_panel))
    items = {(row[0], row[1]): row[2] for row in weekly.collect()}
    for row in rows:
        assert row.n_items == (items.get((row.group_at_prod_id, row.week_start), 0) if row.is_test else None)
        last = dt.date(2004, 11, 22) if row.is_test else dt.date(2004, 12, 20)
        assert row.naive_items == items.get((row.group_at_prod_id, last), 0)


@pytest.mark.parametrize("job", [jobs.category_demand_forecast, jobs.loyalist_profile_tests, jobs.panel_weights])
def test_odd_rows(spark, odd_panel, job):
    assert job(spark, odd_panel).count() > 0
