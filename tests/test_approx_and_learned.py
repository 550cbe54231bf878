"""Approximate queries within their error bounds; learned views on planted structure."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from cartwise import jobs
from cartwise.functions import parse_trip_date
from cartwise.plans.income import band_monthly_spends
from cartwise.plans.lapse_risk import FEATURES as LAPSE_FEATURES
from cartwise.plans.lapse_risk import fit_lapse_model, lapse_risk_scores, quarter_features, score
from cartwise.plans.reports import band_spend_by_quarter
from cartwise.plans.segments import cluster_households, household_loyalty_segments
from cartwise.plans.spend_sketches import QUANTILES, band_spend_sketches, merged_spend_quantiles, quarter, rank_error
from cartwise.plans.trips import current_trips
from cartwise.sources.panel import read_table
from cartwise.sources.schemas import HOUSEHOLDS, PURCHASES
from tests.conftest import panel


def test_approx_households_within_five_percent(spark, medium_panel):
    approx = jobs.approx_households_per_retailer_month(spark, medium_panel)
    exact = jobs.current_trips_table(spark, medium_panel).where(
        F.col("hh_id").isNotNull() & F.col("trip_date").isNotNull()
    ).groupBy("tc_retailer_code", (F.year("trip_date") * 100 + F.month("trip_date")).alias("year_month")).agg(
        F.count_distinct("hh_id").alias("exact"), F.count(F.lit(1)).alias("trips")
    )
    joined = approx.join(exact, ["tc_retailer_code", "year_month"], "full").collect()
    assert joined
    for r in joined:
        assert r.n_trips == r.trips
        assert abs(r.n_households - r.exact) <= round(0.05 * r.exact)


def _rank_ok(values: list, got, p: float, tolerance: int) -> bool:
    n = len(values)
    target = math.ceil(p * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(pos - target) <= tolerance for pos in positions)


def test_approx_quartiles_within_one_percent_of_rank(spark, medium_panel):
    row = jobs.approx_median_adjusted_income(spark, medium_panel).collect()[0]
    values = sorted(
        r.adjusted_income for r in jobs.adjusted_income(spark, medium_panel).collect()
        if r.adjusted_income is not None
    )
    assert row.n == len(values)
    for p, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        assert _rank_ok(values, got, p, max(1, int(0.01 * len(values))))


def test_approx_band_quartiles_within_one_percent_of_rank(spark, medium_panel):
    households = read_table(spark, medium_panel, "households")
    current = current_trips(read_table(spark, medium_panel, "trips"))
    groups: dict = {}
    for r in band_monthly_spends(households, current).collect():
        groups.setdefault((r.band, r.year_month), []).append(r.spend)
    approx = jobs.approx_band_spend_quantiles(spark, medium_panel).collect()
    assert {(r.band, r.year_month) for r in approx} == groups.keys() and approx
    for r in approx:
        values = sorted(groups[(r.band, r.year_month)])
        assert r.n_households == len(values) and r.total_spend == sum(values)
        tolerance = max(1, int(0.01 * len(values)))
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, got, p, tolerance)


def test_clustering_recovers_planted_groups(spark):
    # Made-up households in three well separated behaviour groups.
    rng = random.Random(21)
    rows = []
    centres = {0: (0.95, 3.0), 1: (0.6, 1.0), 2: (0.3, 6.0)}
    for group, (share, trips) in centres.items():
        for i in range(60):
            rows.append((group * 1000 + i, group, share + rng.gauss(0, 0.02), trips + rng.gauss(0, 0.1)))
    df = spark.createDataFrame(rows, "hh_id long, planted int, top_share double, trips double")
    out = cluster_households(df, ["top_share", "trips"], k=3, seed=3).collect()
    mapping = {}
    for r in out:
        mapping.setdefault(r.planted, set()).add(r.segment)
    assert all(len(s) == 1 for s in mapping.values())
    assert len({next(iter(s)) for s in mapping.values()}) == 3
    # Segment 0 is the group with the highest top-retailer share.
    assert mapping[0] == {0}


def test_lapse_model_ranks_held_out_rows(spark):
    # Made-up quarter rows: long silences and long earlier gaps raise the chance of a lapse.
    rng = random.Random(8)
    rows = []
    for i in range(2000):
        silence = rng.uniform(0, 80)
        max_gap = rng.uniform(5, 120)
        logit = -6 + 0.06 * silence + 0.03 * max_gap
        label = 1.0 if rng.random() < 1 / (1 + math.exp(-logit)) else 0.0
        rows.append((i, silence, rng.uniform(1, 20), rng.uniform(2, 6), rng.uniform(3, 30), max_gap,
                     float(rng.randint(1, 5)), rng.uniform(8, 12), float(rng.randint(1, 5)), label))
    df = spark.createDataFrame(rows, ", ".join(
        ["hh_id long"] + [f"{c} double" for c in LAPSE_FEATURES] + ["label double"]))
    train = df.where(F.col("hh_id") < 1500)
    held_out = df.where(F.col("hh_id") >= 1500)
    model = fit_lapse_model(train)
    scored = [(r.lapse_risk, r.label) for r in score(model, held_out).select("lapse_risk", "label").collect()]
    positives = [s for s, y in scored if y == 1.0]
    negatives = [s for s, y in scored if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    auc = wins / (len(positives) * len(negatives))
    assert auc > 0.75


def made_up_trips(spark, visits):
    """Current trips from (household, date, retailer), each over 20.00."""
    rows = [(i, hh, day, retailer, 20.0) for i, (hh, day, retailer) in enumerate(visits)]
    return spark.createDataFrame(
        rows, "tc_id long, hh_id long, trip_date date, tc_retailer_code int, spent double"
    ).select("*", F.date_format("trip_date", "yyyy-MM-dd").alias("tc_date"), F.col("spent").cast("decimal(12,2)").alias("tc_total_spent"))


def every(step, first, last):
    return [first + dt.timedelta(i) for i in range(0, (last - first).days + 1, step)]


def test_lapse_labels_of_stopping_pausing_and_steady_households(spark):
    start, end = dt.date(2004, 1, 1), dt.date(2005, 12, 31)
    steady = every(1, start, end)
    stops = every(5, start, dt.date(2004, 5, 20))
    pauses = every(5, start, dt.date(2004, 3, 30)) + every(5, dt.date(2004, 11, 1), end)
    visits = [(hh, day, 1) for hh, days in ((1, steady), (2, stops), (3, pauses)) for day in days]
    current = made_up_trips(spark, visits)
    households = spark.createDataFrame([(1, None, 50, 2, None)], HOUSEHOLDS)
    rows = quarter_features(current, households).collect()
    # a household lapses on the 91st day after its last trip: in the third quarter of 2004 after 2004-05-19,
    # in the second after 2004-03-30 (or a few days before)
    assert {(r.hh_id, r.q - 2004 * 4) for r in rows if r.label} == {(2, 1), (3, 0)}
    assert {r.q - 2004 * 4 for r in rows if r.label is None} == {7}
    assert {(r.hh_id, r.q - 2004 * 4) for r in rows if r.has_lapsed} == {(2, q) for q in range(2, 8)} | {(3, 1), (3, 2)}
    assert len(rows) == 24
    risks = {r.hh_id: r for r in lapse_risk_scores(current, households).collect()}
    assert risks.keys() == {1, 2} and risks[2].lapse_risk == 1 and risks[2].has_lapsed
    assert risks[1].lapse_risk < 0.5 and risks[1].feature_quarter == 20054


def test_one_off_shoppers_are_not_the_most_loyal_segment(spark):
    rng = random.Random(4)
    start, end = dt.date(2004, 1, 1), dt.date(2004, 12, 31)
    visits = []
    for hh in range(120):
        if hh % 3 == 0:  # always the same retailer
            visits += [(hh, day, 1) for day in every(6, start + dt.timedelta(hh % 6), end)]
        elif hh % 3 == 1:  # any of five
            visits += [(hh, day, rng.randint(1, 5)) for day in every(6, start, end)]
        else:  # one trip
            visits.append((hh, start + dt.timedelta(rng.randint(0, 300)), 2))
    households = spark.createDataFrame([(hh, None, 50, 2, None) for hh in range(125)], HOUSEHOLDS)
    found = household_loyalty_segments(made_up_trips(spark, visits), spark.createDataFrame([], PURCHASES), households, k=3).collect()
    segments = {r.hh_id: r.segment for r in found}
    assert len(found) == 125 and all(segments[hh] is None for hh in range(120, 125))
    assert {hh for hh, segment in segments.items() if segment == 0} == set(range(0, 120, 3))


def test_learned_jobs_run_on_panel(spark, small_panel):
    segments = jobs.household_loyalty_segments(spark, small_panel).collect()
    shoppers = jobs.household_shopping_profile(spark, small_panel).count()
    assert len([r for r in segments if r.segment is not None]) == shoppers
    risks = jobs.lapse_risk_scores(spark, small_panel).collect()
    regular = jobs.regular_shoppers(spark, small_panel).count()
    assert 0 < len(risks) == regular
    assert all(0.0 <= r.lapse_risk <= 1.0 for r in risks)


def test_lapse_model_evaluation_on_larger_panel(spark):
    rows = jobs.lapse_risk_evaluation(spark, panel("sf0.1")).collect()
    assert rows and rows[0].auc is not None and rows[0].auc > 0.7
    assert sum(r.n_rows for r in rows) == rows[0].n_test
    assert len(rows) == 10 and max(r.n_rows for r in rows) - min(r.n_rows for r in rows) <= 1


def test_merged_monthly_sketches_stay_within_their_rank_error(spark):
    # made-up spends of 12 months that differ in level and size
    spends = spark.range(120_000).select(
        F.when(F.col("id") % 3 == 0, "low").otherwise("high").alias("band"),
        (F.lit(200401) + F.floor(F.sqrt(F.col("id") / 834))).cast("int").alias("year_month"),
        (F.pmod(F.xxhash64("id"), F.lit(90_000)) / 100 + F.col("id") / 1000).cast("decimal(12,2)").alias("spend"),
    )
    size = 400
    merged = merged_spend_quantiles(band_spend_sketches(spends, size), quarter()).collect()
    assert len(merged) == 8
    exact = {}
    for band, period, spend in spends.select("band", quarter(), "spend").collect():
        exact.setdefault((band, period), []).append(spend)
    for row in merged:
        values = exact[row.band, row.period]
        assert (row.n_household_months, row.total_spend) == (len(values), sum(values))
        for name, share in QUANTILES.items():
            below = sum(value < row[name] for value in values) / len(values)
            assert abs(below - share) <= rank_error(size) + 1 / len(values)


def test_a_load_replaces_the_sketches_of_its_months_only(spark, small_panel):
    scratch = tempfile.mkdtemp(prefix="cartwise-loads-")
    trips = read_table(spark, small_panel, "trips")
    later = parse_trip_date("tc_date") >= "2004-07-01"
    for name, part in (("first", ~later), ("second", later)):
        trips.where(part).write.parquet(f"{scratch}/{name}/trips.parquet")
        read_table(spark, small_panel, "households").write.parquet(f"{scratch}/{name}/households.parquet")
    out = os.path.join(scratch, "out")
    band_spend_by_quarter(spark, f"{scratch}/first", out)
    both = band_spend_by_quarter(spark, f"{scratch}/second", out, keep_other_months=True)
    whole = band_spend_by_quarter(spark, small_panel, os.path.join(scratch, "whole"))
    # few rows are kept exactly, so both ways agree
    assert sorted(both.collect()) == sorted(whole.collect())
