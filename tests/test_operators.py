"""Operators checked against brute-force Python versions on random made-up rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwise.functions import pearson_r, quarter_index, rounded_money_ratio, share_thousandths, year_quarter
from cartwise.operators import (
    global_row_number,
    latest_per_key,
    lower_percentiles,
    row_at_rank,
    top_k_per_group,
    with_previous,
    with_previous_split,
)
from cartwise.plans.loyalty import loyalist_retention_by_quarter
from cartwise.plans.trips import TRIP_COLUMNS, current_trips
from cartwise.sources.schemas import TRIPS
from cartwise.streaming.current_table import merge_deliveries

D = decimal.Decimal


@pytest.mark.parametrize("n_partitions", [1, 3, 8])
def test_global_row_number_matches_plain_row_number(spark, n_partitions):
    rng = random.Random(n_partitions)
    data = [(i, rng.choice([1.5, 2.0, 2.0, 3.25, None])) for i in range(300)]
    df = spark.createDataFrame(data, "id long, v double").where(F.col("v").isNotNull())
    ours = global_row_number(df, ["v", "id"], "rn", n_partitions=n_partitions)
    plain = df.withColumn("rn", F.row_number().over(Window.orderBy("v", "id")).cast("long"))
    assert sorted(ours.collect()) == sorted(plain.collect())
    assert [r.rn for r in ours.orderBy("rn").collect()] == list(range(1, df.count() + 1))


def test_latest_per_key_matches_window_choice(spark):
    rng = random.Random(3)
    data = [
        (rng.randint(1, 40), rng.randint(1, 5), rng.choice([None, 1, 2, 3]), rng.randint(0, 3), rng.random())
        for _ in range(500)
    ]
    df = spark.createDataFrame(data, "k long, t long, s long, c long, x double")
    ours = latest_per_key(df, "k", ["t", "s", "c"], count_as="n")
    w = Window.partitionBy("k").orderBy(
        F.col("t").desc(), F.col("s").desc_nulls_last(), F.col("c").desc(), F.col("x").desc()
    )
    ref = (
        df.withColumn("rn", F.row_number().over(w))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")))
        .where("rn = 1")
        .drop("rn")
    )
    assert sorted(ours.collect()) == sorted(ref.select(*ours.columns).collect())


def test_merging_deliveries_in_batches_equals_one_pass(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        tc = rng.randint(1, 120)
        rows.append((
            tc,
            rng.choice([1, 2, None]),
            f"2004-{rng.randint(1, 12)}-{rng.randint(1, 28)}",
            rng.randint(1, 4),
            rng.choice([0, 7, 8]),
            rng.choice([None, D(f"{rng.randint(0, 500)}.{rng.randint(0, 99):02d}")]),
            dt.datetime(2004, 1, 1) + dt.timedelta(days=rng.randint(0, 3)),
        ))
    all_rows = spark.createDataFrame(rows, TRIPS)
    one_pass = merge_deliveries(None, all_rows)
    rng.shuffle(rows)
    table = None
    for start in range(0, len(rows), 90):
        batch = spark.createDataFrame(rows[start:start + 90], TRIPS)
        # Materialise each merged table, as a stored snapshot would be, before the next batch.
        merged = merge_deliveries(table, batch)
        table = spark.createDataFrame(merged.collect(), merged.schema)
    assert sorted(one_pass.collect()) == sorted(table.collect())
    assert set(TRIP_COLUMNS) <= set(one_pass.columns)


def test_current_trips_from_counted_copies_equal_current_trips_from_rows(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(300):
        row = (
            rng.randint(1, 60),
            rng.choice([1, 2, None]),
            rng.choice(["2004-3-7", "2004-13-40", None]),
            rng.randint(1, 4),
            rng.choice([0, 7]),
            rng.choice([None, D("0.00"), D("12.50")]),
            dt.datetime(2004, 1, 1) + dt.timedelta(days=rng.randint(0, 2)),
        )
        # Exact copies of a row, some delivered many times.
        rows.extend([row] * rng.choice([1, 1, 2, 5]))
    trips = spark.createDataFrame(rows, TRIPS)
    counted = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    assert counted.count() < trips.count()
    from_rows = current_trips(trips)
    from_copies = current_trips(counted, copies="copies")
    assert from_copies.columns == from_rows.columns
    assert sorted(from_copies.collect()) == sorted(from_rows.collect())


@pytest.mark.parametrize("n_partitions", [1, 4, 16])
def test_lower_percentiles_match_brute_force(spark, n_partitions):
    rng = random.Random(9)
    # Group "a" is large and spread over many partitions; "c" has a single value.
    data = [(rng.choice("aaab"), rng.randint(0, 300)) for _ in range(2000)] + [("c", 5), ("b", None)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {r.g: (r.p25, r.p50, r.p75) for r in lower_percentiles(df, ["g"], "v", {
        "p25": 0.25, "p50": 0.5, "p75": 0.75}, n_partitions=n_partitions).collect()}
    for g in "abc":
        values = sorted(v for k, v in data if k == g and v is not None)
        n = len(values)
        expect = tuple(values[math.ceil(p * n) - 1] for p in (0.25, 0.5, 0.75))
        assert got[g] == expect


def _half_up(x: D, places: D) -> D:
    return x.quantize(places, rounding=decimal.ROUND_HALF_UP)


def test_exact_rounding_matches_decimal_half_up(spark):
    rng = random.Random(13)
    pairs = [(D("799.50"), D("1000.00")), (D("0.125"), D("1"))]
    pairs += [(D(rng.randint(-99999, 99999)) / 100, D(rng.choice([-1, 1]) * rng.randint(1, 99999)) / 100)
              for _ in range(300)]
    pairs += [(D("5.00"), D("0.00")), (None, D("1.00"))]
    df = spark.createDataFrame(pairs, "a decimal(12,2), b decimal(12,2)")
    out = df.select("a", "b", share_thousandths("a", "b").alias("k"),
                    rounded_money_ratio("a", "b").alias("r")).collect()
    for row in out:
        if row.a is None or row.b is None or row.b == 0:
            assert row.k is None and row.r is None
            continue
        exact = row.a / row.b
        sign = -1 if exact < 0 else 1
        assert row.k == sign * int(_half_up(abs(exact) * 1000, D("1")))
        assert row.r == sign * _half_up(abs(exact), D("0.01"))


def test_pearson_is_null_when_constant(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert const.agg(pearson_r("x", "y").alias("r")).collect()[0].r is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson_r("x", "y").alias("r")).collect()[0].r is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5), (None, 1.0)], "x double, y double")
    xs, ys = [1.0, 2.0, 3.0], [2.0, 4.0, 6.5]
    mx, my = sum(xs) / 3, sum(ys) / 3
    r = sum((a - mx) * (b - my) for a, b in zip(xs, ys)) / math.sqrt(
        sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys))
    assert line.agg(pearson_r("x", "y").alias("r")).collect()[0].r == pytest.approx(r)


def test_top_k_per_group_keeps_k_in_order(spark):
    df = spark.createDataFrame([(1, 5, 10), (1, 5, 11), (1, 7, 12), (2, 1, 13)], "g long, v long, id long")
    got = sorted((r.g, r.rank, r.id) for r in top_k_per_group(
        df, "g", [F.col("v").desc(), F.col("id").asc()], 2).collect())
    assert got == [(1, 1, 12), (1, 2, 10), (2, 1, 13)]


def test_split_previous_equals_plain_previous(spark):
    rng = random.Random(17)
    # Made-up trips: one household holds most rows, with several trips on some days.
    rows = []
    for tc in range(600):
        hh = 1 if rng.random() < 0.6 else rng.choice([None, *range(2, 31)])
        rows.append((hh, tc, dt.date(2004, 1, 1) + dt.timedelta(days=rng.randint(0, 60)), rng.randint(1, 5)))
    df = spark.createDataFrame(rows, "hh_id long, tc_id long, trip_date date, r long")
    cols = ["tc_id", "trip_date", "r"]
    split = with_previous_split(df, "hh_id", "trip_date", "tc_id", cols)
    plain = with_previous(df, "hh_id", ["trip_date", "tc_id"], cols)
    by_trip = {r.tc_id: r for r in plain.collect()}
    assert {r.tc_id: r for r in split.select(*plain.columns).collect()} == by_trip


def test_row_at_rank_returns_lower_median_row(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5.0, 1.0, 3.0, 3.0, 9.0, 2.0])], "id long, v double")
    row = row_at_rank(df, ["v", "id"], 3).collect()
    assert [(r.id, r.v, r.row_number) for r in row] == [(2, 3.0, 3)]
    assert row_at_rank(df, ["v", "id"], 7).count() == 0


def test_loyalist_retention_counts_kept_switched_and_thin_quarters(spark):
    # Made-up trips: (tc_id, hh_id, date, retailer, spend).
    trips = [
        # Household 1 keeps retailer 10 in the first two quarters of 2004.
        (1, 1, "2004-01-05", 10, "30.00"), (2, 1, "2004-02-05", 10, "30.00"), (3, 1, "2004-03-05", 10, "30.00"),
        (4, 1, "2004-04-05", 10, "30.00"), (5, 1, "2004-05-05", 10, "30.00"), (6, 1, "2004-06-05", 20, "5.00"),
        # Household 2 is loyal to 10, then switches to 20.
        (7, 2, "2004-01-07", 10, "50.00"), (8, 2, "2004-02-07", 10, "50.00"), (9, 2, "2004-03-07", 10, "50.00"),
        (10, 2, "2004-04-07", 20, "50.00"), (11, 2, "2004-05-07", 20, "50.00"), (12, 2, "2004-06-07", 20, None),
        # Household 3 has too few trips in a quarter to count; its undated trip is ignored.
        (13, 3, "2004-01-09", 10, "99.00"), (14, 3, "2004-02-09", 10, "99.00"), (15, 3, "2004-13-01", 10, "1.00"),
    ]
    loaded = dt.datetime(2004, 7, 1)
    rows = [(tc, hh, day, r, 1, None if s is None else D(s), loaded) for tc, hh, day, r, s in trips]
    current = current_trips(spark.createDataFrame(rows, TRIPS))
    got = {
        (r.tc_retailer_code, r.year_quarter): (r.n_loyalists, r.n_retained, r.n_new, r.n_lost, r.retention_pct)
        for r in loyalist_retention_by_quarter(current).collect()
    }
    assert got == {
        (10, 20041): (2, 0, 2, 0, None),
        (10, 20042): (1, 1, 0, 1, 50.0),
        (20, 20042): (1, 0, 1, 0, None),
    }


def test_quarter_index_steps_by_one_across_year_ends(spark):
    days = ["2003-12-31", "2004-01-01", "2004-03-31", "2004-04-01", "2004-12-31", "2005-01-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    rows = df.select(quarter_index("d").alias("q"), year_quarter(quarter_index("d")).alias("yq")).collect()
    assert [r.yq for r in rows] == [20034, 20041, 20041, 20042, 20044, 20051]
    assert [b.q - a.q for a, b in zip(rows, rows[1:])] == [1, 0, 1, 2, 1]
