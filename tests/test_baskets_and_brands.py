"""Receipts, brands, category pairs, price index and recommendations on small made-up panels, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest

from cartwise import jobs
from cartwise.plans import affinity, price_index, replenishment, reports, retailer_prices
from cartwise.plans.brands import brand_loyalty
from cartwise.sources.panel import read_table
from cartwise.sources.schemas import PRODUCTS, PURCHASES

CURRENT = "tc_id bigint, hh_id bigint, trip_date date"


def lines(spark, rows):
    """Purchase lines from (tc_id, prod_id, quantity, price)."""
    priced = [(trip, product, n, None if price is None else D(str(price)), D(0), 0) for trip, product, n, price in rows]
    return spark.createDataFrame(priced, PURCHASES)


def catalogue(spark, rows):
    """Products from (prod_id, brand, department, category)."""
    return spark.createDataFrame([(*row, None, None) for row in rows], PRODUCTS)


def test_price_index_over_a_gap_month_and_without_matches(spark):
    products = catalogue(spark, [(1, None, "DAIRY", None), (2, None, "DAIRY", None), (3, None, "DRY", None)])
    months = {1: (2004, 1), 2: (2004, 2), 3: (2004, 4), 4: (2004, 5), 5: (2004, 6)}
    current = spark.createDataFrame([(trip, 1, dt.date(*month, 9)) for trip, month in months.items()] + [(9, 1, None)], CURRENT)
    sold = lines(spark, [
        (1, 1, 2, 4), (1, 2, 1, 3), (2, 1, 1, 3), (2, 1, 1, 2), (2, 2, 3, 9),  # 1: 2.00 to 2.50, 2: stays at 3.00
        (3, 1, 4, 12),  # after a month without sales: 2.50 to 3.00
        (4, 2, 1, 5),  # nothing in common with the month before
        (5, 2, 1, 10),
        (1, 3, 1, 0), (2, 3, 1, 1),  # a price of 0 gives no ratio
        (1, 1, 0, 7), (1, 1, -1, -7), (1, 1, 1, None), (9, 1, 1, 99), (77, 1, 1, 99), (1, 88, 1, 99),  # left out
    ])
    found = {(row[0], row[1]): row[2:] for row in price_index.department_price_index(sold, products, current).collect()}
    first = math.sqrt((2.5 * 2 + 3 * 1) / (2 * 2 + 3 * 1) * (2.5 * 2 + 3 * 3) / (2 * 2 + 3 * 3))
    expected = {
        ("DAIRY", 200401): (0, None, 100), ("DAIRY", 200402): (2, first, 100 * first), ("DAIRY", 200404): (1, 1.2, 120 * first),
        ("DAIRY", 200405): (0, None, 120 * first), ("DAIRY", 200406): (1, 2, 240 * first),
        ("DRY", 200401): (0, None, 100), ("DRY", 200402): (1, None, 100),
    }
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row), key


def test_affinity_matches_all_pairs(spark):
    rng = random.Random(3)
    groups = {product: rng.choice(["MILK", "milk", "Élan", "TEA", "TEA ", None]) for product in range(20)}
    rows = [(rng.randint(1, 60), rng.randint(0, 25), rng.choice((0, 1)), None) for _ in range(200)]
    baskets = {}
    for trip, product, *_ in rows:
        baskets.setdefault(trip, set()).add(groups.get(product))
    baskets = [sorted(basket - {None}) for basket in baskets.values() if basket - {None}]
    single = Counter(group for basket in baskets for group in basket)
    both = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = {
        (a, b, n, single[a], single[b]): (100 * n / single[a], 100 * n / single[b], n * len(baskets) / single[a] / single[b])
        for (a, b), n in both.items()
    }
    found = affinity.category_affinity(lines(spark, rows), catalogue(spark, [(i, None, "X", group) for i, group in groups.items()]))
    found = {tuple(row)[:5]: tuple(row)[5:] for row in found.collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_loyal_buyers_have_no_rival_brand_in_the_category(spark):
    products = catalogue(spark, [(1, "Acme", "D", "MILK"), (2, " ACME\t", "D", "MILK"), (3, "Rival", "D", "MILK"), (4, "Rival", "D", "TEA"), (5, None, "D", "MILK")])
    current = spark.createDataFrame([(trip, trip // 10, None) for trip in (10, 11, 20, 21, 30, 40, 41)] + [(99, None, None)], CURRENT)
    sold = lines(spark, [
        (10, 1, 1, 2), (11, 2, 1, 3), (11, 4, 1, 9), (10, 5, 1, 50),  # loyal: other categories and nameless brands don't count
        (20, 1, 1, 1), (21, 1, 1, 1), (21, 3, 1, 8),  # a repeat buyer with a rival
        (30, 1, 1, 4), (30, 1, 1, 4),  # one trip only
        (40, 3, 1, None), (41, 3, -1, None), (99, 1, 1, 100),  # loyal, without any price
    ])
    found = {tuple(row)[:2]: tuple(row)[2:] for row in brand_loyalty(sold, products, current).collect()}
    assert found == {
        ("MILK", "ACME"): (3, 2, 1, 75.0, D("15.00"), pytest.approx(1500 / 23)),
        ("MILK", "RIVAL"): (2, 1, 1, 50.0, D("8.00"), 80.0),
        ("TEA", "RIVAL"): (1, 0, 0, 100.0, D("9.00"), 100.0),
    }


def test_brands_of_a_household_share_one_shuffle(spark, small_panel):
    tables = [read_table(spark, small_panel, name) for name in ("purchases", "products")]
    found = brand_loyalty(*tables, jobs.current_trips_table(spark, small_panel))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(hh_id") == 1


@pytest.mark.parametrize("name", ["receipt_reconciliation", "brand_loyalty_report"])
def test_reports_are_replaced_on_a_rerun(spark, small_panel, odd_panel, name):
    out = tempfile.mkdtemp(prefix="cartwise-report-")
    report = getattr(reports, name)
    first = sorted(map(str, report(spark, odd_panel, out).collect()))
    assert sorted(map(str, report(spark, small_panel, out).collect())) != first
    assert sorted(map(str, report(spark, odd_panel, out).collect())) == first


def test_every_trip_has_one_status_and_differing_ones_are_written(spark, small_panel):
    out = tempfile.mkdtemp(prefix="cartwise-receipts-")
    report = reports.receipt_reconciliation(spark, small_panel, out).collect()
    assert sum(row.n_trips for row in report) == jobs.trip_count(spark, small_panel).first()[0]
    written = spark.read.parquet(os.path.join(out, "trips"))
    higher = written.where("status = 'receipt_higher'")
    assert higher.count() == sum(row.n_trips for row in report if row.status == "receipt_higher") > 0
    assert higher.where("tc_total_spent <= line_total").isEmpty()


def test_reminders_follow_each_rhythm_up_to_a_day(spark):
    products = catalogue(spark, [(1, None, "D", "MILK"), (2, None, "D", "MILK"), (3, None, "D", "TEA")])
    days = [dt.date(2004, 3, day) for day in (1, 3, 3, 8, 20)]
    current = spark.createDataFrame([(trip, 1, day) for trip, day in enumerate(days)] + [(9, 2, dt.date(2004, 5, 1))], CURRENT)
    sold = lines(spark, [(trip, 1 + trip % 2, 1, None) for trip in range(5)] + [(0, 3, 1, 1), (3, 3, 1, 1), (4, 3, -1, 1)])

    def reminders(**options) -> list[tuple]:
        return [tuple(row)[1:] for row in replenishment.replenishment_reminders(sold, products, current, **options).collect()]

    assert reminders() == [("MILK", 4, dt.date(2004, 3, 20), 5.0, dt.date(2004, 3, 25), True)]
    assert reminders(as_of=dt.date(2004, 3, 11)) == [("MILK", 3, dt.date(2004, 3, 8), 3.5, dt.date(2004, 3, 12), False)]
    assert len(reminders(min_days=2)) == 2


def test_price_level_compares_the_same_products_in_the_same_month(spark):
    products = catalogue(spark, [(1, "ACME", "D", "MILK"), (2, " ctl br", "D", "MILK")])
    trips = [(1, 10, dt.date(2004, 1, 5)), (2, 20, dt.date(2004, 1, 9)), (3, 30, dt.date(2004, 1, 9)), (4, 10, dt.date(2004, 2, 9)), (5, 40, dt.date(2004, 2, 9))]
    current = spark.createDataFrame(trips, "tc_id bigint, tc_retailer_code bigint, trip_date date")
    # product 7 is missing from the catalogue; store brands and February's lone sale have no match
    sold = lines(spark, [(1, 1, 2, 6), (2, 1, 1, 2), (3, 1, 3, 6), (4, 1, 1, 9), (1, 2, 1, 1), (2, 2, 1, 9), (1, 7, 1, 1), (3, 7, 1, 2), (5, 2, 1, 1)])
    found = {row[0]: tuple(row)[1:] for row in retailer_prices.retailer_price_comparison(sold, products, current).collect()}
    assert found == {
        10: (2, D("7.00"), pytest.approx(6.0), pytest.approx(700 / 6)),
        20: (1, D("2.00"), pytest.approx(2.4), pytest.approx(200 / 2.4)),
        30: (2, D("8.00"), pytest.approx(9.0), pytest.approx(800 / 9)),
    }
