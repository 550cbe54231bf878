"""A small hand-made panel pinning thresholds, ties, NULLs, orphans and year ends.

All rows are made up for the test.  Besides the clean trips, the panel
carries an earlier delivery of trip 2 that a later one corrects, an exact
copy of trip 3, an unpadded date, and an undated trip with no total.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from cartwise import jobs
from cartwise.plans import reports
from cartwise.sources.schemas import HOUSEHOLDS, PRODUCTS, PURCHASES, TRIPS

D = decimal.Decimal


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T12:00:00")


HOUSEHOLD_ROWS = [
    (1, "A", 20, 4, "NY"),
    (2, "A", 18, 1, "ny "),
    (3, "B", 27, 2, "CA"),
    (4, "B", 13, 2, "CA"),
    (5, "A", 26, 4, "TX"),
    (6, None, 11, 0, None),
]

TRIP_ROWS = [
    (1, 1, "2003-12-20", 10, 100, D("799.50"), _ts("2003-12-22")),
    (2, 1, "2004-01-10", 20, 200, D("150.00"), _ts("2004-01-11")),
    (2, 1, "2004-01-10", 20, 200, D("200.50"), _ts("2004-02-20")),
    (3, 2, "2004-01-05", 10, 101, D("40.00"), _ts("2004-01-06")),
    (3, 2, "2004-01-05", 10, 101, D("40.00"), _ts("2004-01-06")),
    (4, 2, "2004-01-05", 20, 0, D("40.00"), _ts("2004-01-06")),
    (5, 2, "2004-02-05", 30, 300, D("20.00"), _ts("2004-02-06")),
    (6, 3, "2004-1-1", 10, 100, D("10.00"), _ts("2004-01-03")),
    (7, 3, "2004-03-31", 10, 100, D("10.00"), _ts("2004-04-02")),
    (8, 4, "2003-12-01", 20, 200, D("5.00"), _ts("2003-12-02")),
    (9, 4, "2004-03-01", 20, 200, D("5.00"), _ts("2004-03-02")),
    (10, 5, "2004-12-15", 40, 0, D("0.00"), _ts("2004-12-16")),
    (11, 1, "2004-02-30", 30, 0, None, _ts("2004-03-01")),
]

PURCHASE_ROWS = [
    (1, 1, 2, D("6.00"), D("0.00"), 0),
    (1, 2, 1, D("4.00"), D("0.50"), 1),
    (3, 3, 8, D("1.00"), D("0.00"), 1),
    (4, 1, 0, D("0.00"), D("0.00"), 0),
    (10, 4, 5, D("5.00"), D("5.00"), 0),
    (99, 1, 1, D("3.00"), D("0.00"), 0),
]

PRODUCT_ROWS = [
    (1, "CTL BR", "DAIRY", "MILK", "WHOLE MILK", 1.0),
    (2, "ACME", "DAIRY", "MILK", "SKIM MILK", 1.0),
    (3, "ACME", "DRY", "CEREAL", "OATS", 0.5),
    (4, "ctl br", "DRY", None, None, 2.0),
]


@pytest.fixture(scope="module")
def edge_panel(spark) -> str:
    folder = tempfile.mkdtemp(prefix="cartwise-edge-")
    for name, rows, schema in [
        ("households", HOUSEHOLD_ROWS, HOUSEHOLDS),
        ("trips", TRIP_ROWS, TRIPS),
        ("purchases", PURCHASE_ROWS, PURCHASES),
        ("products", PRODUCT_ROWS, PRODUCTS),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df, *cols):
    def key(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)

    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=key)


def test_current_trips_resolve_corrections_and_copies(spark, edge_panel):
    cur = {r["tc_id"]: r for r in jobs.current_trips_table(spark, edge_panel).collect()}
    assert len(cur) == 11
    assert cur[2]["tc_total_spent"] == D("200.50") and cur[2]["n_versions"] == 2
    assert cur[3]["n_versions"] == 2
    assert cur[6]["trip_date"] == dt.date(2004, 1, 1)
    assert cur[11]["trip_date"] is None


def test_trip_gaps_same_day_and_leap_year(spark, edge_panel):
    got = rows(jobs.trip_gaps(spark, edge_panel), "hh_id", "tc_id", "gap_days")
    assert got == [(1, 2, 21), (2, 4, 0), (2, 5, 31), (3, 7, 90), (4, 9, 91)]


def test_lapse_needs_more_than_90_days(spark, edge_panel):
    assert jobs.lapsed_household_count(spark, edge_panel).collect()[0][0] == 1
    lapsed = jobs.lapsed_households(spark, edge_panel).collect()
    assert [(r.hh_id, r.max_gap_days, r.gap_end_date, r.n_lapses) for r in lapsed] == [
        (4, 91, dt.date(2004, 3, 1), 1)
    ]


def test_skipped_months_cross_new_year_within_household(spark, edge_panel):
    got = rows(jobs.skipped_months(spark, edge_panel), "hh_id", "prev_year_month", "year_month", "gap_months")
    assert got == [(3, 200401, 200403, 2), (4, 200312, 200403, 3)]


def test_regular_shoppers_include_single_month(spark, edge_panel):
    assert rows(jobs.regular_shoppers(spark, edge_panel), "hh_id") == [(1,), (2,), (5,)]
    assert rows(jobs.regular_shoppers(spark, edge_panel, coverage="full"), "hh_id") == []


def test_wallet_share_rounding_ties_and_zero_total(spark, edge_panel):
    got = rows(jobs.wallet_share(spark, edge_panel), "hh_id", "tc_retailer_code", "share_pct")
    assert got[:3] == [(1, 10, 80.0), (1, 20, 20.1), (1, 30, None)]
    assert got[3:6] == [(2, 10, 40.0), (2, 20, 40.0), (2, 30, 20.0)]
    assert got[6:] == [(5, 40, None)]


def test_loyalist_thresholds(spark, edge_panel):
    assert rows(jobs.single_retailer_loyalists(spark, edge_panel), "hh_id", "tc_retailer_code") == [(1, 10)]
    top = rows(jobs.top_retailers(spark, edge_panel), "hh_id", "retailer_rank", "tc_retailer_code")
    assert [t for t in top if t[0] == 2] == [(2, 1, 10), (2, 2, 20)]
    two = rows(jobs.two_retailer_loyalists(spark, edge_panel), "hh_id", "share_pct")
    assert len(two) == 1 and two[0][0] == 1 and abs(two[0][1] - 100.1) < 1e-9


def test_basket_prices_round_half_up_and_zero_quantity(spark, edge_panel):
    got = dict(rows(jobs.basket_unit_price(spark, edge_panel), "tc_id", "unit_price"))
    assert got == {1: D("3.33"), 3: D("0.13"), 4: None, 10: D("1.00"), 99: D("3.00")}
    text = dict(rows(jobs.basket_price_literal(spark, edge_panel), "tc_id", "price_text"))
    assert text[1] == "3.33" and text[4] is None


def test_private_label_ignores_case_and_penetration_drops_null(spark, edge_panel):
    assert rows(jobs.private_label_products(spark, edge_panel), "prod_id") == [(1,), (4,)]
    assert rows(jobs.private_label_penetration(spark, edge_panel), "group_at_prod_id", "share_pct") == [
        ("MILK", 50.0)
    ]
    share = rows(jobs.private_label_monthly_share(spark, edge_panel), "year_month", "share_pct")
    assert share == [(200312, 60.0), (200401, 0.0), (200412, 100.0)]


def test_monthly_series_with_orphans(spark, edge_panel):
    items = dict(rows(jobs.monthly_avg_items(spark, edge_panel), "period", "avg_items"))
    assert items == {None: 1.0, 1: 8.0, 12: 4.0}
    lines = dict(rows(jobs.monthly_avg_lines(spark, edge_panel), "period", "avg_lines"))
    assert lines == {None: 0.0, 1: 2.0, 12: 1.5}
    trips = dict(rows(jobs.monthly_avg_trips(spark, edge_panel), "period", "avg_trips"))
    assert trips[1] == pytest.approx(4 / 3) and trips[2] == trips[3] == trips[12] == 1.0
    gaps = dict(rows(jobs.monthly_avg_gap(spark, edge_panel), "period", "avg_gap_days"))
    assert gaps == {1: 10.5, 2: 31.0, 3: 90.5}


def test_monthly_report_works_out_each_series_once(spark, edge_panel, tmp_path, monkeypatch):
    read = {}

    def noted(df, path):
        read[os.path.basename(path)] = {os.path.basename(os.path.dirname(f)) for f in df.inputFiles()}
        df.write.mode("overwrite").option("header", True).csv(path)

    monkeypatch.setattr(reports, "write_csv", noted)
    report = reports.monthly_behaviour_report(spark, edge_panel, str(tmp_path))
    assert {name for name, tables in read.items() if "current_trips" in tables} == {"monthly_avg_trips", "monthly_avg_gap"}
    assert rows(report, "period", "avg_items", "avg_lines", "avg_trips", "avg_gap_days") == [
        (1, 8.0, 2.0, pytest.approx(4 / 3), 10.5), (12, 4.0, 1.5, 1.0, None)
    ]
    for name in ("monthly_avg_items", "monthly_avg_lines", "monthly_avg_trips", "monthly_avg_gap", "items_trips_correlation"):
        alone = getattr(jobs, name)(spark, edge_panel)
        stored = spark.read.option("header", True).schema(alone.schema).csv(str(tmp_path / name))
        assert rows(stored, *alone.columns) == rows(alone, *alone.columns)
    baskets = jobs.basket_unit_price(spark, edge_panel)
    stored = spark.read.parquet(str(tmp_path / "basket_unit_price"))
    assert stored.dtypes == baskets.dtypes and rows(stored, *baskets.columns) == rows(baskets, *baskets.columns)


def test_income_rank_median_and_bands(spark, edge_panel):
    adj = {r.hh_id: (r.adjusted_income, r.income_rank) for r in jobs.adjusted_income(spark, edge_panel).collect()}
    assert adj == {1: (10.0, 2), 2: (18.0, 4), 3: (19.092, 5), 4: (9.192, 1), 5: (13.0, 3), 6: (None, None)}
    assert jobs.median_adjusted_income(spark, edge_panel).collect()[0].median_income == 13.0
    bands = dict(rows(jobs.income_band_counts(spark, edge_panel), "band", "n_households"))
    assert bands == {"low": 1, "medium": 3, "high": 1}


def test_states_are_normalised(spark, edge_panel):
    got = rows(jobs.loyalists_by_state(spark, edge_panel), "cohort", "hh_state", "n_households")
    assert got == [("single", "NY", 2), ("two", "NY", 2)]


def test_census_counts(spark, edge_panel):
    assert dict(rows(jobs.stores_per_retailer(spark, edge_panel), "tc_retailer_code", "n_stores")) == {
        10: 2, 20: 1, 30: 1
    }
    assert jobs.promoted_purchase_count(spark, edge_panel).collect()[0][0] == 2
    assert jobs.promoted_purchase_count(spark, edge_panel, include_deals=True).collect()[0][0] == 3


def test_written_reports_replace_earlier_output(spark, edge_panel):
    first = sorted(jobs.panel_census_report(spark, edge_panel).collect())
    again = sorted(jobs.panel_census_report(spark, edge_panel).collect())
    assert first == again and len(first) == 7
    counts = {r.table_name: (r.n_read, r.n_written, r.n_rejected) for r in jobs.load_panel(spark, edge_panel).collect()}
    assert counts["trips"] == (13, 12, 1)
    assert counts["purchases"] == (6, 5, 1)
    assert counts["households"] == (6, 6, 0) and counts["products"] == (4, 4, 0)
