"""Trip delivery streams equal the batch results, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random
import tempfile

from pyspark.sql import functions as F

from cartwise.plans.cadence import lapsed_households
from cartwise.plans.trips import current_trips
from cartwise.sources.schemas import TRIPS
from cartwise.sources.snapshots import committed_batches, read_snapshot
from cartwise.streaming.current_table import CURRENT_COLUMNS, apply_trip_batch
from cartwise.streaming.lapse_alerts import changed_days, run_lapse_alert_stream
from cartwise.streaming.trip_streams import retailer_month_totals, run_trip_stream

D = decimal.Decimal


def _deliveries(seed: int = 4):
    """Made-up deliveries: trips, late rows, corrected re-sends and exact copies."""
    rng = random.Random(seed)
    rows = []
    start = dt.date(2004, 1, 1)
    for tc in range(1, 301):
        hh = rng.randint(1, 25)
        day = start + dt.timedelta(days=rng.randint(0, 330))
        late = rng.choice([1, 2, 3, 120])
        loaded = dt.datetime.combine(day + dt.timedelta(days=late), dt.time(6))
        total = D(f"{rng.randint(0, 90)}.{rng.randint(0, 99):02d}")
        row = (tc, hh, day.isoformat(), rng.randint(1, 4), rng.randint(0, 3), total, loaded)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
        if rng.random() < 0.15:
            moved = day + dt.timedelta(days=rng.choice([-100, 40]))
            rows.append((tc, hh, moved.isoformat(), rng.randint(1, 4), row[4], D("12.34"),
                         loaded + dt.timedelta(days=30)))
    return rows


def _write_files(spark, rows, folder: str, n_files: int) -> None:
    rows = sorted(rows, key=lambda r: r[6])
    size = -(-len(rows) // n_files)
    for i in range(n_files):
        part = rows[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, TRIPS).coalesce(1).write.parquet(os.path.join(folder, f"load={i:03d}"))


def test_stream_matches_batch_and_survives_restart(spark):
    rows = _deliveries()
    scratch = tempfile.mkdtemp(prefix="cartwise-stream-")
    source = os.path.join(scratch, "deliveries")
    state = os.path.join(scratch, "state")
    _write_files(spark, rows[: len(rows) // 2], source, 3)
    run_trip_stream(spark, source, state, retailer_months=True)
    run_lapse_alert_stream(spark, source, f"{state}/alerts")
    first = committed_batches(spark, os.path.join(state, "current_trips"))
    # More deliveries arrive; the restarted stream picks up only the new files.
    _write_files(spark, rows[len(rows) // 2:], os.path.join(source, "later"), 4)
    run_trip_stream(spark, source, state, retailer_months=True)
    run_lapse_alert_stream(spark, source, f"{state}/alerts")
    batches = committed_batches(spark, os.path.join(state, "current_trips"))
    assert batches[: len(first)] == first and len(batches) > len(first)

    expected = current_trips(spark.createDataFrame(rows, TRIPS))
    current = read_snapshot(spark, os.path.join(state, "current_trips"))
    assert sorted(current.collect()) == sorted(expected.select(*CURRENT_COLUMNS).collect())
    months = read_snapshot(spark, os.path.join(state, "retailer_months"))
    assert sorted(months.collect()) == sorted(retailer_month_totals(expected).select(*months.columns).collect())
    alerts = read_snapshot(spark, os.path.join(state, "alerts", "lapse_alerts"))
    assert sorted(alerts.collect()) == sorted(lapsed_households(expected).select(*alerts.columns).collect())

    # Running again with nothing new changes nothing.
    run_trip_stream(spark, source, state, retailer_months=True)
    run_lapse_alert_stream(spark, source, f"{state}/alerts")
    assert committed_batches(spark, os.path.join(state, "current_trips")) == batches


def test_committed_batch_is_not_applied_twice(spark):
    rows = _deliveries(seed=6)
    table = os.path.join(tempfile.mkdtemp(prefix="cartwise-upsert-"), "current")
    batch = spark.createDataFrame(rows, TRIPS)
    first = apply_trip_batch(spark, table, batch, 0)
    again = apply_trip_batch(spark, table, batch, 0)
    assert first.applied and not again.applied
    counts = again.current.agg(F.sum("n_versions")).collect()[0][0]
    assert counts == len(rows)


def test_only_changed_days_reach_the_state_one_row_per_household(spark):
    rows = _deliveries(seed=9)
    table = os.path.join(tempfile.mkdtemp(prefix="cartwise-days-"), "current")
    first = changed_days(apply_trip_batch(spark, table, spark.createDataFrame(rows, TRIPS), 0)).collect()
    assert len(first) == len({row.hh_id for row in first}) == 25
    trip = current_trips(spark.createDataFrame(rows, TRIPS)).where("tc_total_spent > 0").orderBy("tc_id").first()
    # the same trip again, then moved to a day of its own
    again = (trip.tc_id, trip.hh_id, trip.tc_date, 1, 1, trip.tc_total_spent, dt.datetime(2006, 1, 1))
    assert changed_days(apply_trip_batch(spark, table, spark.createDataFrame([again], TRIPS), 1)).collect() == []
    moved = (*again[:2], "2005-12-01", *again[3:6], dt.datetime(2006, 1, 2))
    [row] = changed_days(apply_trip_batch(spark, table, spark.createDataFrame([moved], TRIPS), 2)).collect()
    old, new = ((day - dt.date(1970, 1, 1)).days for day in (trip.trip_date, dt.date(2005, 12, 1)))
    assert (row.hh_id, dict(zip(row.days, row.changes, strict=True))) == (trip.hh_id, {old: -1, new: 1})


def test_alerts_appear_change_and_are_withdrawn(spark):
    """A late trip fills a gap, and corrections move a trip to another day or household."""
    scratch = tempfile.mkdtemp(prefix="cartwise-alerts-")
    source, state = os.path.join(scratch, "deliveries"), os.path.join(scratch, "state")

    def deliver(number: int, *trips: tuple) -> set[tuple]:
        rows = [(trip, household, day, 1, 1, D(total), dt.datetime(2005, 1, number)) for trip, household, day, total in trips]
        spark.createDataFrame(rows, TRIPS).coalesce(1).write.parquet(os.path.join(source, f"load={number}"))
        run_lapse_alert_stream(spark, source, state)
        changed = read_snapshot(spark, os.path.join(state, "changed_alerts"))
        return {(row.hh_id, row.max_gap_days, row.n_lapses) for row in changed.collect()}

    assert deliver(1, (1, 1, "2004-01-01", "5"), (2, 1, "2004-07-01", "5"), (3, 2, "2004-01-01", "5"), (4, 2, "2004-1-9", "5")) == {(1, 182, 1)}
    # unpaid and undated trips fill no gap
    assert deliver(2, (5, 1, "2004-04-01", "0"), (6, 1, "2004-04-31", "5")) == set()
    assert deliver(3, (7, 1, "2004-03-31", "5")) == {(1, 92, 1)}
    assert deliver(4, (5, 1, "2004-04-01", "2")) == {(1, 91, 1)}
    # trip 4 moves to the summer, trip 2 to the other household
    assert deliver(5, (4, 2, "2004-08-01", "5"), (2, 2, "2004-07-01", "5")) == {(1, None, 0), (2, 182, 1)}
    alerts = read_snapshot(spark, os.path.join(state, "lapse_alerts")).collect()
    assert [tuple(row) for row in alerts] == [(2, 182, dt.date(2004, 7, 1), 1)]
