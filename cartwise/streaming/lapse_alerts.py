"""Lapse alerts kept from a stream of trip deliveries.

Each batch is first merged into the current trips
(:mod:`cartwise.streaming.current_table`).  A late or corrected trip changes
what its household did on some day; only these changes go on, one row for each
household.  A second stream remembers on how many paid trips each household
went each day, as state that Spark holds by household.  It applies the changes
and returns an alert if it appeared, changed or no longer holds.

The checkpoints of both streams cover the files read and the state, so a
restart goes on where the last batch ended.  No trip is dropped for lateness.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cartwise.plans.trips import paid_trips
from cartwise.sources.schemas import TRIPS
from cartwise.sources.snapshots import latest_batch, read_snapshot, write_snapshot
from cartwise.streaming.current_table import BatchResult, apply_trip_batch

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGED_DAYS = "hh_id bigint, days array<int>, changes array<int>"


def changed_days(result: BatchResult) -> DataFrame:
    """For each household that a batch of deliveries changes: the ``days`` with more or fewer paid trips than before, and how many."""
    def counted(trips: DataFrame, change: int) -> DataFrame:
        return paid_trips(trips).select("hh_id", F.unix_date("trip_date").alias("day"), F.lit(change).alias("change"))

    trips = counted(result.current, 1)
    if result.previous is not None:
        touched = [table.join(result.touched, "tc_id", "left_semi") for table in (result.current, result.previous)]
        trips = counted(touched[0], 1).unionByName(counted(touched[1], -1))
    by_day = trips.groupBy("hh_id", "day").agg(F.sum("change").cast("int").alias("change")).where("change != 0")
    return by_day.groupBy("hh_id").agg(F.collect_list(F.struct("day", "change")).alias("of")).select(
        "hh_id", F.col("of.day").alias("days"), F.col("of.change").alias("changes")
    )


def longest_lapse(days: list[int], limit: int) -> tuple[int, int, int] | None:
    """The longest gap above ``limit`` between successive days, its (earliest) end, and the number of such gaps."""
    lapses = [(before - day, day) for before, day in pairwise(sorted(days)) if day - before > limit]
    if not lapses:
        return None
    less, end = min(lapses)
    return -less, end, len(lapses)


class ShoppingDays(StatefulProcessor):
    """The days with paid trips of each household; returns its alert when that changes."""

    def __init__(self, limit: int):
        self._limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._days = handle.getValueState("days", "days array<int>, trips array<int>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self._days.get()
        trips = Counter(dict(zip(*known, strict=True)) if known is not None else {})
        before = longest_lapse(list(trips), self._limit)
        for row in rows:
            for day, change in zip(row.days, row.changes, strict=True):
                trips[day] += change
        trips = {day: n for day, n in trips.items() if n}
        self._days.update((list(trips), list(trips.values())))
        after = longest_lapse(list(trips), self._limit)
        if after != before:
            gap, end, n = after or (None, None, 0)
            yield Row(hh_id=key[0], max_gap_days=gap, gap_end=end, n_lapses=n)

    def close(self) -> None:
        pass


def changed_alerts(changes: DataFrame, days: int = 90) -> DataFrame:
    """The alerts that each batch of a stream of changed days changes; ``n_lapses`` is 0 where one no longer holds."""
    alerts = changes.groupBy("hh_id").transformWithState(
        ShoppingDays(days), "hh_id bigint, max_gap_days int, gap_end int, n_lapses bigint", "Append", "None"
    )
    return alerts.select("hh_id", "max_gap_days", F.date_from_unix_date("gap_end").alias("gap_end_date"), "n_lapses")


def _update_alerts(spark: SparkSession, state_dir: str, days: int) -> None:
    """Bring the alerts up to date with the changed days stored since the last call."""
    changes = spark.readStream.schema(CHANGED_DAYS).option("recursiveFileLookup", "true").parquet(f"{state_dir}/changed_days")
    table_dir = f"{state_dir}/lapse_alerts"

    def keep(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        done = latest_batch(session, table_dir)
        if done is not None and done >= batch_id:
            return
        # written first, so the states are computed once
        changed = write_snapshot(batch, f"{state_dir}/changed_alerts", batch_id)
        alerts = changed.where("n_lapses > 0")
        before = read_snapshot(session, table_dir, done) if done is not None else None
        if before is not None:
            alerts = alerts.unionByName(before.join(changed.select("hh_id"), "hh_id", "left_anti"))
        write_snapshot(alerts, table_dir, batch_id)

    provider = spark.conf.get(PROVIDER_KEY)
    # a query takes its settings when it starts
    spark.conf.set(PROVIDER_KEY, ROCKSDB)
    try:
        query = (
            changed_alerts(changes, days).writeStream.outputMode("append").foreachBatch(keep)
            .option("checkpointLocation", f"{state_dir}/_checkpoint_alerts").trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(PROVIDER_KEY, provider)
    query.awaitTermination()


def run_lapse_alert_stream(spark: SparkSession, source_dir: str, state_dir: str, days: int = 90, max_files_per_trigger: int = 1) -> None:
    """Read the trip delivery files that are new in ``source_dir`` and bring the lapse alerts up to date.

    ``<state_dir>/lapse_alerts`` holds the alerts as numbered snapshots, one
    for each batch, and ``<state_dir>/changed_alerts`` what each batch changed.
    """
    deliveries = (
        spark.readStream.schema(TRIPS).option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true").parquet(source_dir)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        session, changes_dir = batch.sparkSession, f"{state_dir}/changed_days"
        done = latest_batch(session, changes_dir)
        # the alerts may have begun to read what is stored, so it isn't written again
        if done is None or done < batch_id:
            result = apply_trip_batch(session, f"{state_dir}/current_trips", batch, batch_id)
            write_snapshot(changed_days(result), changes_dir, batch_id)
        _update_alerts(session, state_dir, days)

    query = (
        deliveries.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
