"""Structured Streaming over trip deliveries.

Trip rows arrive as files of deliveries, late rows (up to months after the
trip) and corrected re-sends included.  One checkpointed stream reads them
and, in ``foreachBatch``, upserts each micro-batch into the current trips
table (:mod:`cartwise.streaming.current_table`).  Running trips, households and
spend per retailer and month are then refreshed only where the batch could
change them: the (retailer, month) groups of the batch's trips, old and new
versions, are recomputed, so a correction moves a trip's contribution instead
of adding to it.

No row is dropped for lateness: the stream keeps no watermark, because the
state that matters (the current row per trip) lives in the table, not in
windowed operator state.  Every derived table is a numbered snapshot per
batch; after a restart from the stream checkpoint a batch that was already
committed is recognised by its id and not counted twice.

Lapse alerts have a stream of their own (:mod:`cartwise.streaming.lapse_alerts`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions import year_month
from cartwise.plans.trips import TRIP_COLUMNS
from cartwise.session import job_output_dir
from cartwise.sources.schemas import TRIPS
from cartwise.sources.snapshots import latest_batch, read_snapshot, write_snapshot
from cartwise.streaming.current_table import BatchResult, apply_trip_batch
from cartwise.streaming.lapse_alerts import run_lapse_alert_stream
from cartwise.streaming.source_files import remember_files, state_folder

RETAILER_MONTH_KEYS = ["tc_retailer_code", "year_month"]


def retailer_month_totals(current: DataFrame) -> DataFrame:
    """Trips, households and spend per retailer and month over dated current trips."""
    dated = current.where(F.col("trip_date").isNotNull())
    return dated.groupBy("tc_retailer_code", year_month("trip_date").alias("year_month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.count_distinct("hh_id").cast("long").alias("n_households"),
        F.sum("tc_total_spent").cast("decimal(22,2)").alias("spend"),
    )


def _trips_of(table: DataFrame | None, touched: DataFrame) -> DataFrame | None:
    return None if table is None else table.join(touched, "tc_id", "left_semi")


def refresh_retailer_months(spark: SparkSession, agg_dir: str, result: BatchResult) -> None:
    """Bring the retailer-month table to ``result.batch_id``, recomputing touched groups only."""
    done = latest_batch(spark, agg_dir)
    if done is not None and done >= result.batch_id:
        return
    prev_id = latest_batch(spark, agg_dir, before=result.batch_id)
    if prev_id is None:
        write_snapshot(retailer_month_totals(result.current), agg_dir, result.batch_id)
        return
    versions = [t for t in (_trips_of(result.previous, result.touched),
                            _trips_of(result.current, result.touched)) if t is not None]
    keys = None
    for t in versions:
        k = t.where(F.col("trip_date").isNotNull()).select(
            "tc_retailer_code", year_month("trip_date").alias("year_month")
        )
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    dated = result.current.where(F.col("trip_date").isNotNull()).withColumn("year_month", year_month("trip_date"))
    affected = dated.join(keys, RETAILER_MONTH_KEYS, "left_semi")
    recomputed = affected.groupBy(*RETAILER_MONTH_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.count_distinct("hh_id").cast("long").alias("n_households"),
        F.sum("tc_total_spent").cast("decimal(22,2)").alias("spend"),
    )
    kept = read_snapshot(spark, agg_dir, prev_id).join(keys, RETAILER_MONTH_KEYS, "left_anti")
    write_snapshot(kept.unionByName(recomputed), agg_dir, result.batch_id)


def run_trip_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int = 1,
    retailer_months: bool = False,
) -> None:
    """Read trip delivery files from ``source_dir`` as a stream until all are processed.

    ``state_dir`` holds the stream checkpoint and the maintained tables:
    ``current_trips`` and, on request, ``retailer_months``.  Running it again
    resumes from the checkpoint.
    """
    # Deliveries often land in dated subfolders; read files at any depth.
    deliveries = (
        spark.readStream.schema(TRIPS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    table_dir = os.path.join(state_dir, "current_trips")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The batch is read several times (touched ids, merge); keep it rather than re-reading files.
        batch = batch.persist()
        try:
            result = apply_trip_batch(session, table_dir, batch, batch_id)
            if retailer_months:
                refresh_retailer_months(session, os.path.join(state_dir, "retailer_months"), result)
        finally:
            batch.unpersist()

    query = (
        deliveries.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stream_panel(spark: SparkSession, panel_dir: str, job: str, run: Callable[..., None], **options) -> str:
    """Run a stream over the panel's trips; returns the folder of its state."""
    # A pattern, because a stream takes a plain path for a folder; it matches the table as one file or as many.
    trips = f"{panel_dir}/trips.parque[t]"
    state = state_folder(spark, trips, job_output_dir(spark, job, panel_dir))
    run(spark, trips, state, max_files_per_trigger=1000, **options)
    remember_files(spark, trips, state)
    return state


def current_trips_table(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The stored current trips, after merging the deliveries that are new since the last call."""
    state = _stream_panel(spark, panel_dir, "current_trips", run_trip_stream)
    return read_snapshot(spark, os.path.join(state, "current_trips"))


def current_trips_stream(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Current trips kept from the panel's trips read as a stream of deliveries."""
    state = _stream_panel(spark, panel_dir, "current_trips_stream", run_trip_stream)
    return read_snapshot(spark, os.path.join(state, "current_trips")).select(*TRIP_COLUMNS)


def retailer_month_trips_stream(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Running trips, households and spend per retailer and month, from the trip stream."""
    state = _stream_panel(spark, panel_dir, "retailer_month_trips_stream", run_trip_stream, retailer_months=True)
    return read_snapshot(spark, os.path.join(state, "retailer_months"))


def lapse_alerts_stream(spark: SparkSession, panel_dir: str) -> DataFrame:
    """Households with a gap of more than 90 days between paid trips, from the trip stream."""
    state = _stream_panel(spark, panel_dir, "lapse_alerts_stream", run_lapse_alert_stream)
    return read_snapshot(spark, os.path.join(state, "lapse_alerts"))
