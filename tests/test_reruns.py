"""Written results follow their input when a job runs again on changed tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwise import jobs


@pytest.fixture
def panel(spark, small_panel):
    """A panel whose trips are a folder of part files, with room for changes."""
    folder = os.path.join(tempfile.mkdtemp(prefix="cartwise-rerun-"), "panel")
    for name in ("households", "purchases", "products"):
        spark.read.parquet(f"{small_panel}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{small_panel}/trips.parquet").repartition(3).write.parquet(f"{folder}/trips.parquet")
    return folder


def same(left, right) -> bool:
    columns = left.columns
    return left.exceptAll(right.select(*columns)).isEmpty() and right.select(*columns).exceptAll(left).isEmpty()


def test_streams_read_a_table_stored_as_a_folder(spark, panel, small_panel):
    for job in (jobs.current_trips_stream, jobs.retailer_month_trips_stream, jobs.lapse_alerts_stream):
        assert same(job(spark, panel), job(spark, small_panel))


def test_current_trips_merge_new_files_and_follow_changed_ones(spark, panel):
    first = jobs.current_trips(spark, panel)
    before = first.count()
    one = spark.read.parquet(f"{panel}/trips.parquet").limit(1)
    late = F.col("loaded_at") + F.expr("interval 900 days")
    corrected = one.withColumns({"loaded_at": late, "tc_total_spent": F.lit(12345).cast("decimal(12,2)")})
    new = one.withColumn("tc_id", F.lit(-1).cast("bigint"))
    corrected.unionByName(new).coalesce(1).write.mode("append").parquet(f"{panel}/trips.parquet")
    merged = jobs.current_trips(spark, panel)
    assert merged.count() == before + 1
    assert merged.where("tc_total_spent = 12345").count() == 1
    assert same(merged, jobs.current_trips_table(spark, panel).select(*merged.columns))

    kept = spark.createDataFrame(merged.limit(5).select("tc_id").collect(), "tc_id bigint")
    trips = spark.read.parquet(f"{panel}/trips.parquet").join(kept, "tc_id")
    rows = spark.createDataFrame(trips.collect(), trips.schema)
    rows.write.mode("overwrite").parquet(f"{panel}/trips.parquet")
    assert jobs.current_trips(spark, panel).count() == 5


def test_streams_start_anew_when_a_file_was_replaced(spark, panel):
    stream_jobs = (jobs.current_trips_stream, jobs.retailer_month_trips_stream, jobs.lapse_alerts_stream)
    trips = spark.read.parquet(f"{panel}/trips.parquet")
    whole = spark.createDataFrame(trips.collect(), trips.schema)
    # one file under the same path, first with part of the trips
    single = f"{os.path.dirname(panel)}/single"
    for name in ("households", "purchases", "products"):
        spark.read.parquet(f"{panel}/{name}.parquet").write.parquet(f"{single}/{name}.parquet")
    pq.write_table(whole.limit(500).toArrow(), f"{single}/trips.parquet")
    before = [job(spark, single).count() for job in stream_jobs]
    pq.write_table(whole.toArrow(), f"{single}/trips.parquet")
    for job, n in zip(stream_jobs, before, strict=True):
        after = job(spark, single)
        assert after.count() != n
        assert same(after, job(spark, panel))


def test_load_and_partitioned_tables_are_replaced_whole(spark, panel):
    jobs.load_panel(spark, panel)
    assert jobs.enriched_purchase_lines(spark, panel).count() == spark.read.parquet(f"{panel}/purchases.parquet").count()
    trips = spark.read.parquet(f"{panel}/trips.parquet")
    clean = trips.where("hh_id is not null and tc_date rlike '^2004-0[1-3]-[0-2][1-8]$'")
    rows = spark.createDataFrame(clean.collect(), trips.schema)
    rows.write.mode("overwrite").parquet(f"{panel}/trips.parquet")
    loaded = {row.table_name: row for row in jobs.load_panel(spark, panel).collect()}["trips"]
    assert (loaded.n_rejected, loaded.n_written) == (0, loaded.n_read)
    assert jobs.enriched_purchase_lines(spark, panel).count() == spark.read.parquet(f"{panel}/purchases.parquet").count()
