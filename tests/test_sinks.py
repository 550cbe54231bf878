"""Writers: round trips, clustered layouts, partition-wise replacement and rebuilt study tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from cartwise.plans.reports import merged_current_trips
from cartwise.sources.schemas import TRIPS
from cartwise.sources.sinks import read_csv, register_view, write_bucketed, write_csv, write_range_clustered, write_table


def test_partitioned_write_replaces_only_written_partitions(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cartwise-sink-"), "t")
    first = spark.createDataFrame([(1, 200401), (2, 200402), (3, None)], "id long, year_month int")
    write_table(first, folder, partition_by="year_month")
    rerun = spark.createDataFrame([(20, 200402)], "id long, year_month int")
    out = write_table(rerun, folder, partition_by="year_month", keep_other_partitions=True)
    assert sorted((r.id, r.year_month) for r in out.collect()) == [(1, 200401), (3, None), (20, 200402)]
    whole = write_table(rerun, folder, partition_by="year_month")
    assert [(r.id, r.year_month) for r in whole.collect()] == [(20, 200402)]


def test_range_clustered_write_spreads_a_dominant_key_over_ordered_files(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cartwise-sink-"), "r")
    # Household 7 holds 80% of the rows; the rest are spread over 20 households.
    df = spark.range(0, 2000).select(
        F.when(F.col("id") % 5 != 0, F.lit(7)).otherwise(F.col("id") % 20 + 100).alias("hh_id"),
        F.col("id").alias("tc_id"),
    )
    out = write_range_clustered(df, folder, ["hh_id", "tc_id"], n_files=4)
    assert sorted(out.collect()) == sorted(df.collect())
    spans = (
        out.groupBy(F.input_file_name().alias("f"))
        .agg(F.min(F.struct("hh_id", "tc_id")).alias("lo"), F.max(F.struct("hh_id", "tc_id")).alias("hi"))
        .orderBy("lo")
        .collect()
    )
    # Files hold disjoint slices of the (hh_id, tc_id) order ...
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    # ... and the dominant household is written by more than one task.
    files_of_7 = out.where("hh_id = 7").select(F.input_file_name()).distinct().count()
    assert files_of_7 > 1


def test_csv_round_trip_and_view(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cartwise-sink-"), "r")
    df = spark.createDataFrame([("n_trips", 3), ("n_lines", 7)], "metric string, value bigint")
    write_csv(df, folder)
    assert sorted(read_csv(spark, folder, df.schema).collect()) == sorted(df.collect())
    view = register_view(df, "census_view")
    assert spark.sql("SELECT sum(value) AS s FROM census_view").collect()[0].s == 10
    assert view.count() == 2


def test_report_trips_table_is_rebuilt_when_deliveries_change(spark):
    out_dir = tempfile.mkdtemp(prefix="cartwise-report-")
    loaded = dt.datetime(2004, 2, 1)
    # Made-up deliveries; the second run adds a correction of trip 1 and a new trip 3.
    first = [(1, 10, "2004-01-05", 5, 1, decimal.Decimal("10.00"), loaded),
             (2, 11, "2004-01-06", 5, 1, decimal.Decimal("20.00"), loaded)]
    second = first + [(1, 10, "2004-01-05", 5, 1, decimal.Decimal("12.00"), loaded + dt.timedelta(days=1)),
                      (3, 12, "2004-01-07", 6, 2, decimal.Decimal("30.00"), loaded)]
    before = merged_current_trips(spark, spark.createDataFrame(first, TRIPS), out_dir)
    assert sorted((r.tc_id, r.n_versions) for r in before.collect()) == [(1, 1), (2, 1)]
    after = merged_current_trips(spark, spark.createDataFrame(second, TRIPS), out_dir)
    got = sorted((r.tc_id, str(r.tc_total_spent), r.n_versions) for r in after.collect())
    assert got == [(1, "12.00", 2), (2, "20.00", 1), (3, "30.00", 1)]


def test_bucketed_tables_are_joined_and_grouped_without_a_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="cartwise-buckets-")
    trips = spark.range(500).withColumnRenamed("id", "tc_id")
    lines = spark.range(2000).select((F.col("id") % 600).alias("tc_id"), F.lit(2).alias("items"))
    write_bucketed(lines, f"{folder}/lines", "tc_id")
    bucketed = write_bucketed(lines.where("tc_id < 550"), f"{folder}/lines", "tc_id")  # a rerun replaces
    stored = write_bucketed(trips, f"{folder}/trips", "tc_id")
    joined = bucketed.groupBy("tc_id").agg(F.sum("items").alias("items")).hint("merge").join(stored, "tc_id")
    assert joined.count() == 500
    assert bucketed.count() == lines.where("tc_id < 550").count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
