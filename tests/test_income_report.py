"""The income report's tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwise.plans import reports


def test_several_tasks_write_the_trips_of_one_band(spark, small_panel, tmp_path):
    found = {row.band: row.n_trips for row in reports.income_report(spark, small_panel, str(tmp_path)).collect()}
    trips = spark.read.parquet(str(tmp_path / "income_band_trips")).withColumn("file", F.input_file_name()).groupBy("band")
    written = trips.agg(F.count("*").alias("n"), F.count_distinct("file").alias("files")).collect()
    assert {row.band: row.n for row in written} == {band: n for band, n in found.items() if n}
    assert max(row.files for row in written) > 1
