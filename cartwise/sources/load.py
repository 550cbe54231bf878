"""Validated load of the raw panel files into typed tables plus a quarantine.

Each file is read with its declared schema.  Trip rows without a household
or without a real year-month-day date, and purchase lines without a price
or whose trip appears in no trip row, are set aside in a quarantine table
with the reason; every other row is written to the typed table (trips gain
the parsed ``trip_date``).  Nothing is deduplicated here: repeated
deliveries are resolved later by the current-trips merge.

Each table's rows are classified once and kept (memory and disk) while the
accepted and rejected parts are written, so the orphan check's join runs a
single time.  Writes replace earlier output, so a stopped load is rerun.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions import parse_trip_date
from cartwise.sources.panel import read_table

TABLE_ORDER = ["trips", "purchases", "households", "products"]


def classify_trips(trips: DataFrame) -> DataFrame:
    """Trips with ``trip_date`` and the reason for rejection (NULL when accepted)."""
    dated = trips.withColumn("trip_date", parse_trip_date("tc_date"))
    reason = F.when(F.col("hh_id").isNull(), F.lit("null_household")).when(
        F.col("trip_date").isNull(), F.lit("bad_date")
    )
    return dated.withColumn("_reason", reason)


def classify_purchases(purchases: DataFrame, trips: DataFrame) -> DataFrame:
    """Purchase lines with the reason for rejection (NULL when accepted)."""
    known = trips.select("tc_id").distinct().withColumn("_known", F.lit(True))
    joined = purchases.join(known, "tc_id", "left")
    reason = F.when(F.col("total_price_paid_at_tc_prod_id").isNull(), F.lit("null_price")).when(
        F.col("_known").isNull(), F.lit("orphan_line")
    )
    return joined.withColumn("_reason", reason).drop("_known").select(*purchases.columns, "_reason")


def _quarantine_rows(name: str, flagged: DataFrame, data_cols: list[str]) -> DataFrame:
    return flagged.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*data_cols)).alias("row_json"),
    )


def load_panel(spark: SparkSession, panel_dir: str, out_dir: str) -> DataFrame:
    """Write typed tables and the quarantine under ``out_dir``; return per-table counts."""
    raw = {name: read_table(spark, panel_dir, name) for name in TABLE_ORDER}
    flagged = {
        "trips": classify_trips(raw["trips"]),
        "purchases": classify_purchases(raw["purchases"], raw["trips"]),
    }
    quarantine_path = os.path.join(out_dir, "quarantine")
    for name in ("trips", "purchases"):
        rows = flagged[name].persist(StorageLevel.MEMORY_AND_DISK)
        try:
            data_cols = [c for c in rows.columns if c != "_reason"]
            rows.where(F.col("_reason").isNull()).select(*data_cols).write.mode("overwrite").parquet(
                os.path.join(out_dir, name)
            )
            # a folder for each table, replaced even if no row is rejected any more
            _quarantine_rows(name, rows, data_cols).drop("table_name").write.mode("overwrite").parquet(
                f"{quarantine_path}/table_name={name}"
            )
        finally:
            rows.unpersist()
    for name in ("households", "products"):
        raw[name].write.mode("overwrite").parquet(os.path.join(out_dir, name))

    counts = None
    quarantine = spark.read.schema("reason string, row_json string, table_name string").parquet(quarantine_path)
    for name in TABLE_ORDER:
        n_read = raw[name].agg(F.count(F.lit(1)).alias("n_read"))
        n_written = spark.read.parquet(os.path.join(out_dir, name)).agg(F.count(F.lit(1)).alias("n_written"))
        n_rejected = quarantine.where(F.col("table_name") == name).agg(F.count(F.lit(1)).alias("n_rejected"))
        row = n_read.crossJoin(n_written).crossJoin(n_rejected).select(
            F.lit(name).alias("table_name"),
            F.col("n_read").cast("long"),
            F.col("n_written").cast("long"),
            F.col("n_rejected").cast("long"),
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


LOAD_PANEL_SQL = """
WITH tr AS (SELECT *, CASE WHEN regexp_full_match(tc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                          THEN CAST(try_strptime(tc_date, '%Y-%m-%d') AS DATE) END AS trip_date FROM trips),
tj AS (SELECT count(*) AS n_read, count(*) FILTER (WHERE hh_id IS NULL OR trip_date IS NULL) AS n_rejected FROM tr),
pj AS (SELECT count(*) AS n_read,
              count(*) FILTER (WHERE total_price_paid_at_tc_prod_id IS NULL
                               OR tc_id NOT IN (SELECT tc_id FROM trips)) AS n_rejected FROM purchases)
SELECT 'trips' AS table_name, CAST(n_read AS BIGINT) AS n_read, CAST(n_read - n_rejected AS BIGINT) AS n_written,
       CAST(n_rejected AS BIGINT) AS n_rejected FROM tj
UNION ALL SELECT 'purchases', n_read, n_read - n_rejected, n_rejected FROM pj
UNION ALL SELECT 'households', count(*), count(*), 0 FROM households
UNION ALL SELECT 'products', count(*), count(*), 0 FROM products
"""
