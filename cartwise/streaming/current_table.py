"""The current trips table, kept up to date from batches of trip deliveries.

Each batch of delivered trip rows is merged into the table as an upsert
keyed by ``tc_id``: the stored current row and the batch's rows for a trip
compete on (``loaded_at``, ``tc_total_spent``, store code), and
``n_versions`` adds the batch's rows to the stored count.  Because the
merge is a ``max`` and a sum, applying the deliveries in any batches gives
the same table as one pass over all of them.

The table is written clustered by ``hh_id`` (range-partitioned on household,
date and trip, and sorted), the key of every household analysis downstream.  Batches are applied
through :mod:`cartwise.sources.snapshots`, so a rerun batch replaces its
partial output and a committed batch is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions import parse_trip_date
from cartwise.operators import latest_per_key
from cartwise.plans.trips import CURRENT_ORDER, TRIP_COLUMNS
from cartwise.sources.snapshots import committed_batches as _committed
from cartwise.sources.snapshots import latest_batch, read_snapshot, snapshot_file_count, write_snapshot

CURRENT_COLUMNS = [
    "tc_id",
    "hh_id",
    "tc_date",
    "trip_date",
    "tc_retailer_code",
    "tc_retailer_code_store_code",
    "tc_total_spent",
    "loaded_at",
    "n_versions",
]


@dataclass(frozen=True)
class BatchResult:
    """Outcome of applying one batch: the table before and after, and the trips it touched."""

    batch_id: int
    applied: bool
    previous: DataFrame | None
    current: DataFrame
    touched: DataFrame


def merge_deliveries(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert delivered trip rows into a current table (``previous`` may be None)."""
    incoming = batch.select(*TRIP_COLUMNS).withColumn("_w", F.lit(1).cast("long"))
    if previous is not None:
        stored = previous.select(*TRIP_COLUMNS, F.col("n_versions").alias("_w"))
        incoming = stored.unionByName(incoming)
    merged = latest_per_key(incoming, "tc_id", CURRENT_ORDER, count_as="n_versions", weight="_w")
    return merged.select(
        "tc_id",
        "hh_id",
        "tc_date",
        parse_trip_date("tc_date").alias("trip_date"),
        "tc_retailer_code",
        "tc_retailer_code_store_code",
        "tc_total_spent",
        "loaded_at",
        F.col("n_versions").cast("long"),
    )


# Touched trip ids are broadcast (to filter the stored table without a
# shuffle) only up to this many; larger batches re-cluster the whole table.
MAX_BROADCAST_IDS = 5_000_000
# Changed rows per output file of an incremental merge.
ROWS_PER_CHANGED_FILE = 500_000


def _clustered(df: DataFrame, n: int) -> DataFrame:
    """``n`` range partitions on (household, date, trip), each sorted: a household's rows are
    contiguous, and one with a large share of the trips spans several files instead of one task."""
    keys = ["hh_id", "trip_date", "tc_id"]
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def apply_trip_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int) -> BatchResult:
    """Merge one batch of deliveries into the table at ``table_dir`` as snapshot ``batch_id``.

    Only the trips named in the batch can change, so the merge reads the
    stored rows of those trips (a semi-join on ``tc_id``) and carries the
    other rows over unchanged.  When the batch's trip ids are few enough to
    broadcast (checked by counting them), the unchanged rows are filtered
    straight from the stored files, keeping their household clustering, and
    only the changed rows are shuffled; the two parts are written by one job,
    so the snapshot is committed whole or not at all.  Large batches, and
    tables whose file count has grown past twice the shuffle partitions,
    are re-clustered in full.
    """
    touched = batch.select("tc_id").distinct()
    prev_id = latest_batch(spark, table_dir, before=batch_id)
    previous = read_snapshot(spark, table_dir, prev_id) if prev_id is not None else None
    done = latest_batch(spark, table_dir)
    if done is not None and done >= batch_id:
        # Already committed (a rerun after a stop): report it without applying it again.
        current = read_snapshot(spark, table_dir, batch_id if batch_id in _committed(spark, table_dir) else done)
        return BatchResult(batch_id, False, previous, current, touched)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if previous is None:
        out = _clustered(merge_deliveries(None, batch), n_partitions)
    else:
        n_touched = touched.count()
        incremental = (
            n_touched <= MAX_BROADCAST_IDS
            and snapshot_file_count(spark, table_dir, prev_id) <= 2 * n_partitions
        )
        ids = F.broadcast(touched) if incremental else touched
        affected = previous.join(ids, "tc_id", "left_semi")
        untouched = previous.join(ids, "tc_id", "left_anti").select(*CURRENT_COLUMNS)
        changed = merge_deliveries(affected, batch)
        if incremental:
            n_changed = max(1, min(n_partitions, -(-n_touched // ROWS_PER_CHANGED_FILE)))
            out = untouched.unionByName(_clustered(changed, n_changed))
        else:
            out = _clustered(untouched.unionByName(changed), n_partitions)
    current = write_snapshot(out, table_dir, batch_id)
    return BatchResult(batch_id, True, previous, current, touched)


def read_current_trips(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed current trips table, or None before the first batch."""
    return read_snapshot(spark, table_dir)
