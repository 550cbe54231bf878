"""Tables kept as numbered Parquet snapshots, one per applied batch.

A table that is updated batch by batch (an upsert of new deliveries, a
running aggregate) is stored as folders ``v=<batch id>`` under the table's
folder.  A batch writes a complete new snapshot; Spark's commit protocol
writes ``_SUCCESS`` only when the write finished, so the table is the
highest committed snapshot.  This gives the two guarantees batch and
streaming loads need:

* a batch that stopped half way is simply rerun: it rewrites its own
  snapshot folder, which no reader trusts before it is committed;
* a batch that was already committed is recognised by its id and not
  applied a second time.

File-system calls go through Hadoop's ``FileSystem`` of the path, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshot_path(table_dir: str, batch_id: int) -> str:
    """Folder of the snapshot written by ``batch_id``."""
    return f"{table_dir.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Ids of the batches whose snapshot was fully written, ascending."""
    fs, root = _fs_path(spark, table_dir)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                ids.append(int(name[len(_PREFIX):]))
    return sorted(ids)


def latest_batch(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The newest committed batch id (optionally only ids below ``before``)."""
    ids = [b for b in committed_batches(spark, table_dir) if before is None or b < before]
    return ids[-1] if ids else None


def read_snapshot(spark: SparkSession, table_dir: str, batch_id: int | None = None) -> DataFrame | None:
    """The table as of ``batch_id`` (default: the newest committed snapshot), or None."""
    if batch_id is None:
        batch_id = latest_batch(spark, table_dir)
    if batch_id is None:
        return None
    return spark.read.parquet(snapshot_path(table_dir, batch_id))


def write_snapshot(df: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Write ``df`` as the snapshot of ``batch_id`` (replacing a partial earlier attempt)."""
    path = snapshot_path(table_dir, batch_id)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_file_count(spark: SparkSession, table_dir: str, batch_id: int) -> int:
    """Number of data files in a snapshot (used to decide when to re-cluster)."""
    fs, root = _fs_path(spark, snapshot_path(table_dir, batch_id))
    return sum(1 for st in fs.listStatus(root) if st.getPath().getName().endswith(".parquet"))
