"""Writing results: tables, partitioned tables, CSV reports and checkpoints.

Every writer replaces what an earlier run wrote at the same place, so a
job that stopped half way can simply be run again: Spark's commit protocol
only publishes a write's files once all its tasks succeeded.  Writers return
the written data read back, so what a caller sees is what is stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cartwise.session import checkpoint_dir


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None,
                keep_other_partitions: bool = False) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing earlier output.

    With ``keep_other_partitions`` only the partitions present in ``df`` are
    replaced, for reruns over some months.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        mode = "dynamic" if keep_other_partitions else "static"
        writer = writer.option("partitionOverwriteMode", mode).partitionBy(*cols)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def write_range_clustered(df: DataFrame, path: str, keys: list[str], n_files: int | None = None) -> DataFrame:
    """Store ``df`` sorted on ``keys`` across files, replacing earlier output.

    Rows are range-partitioned on all of ``keys`` (sampled bounds) into
    ``n_files`` (default: the session's shuffle partition count) and sorted
    within each file, so each file holds one contiguous slice of the key
    order and Parquet min/max statistics on the first key prune well.  A first
    key holding a large share of the rows is split over several files by the
    following keys instead of landing whole in one task.
    """
    spark = df.sparkSession
    n = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int | None = None) -> DataFrame:
    """Store ``df`` at ``path`` in buckets of ``key``, replacing earlier output.

    Tables with the same number of buckets (default: the session's shuffle
    partition count) are joined and grouped on ``key`` without a shuffle.
    Spark keeps the layout in its catalog, so the table gets a name there that
    follows from the path; use the returned DataFrame, not the files alone.
    """
    spark = df.sparkSession
    n = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"cartwise_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    writer = df.repartition(n, key).write.mode("overwrite").bucketBy(n, key).sortBy(key)
    writer.option("path", path).saveAsTable(name)
    return spark.table(name)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Store a small report as CSV with a header, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return df


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV report written by :func:`write_csv`."""
    return spark.read.option("header", True).schema(schema).csv(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result for reuse in SQL within the session (replacing an earlier one).

    A view is only a name for the plan; persist or checkpoint the DataFrame
    first when the view is read many times.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the session's shared checkpoint folder.

    Unlike a local checkpoint, the data survives the loss of the executors
    that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

