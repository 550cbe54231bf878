"""Ranking: top-k per group and one numbering across a whole table.

``top_k_per_group`` filters directly on a ``row_number`` so Spark plans a
``WindowGroupLimit`` and drops rows beyond ``k`` on both sides of the
shuffle.

``global_row_number`` numbers every row of a table 1, 2, ... in a total
order without an unpartitioned window, which would pull the whole table
into one task.  Instead rows are range-partitioned on the order (Spark
samples the keys to balance partitions, so a hot value is split across
partitions by the trailing unique column), the partitioned data is written
to the shared checkpoint folder so that partition ids are stable, each
partition's row count is taken, and a running total over those counts -- one
row per partition, so its size is bounded by the partition count -- gives
each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.sources.sinks import reliable_checkpoint


def top_k_per_group(df: DataFrame, key: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``key`` by ``order`` (a total order)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order: list[str], rank_col: str = "row_number",
                      n_partitions: int | None = None) -> DataFrame:
    """Number all rows of ``df`` by ``order`` (ascending, NULLs first), gaplessly.

    ``order`` must be a total order (end it with a unique column).  The
    result equals ``row_number() over (order by ...)`` without moving the
    table through one task.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running total over it is tiny.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(within)).cast("long")
    )
    return numbered.drop("_part", "_offset")


def row_at_rank(df: DataFrame, order: list[str], n: int | Column, rank_col: str = "row_number") -> DataFrame:
    """The row at position ``n`` (1-based) of ``df`` in ``order``, or no row.

    ``n`` may be a column (for example ``ceil(count / 2)`` joined in from a
    one-row total), which gives the lower median row of a table.
    """
    numbered = global_row_number(df, order, rank_col)
    target = F.lit(n) if isinstance(n, int) else n
    return numbered.where(F.col(rank_col) == target)
