"""Exact lower percentiles per group.

The lower percentile ``p`` of ``n`` values is the smallest value whose
running count reaches ``ceil(p * n)``.  Values are first counted per
distinct value (a map-side combined aggregate).  The running count is then
taken without gathering any group in one task: the (group, value) counts are
range-partitioned on (group, value), so a large group is spread over
several partitions; each partition's subtotal per group gives the offset of
the rows that follow, and a running count inside each partition plus that
offset is the group's running count.  The subtotal table has at most
(groups + partitions) rows because range partitions are contiguous in the
sort order.  ``percentile_approx`` offers a cheaper bounded-memory estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.sources.sinks import reliable_checkpoint


def lower_percentiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                      n_partitions: int | None = None, count_as: str | None = None,
                      sum_as: str | None = None) -> DataFrame:
    """One row per group with a column per ``probs`` entry (name -> p in (0, 1]).

    NULL values are ignored; group columns must not be NULL.  Values keep
    their type.  ``count_as`` and ``sum_as`` name further columns with the
    number and the sum of the group's values, taken from the same counts.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    # Pin the range partitioning so partition ids mean the same in every use below.
    ranged = reliable_checkpoint(
        hist.repartitionByRange(n, *groups, value).withColumn("_part", F.spark_partition_id())
    )
    subtotals = ranged.groupBy(*groups, "_part").agg(F.sum("_c").alias("_pc"))
    by_group = Window.partitionBy(*groups)
    earlier = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        *groups,
        "_part",
        F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pc").over(by_group).alias("_n"),
    )
    within = Window.partitionBy("_part", *groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = ranged.join(offsets, [*groups, "_part"]).withColumn(
        "_cum", F.col("_off") + F.sum("_c").over(within)
    )
    aggs = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(p)), F.col(value))).alias(name)
        for name, p in probs.items()
    ]
    if count_as:
        aggs.append(F.sum("_c").alias(count_as))
    if sum_as:
        aggs.append(F.sum(F.col(value) * F.col("_c")).alias(sum_as))
    return ranked.groupBy(*groups).agg(*aggs)
