"""Pairing each row with its predecessor inside a group.

A ``lag`` over a window replaces the number-the-rows-then-self-join-on-
number-plus-one pattern.  A plain window partitioned by the group key puts
all of a key's rows in one task, which is fine when a key's rows are few
(a household's active months).

:func:`with_previous_split` keeps even a very large key spread out when the
order starts with a coarse column such as the trip date: rows are windowed
per (key, day), so one key's rows spread over as many tasks as it has days,
and the first row of each day takes its predecessor from the last row of
the key's previous day, found in a per-(key, day) table whose size per key
is bounded by the number of calendar days.  Only that small table is
windowed by key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the previous row of the same ``key``.

    Rows are ordered by ``order`` (ascending); the first row of each key gets
    NULLs.  ``order`` should end in a unique column so the result does not
    depend on the physical row order.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols})


def with_previous_split(
    df: DataFrame, key: str, bucket: str, tie: str, cols: list[str], prefix: str = "prev_"
) -> DataFrame:
    """As :func:`with_previous` ordered by (``bucket``, ``tie``), without one task per key.

    ``bucket`` (e.g. a date) and ``tie`` (a unique id) must be non-NULL; rows
    without a key form one sequence.
    The result equals ``with_previous(df, key, [bucket, tie], cols)``.
    """
    within = Window.partitionBy(key, bucket).orderBy(tie)
    inner = df.withColumns({f"_p_{c}": F.lag(c).over(within) for c in cols}).withColumn(
        "_first", F.lag(tie).over(within).isNull()
    )
    # The last row of each (key, bucket): greatest tie.  One row per key and bucket.
    last = inner.groupBy(key, bucket).agg(
        F.max(F.struct(F.col(tie).alias("_t"), *[F.col(c).alias(c) for c in cols])).alias("_last")
    )
    by_bucket = Window.partitionBy(key).orderBy(bucket)
    carried = last.select(
        F.col(key).alias("_key"), F.col(bucket).alias("_bucket"), F.lag("_last").over(by_bucket).alias("_carry")
    )
    joined = inner.join(carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col(bucket) == F.col("_bucket")), "left")
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_p_{c}"))
            for c in cols
        }
    )
    return out.drop("_first", "_key", "_bucket", "_carry", *[f"_p_{c}" for c in cols])
