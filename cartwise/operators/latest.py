"""Keeping the current version of each keyed row.

Deliveries repeat and correct rows; the current version of a key is the
one that sorts last on an ordering (load time first, then tie-breakers).

This is written as a grouped ``max`` over a struct whose leading fields are
the ordering, not as a ``row_number`` window: the aggregate combines on the
map side, so a key delivered many times (even a third of all rows) shrinks
to one row per task before the shuffle instead of landing whole in a single
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, order: list[str], count_as: str | None = None, weight: str | None = None
) -> DataFrame:
    """One row per ``key``: the row that is greatest on the ``order`` columns.

    Columns of ``order`` are compared left to right, each taken at its
    greatest with NULL lowest (Spark orders NULL first among struct fields,
    so ``max`` prefers a non-NULL value).  The remaining columns follow as
    final tie-breakers, so the choice is deterministic even among rows equal
    on ``order``.  With ``count_as``, a column of that name counts the rows
    of each key, repeats included; with ``weight`` as well, it sums that
    column instead (so already merged rows carry their earlier counts).
    Column order is preserved.
    """
    rest = [c for c in df.columns if c != key and c not in order and c != weight]
    packed = F.struct(*[F.col(c) for c in order + rest])
    aggs = [F.max(packed).alias("_latest")]
    if count_as:
        counted = F.sum(weight) if weight else F.count(F.lit(1))
        aggs.append(counted.alias(count_as))
    grouped = df.groupBy(key).agg(*aggs)
    out_cols = [F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns if c != weight]
    if count_as:
        out_cols.append(F.col(count_as))
    return grouped.select(*out_cols)
