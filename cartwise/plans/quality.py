"""Data-quality reports on delivered trips and purchase lines.

Each report always returns every issue, with 0 where none occurs, so loads
can be compared over time.  The table is collapsed once to its distinct
rows, each with the number of copies delivered (combined on the map side,
so a row sent very many times shrinks before the shuffle), and the row
counts, exact copies and per-row defects are all sums of copies over that
one result.  Checks that need another table (unknown households, orphan
lines, unknown products) count rows per key from a scan of the key column
alone and anti-join those counts with the other table's keys, so no join
moves individual rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.plans.trips import CURRENT_TRIPS_CTE, current_trips

TRIP_ISSUES = [
    "repeated_delivery",
    "exact_copy",
    "bad_date",
    "null_date",
    "null_household",
    "unknown_household",
    "null_total",
    "zero_total",
    "unknown_store",
]

PURCHASE_ISSUES = [
    "orphan_line",
    "unknown_product",
    "null_price",
    "nonpositive_quantity",
    "coupon_over_price",
    "repeated_line",
]


def _stack(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into ``issue, n_rows`` rows in the given order."""
    pairs = [F.struct(F.lit(n).alias("issue"), F.col(n).cast("long").alias("n_rows")) for n in names]
    return one_row.select(F.explode(F.array(*pairs)).alias("r")).select("r.issue", "r.n_rows")


def _with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies``, how many times each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _count_absent(df: DataFrame, key: str, known: DataFrame, name: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is absent from ``known`` (NULL keys excluded).

    Rows are first counted per key (combined on the map side), so the
    anti-join moves one row per key instead of every row.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    absent = per_key.join(known.select(key).distinct(), key, "left_anti")
    return absent.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(name))


def trip_quality_report(trips: DataFrame, households: DataFrame) -> DataFrame:
    """Counts of the nine trip defects (two over stored rows, seven over current trips)."""
    copies = _with_copies(trips)
    stored = copies.agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    current = current_trips(copies, copies="_copies")
    c = current.agg(
        F.count(F.lit(1)).alias("_ids"),
        F.count_if(F.col("tc_date").isNotNull() & F.col("trip_date").isNull()).alias("bad_date"),
        F.count_if(F.col("tc_date").isNull()).alias("null_date"),
        F.count_if(F.col("hh_id").isNull()).alias("null_household"),
        F.count_if(F.col("tc_total_spent").isNull()).alias("null_total"),
        F.count_if(F.col("tc_total_spent") == 0).alias("zero_total"),
        F.count_if(F.col("tc_retailer_code_store_code") == 0).alias("unknown_store"),
    )
    unknown = _count_absent(current, "hh_id", households, "unknown_household")
    one = stored.crossJoin(c).crossJoin(unknown).select(
        (F.col("_rows") - F.col("_ids")).alias("repeated_delivery"),
        (F.col("_rows") - F.col("_distinct")).alias("exact_copy"),
        *TRIP_ISSUES[2:],
    )
    return _stack(one, TRIP_ISSUES)


def purchase_quality_report(purchases: DataFrame, trips: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of the six purchase-line defects over stored lines."""
    copies = _with_copies(purchases)
    price = F.col("total_price_paid_at_tc_prod_id")

    def lines_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))

    c = copies.agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        lines_where(price.isNull()).alias("null_price"),
        lines_where(F.col("quantity_at_tc_prod_id") <= 0).alias("nonpositive_quantity"),
        lines_where(price.isNotNull() & (F.col("coupon_value_at_tc_prod_id") > price)).alias("coupon_over_price"),
    )
    orphan = _count_absent(purchases, "tc_id", trips, "orphan_line")
    unknown = _count_absent(purchases, "prod_id", products, "unknown_product")
    one = (
        c.crossJoin(orphan).crossJoin(unknown)
        .withColumn("repeated_line", F.col("_rows") - F.col("_distinct"))
    )
    return _stack(one, PURCHASE_ISSUES)


TRIP_QUALITY_REPORT_SQL = CURRENT_TRIPS_CTE + """
SELECT 'repeated_delivery' AS issue, CAST((SELECT count(*) FROM trips) - (SELECT count(DISTINCT tc_id) FROM trips)
       AS BIGINT) AS n_rows
UNION ALL SELECT 'exact_copy', (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE tc_date IS NOT NULL AND trip_date IS NULL) FROM ct
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE tc_date IS NULL) FROM ct
UNION ALL SELECT 'null_household', count(*) FILTER (WHERE hh_id IS NULL) FROM ct
UNION ALL SELECT 'unknown_household', count(*) FILTER (WHERE hh_id IS NOT NULL
                                                       AND hh_id NOT IN (SELECT hh_id FROM households)) FROM ct
UNION ALL SELECT 'null_total', count(*) FILTER (WHERE tc_total_spent IS NULL) FROM ct
UNION ALL SELECT 'zero_total', count(*) FILTER (WHERE tc_total_spent = 0) FROM ct
UNION ALL SELECT 'unknown_store', count(*) FILTER (WHERE tc_retailer_code_store_code = 0) FROM ct
"""

PURCHASE_QUALITY_REPORT_SQL = """
SELECT 'orphan_line' AS issue,
       CAST(count(*) FILTER (WHERE tc_id NOT IN (SELECT tc_id FROM trips)) AS BIGINT) AS n_rows FROM purchases
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE prod_id NOT IN (SELECT prod_id FROM products)) FROM purchases
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE total_price_paid_at_tc_prod_id IS NULL) FROM purchases
UNION ALL SELECT 'nonpositive_quantity', count(*) FILTER (WHERE quantity_at_tc_prod_id <= 0) FROM purchases
UNION ALL SELECT 'coupon_over_price', count(*) FILTER (WHERE coupon_value_at_tc_prod_id > total_price_paid_at_tc_prod_id)
          FROM purchases
UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM purchases)
                                  - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
"""
