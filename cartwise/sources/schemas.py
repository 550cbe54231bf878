"""Declared schemas of the four panel tables, as delivered.

Columns keep their delivered names so that results line up with the
panel's documentation.  Reading with a declared schema avoids schema
inference and fails loudly when a delivery changes type.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOUSEHOLDS = T.StructType(
    [
        T.StructField("hh_id", T.LongType()),
        T.StructField("hh_race", T.StringType()),
        T.StructField("hh_income", T.IntegerType()),
        T.StructField("hh_size", T.IntegerType()),
        T.StructField("hh_state", T.StringType()),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("tc_id", T.LongType()),
        T.StructField("hh_id", T.LongType()),
        T.StructField("tc_date", T.StringType()),
        T.StructField("tc_retailer_code", T.LongType()),
        T.StructField("tc_retailer_code_store_code", T.LongType()),
        T.StructField("tc_total_spent", T.DecimalType(12, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("tc_id", T.LongType()),
        T.StructField("prod_id", T.LongType()),
        T.StructField("quantity_at_tc_prod_id", T.IntegerType()),
        T.StructField("total_price_paid_at_tc_prod_id", T.DecimalType(12, 2)),
        T.StructField("coupon_value_at_tc_prod_id", T.DecimalType(12, 2)),
        T.StructField("deal_flag_at_tc_prod_id", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("prod_id", T.LongType()),
        T.StructField("brand_at_prod_id", T.StringType()),
        T.StructField("department_at_prod_id", T.StringType()),
        T.StructField("group_at_prod_id", T.StringType()),
        T.StructField("module_at_prod_id", T.StringType()),
        T.StructField("amount_at_prod_id", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "households": HOUSEHOLDS,
    "trips": TRIPS,
    "purchases": PURCHASES,
    "products": PRODUCTS,
}
