"""Reading the panel tables.

A panel folder holds one Parquet file (or folder) per table:
``households``, ``trips``, ``purchases`` and ``products``.  Reads are lazy
and use the declared schemas, so Catalyst prunes columns and pushes filters
into the Parquet scan of whichever tables a query touches.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources.schemas import SCHEMAS


def table_path(panel_dir: str, name: str) -> str:
    """Location of a table inside a panel folder (``<dir>/<name>.parquet``)."""
    return os.path.join(panel_dir, f"{name}.parquet")


def read_table(spark: SparkSession, panel_dir: str, name: str) -> DataFrame:
    """One panel table read with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown panel table {name!r}; expected one of {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(panel_dir, name))


@dataclass(frozen=True)
class Panel:
    """The four panel tables as lazy DataFrames."""

    households: DataFrame
    trips: DataFrame
    purchases: DataFrame
    products: DataFrame


def read_panel(spark: SparkSession, panel_dir: str) -> Panel:
    """All four tables of a panel folder (nothing is read until an action)."""
    return Panel(**{name: read_table(spark, panel_dir, name) for name in SCHEMAS})
