"""Reading the panel tables, validating loads and writing results."""

from cartwise.sources.panel import Panel, read_panel, read_table, table_path
from cartwise.sources.schemas import SCHEMAS

__all__ = ["Panel", "SCHEMAS", "read_panel", "read_table", "table_path"]
