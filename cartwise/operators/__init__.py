"""Relational building blocks shared by the analyses."""

from cartwise.operators.latest import latest_per_key
from cartwise.operators.quantiles import lower_percentiles
from cartwise.operators.ranking import global_row_number, row_at_rank, top_k_per_group
from cartwise.operators.sequence import with_previous, with_previous_split

__all__ = [
    "global_row_number",
    "latest_per_key",
    "lower_percentiles",
    "row_at_rank",
    "top_k_per_group",
    "with_previous",
    "with_previous_split",
]
