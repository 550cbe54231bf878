"""Column expressions used by the analyses: dates, exact rounding, text."""

from cartwise.functions.dates import (
    TRIP_DATE_PATTERN,
    month_index,
    parse_trip_date,
    period,
    quarter_index,
    utc_date,
    year_month,
    year_month_index,
    year_quarter,
)
from cartwise.functions.numeric import (
    pct,
    pearson_r,
    rounded_money_ratio,
    rounded_ratio_units,
    share_thousandths,
    thousandths_to_pct,
)
from cartwise.functions.text import (
    PRIVATE_LABEL_BRAND,
    is_private_label,
    money_text,
    normalized_state,
)

__all__ = [
    "TRIP_DATE_PATTERN",
    "PRIVATE_LABEL_BRAND",
    "is_private_label",
    "money_text",
    "month_index",
    "normalized_state",
    "parse_trip_date",
    "pct",
    "pearson_r",
    "period",
    "quarter_index",
    "rounded_money_ratio",
    "rounded_ratio_units",
    "share_thousandths",
    "thousandths_to_pct",
    "utc_date",
    "year_month",
    "year_month_index",
    "year_quarter",
]
