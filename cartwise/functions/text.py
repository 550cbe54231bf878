"""Text expressions: private-label brands, states and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"

# The brand text that marks the store's own (private label) products.
PRIVATE_LABEL_BRAND = "CTL BR"


def is_private_label(brand: str | Column = "brand_at_prod_id") -> Column:
    """True when the trimmed brand equals the private-label brand, ignoring case.

    NULL brands are not private label (the result is false, never NULL).
    """
    b = F.col(brand) if isinstance(brand, str) else brand
    return F.coalesce(F.upper(F.trim(b, F.lit(WHITE_SPACE))) == F.lit(PRIVATE_LABEL_BRAND), F.lit(False))


def normalized_state(state: str | Column = "hh_state") -> Column:
    """State code without surrounding blanks, upper-cased; NULL stays NULL."""
    s = F.col(state) if isinstance(state, str) else state
    return F.upper(F.trim(s, F.lit(WHITE_SPACE)))


def money_text(amount: str | Column) -> Column:
    """A two-decimal amount as text with thousands separators (1,234.13; -0.50).

    The amount must already be rounded to two places: ``format_number``
    rounds half to even, so it is only used to lay out the digits.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.format_number(a, 2)
