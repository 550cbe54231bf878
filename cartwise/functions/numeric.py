"""Exact rounding, shares and correlations.

Rounding decides cohort membership (a share of 79.95% rounds to 80.0% and
qualifies), so shares and unit prices are rounded in exact decimal integer
arithmetic rather than through an already rounded quotient or a double.
Rounding is half away from zero throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio_units(num: str, den: str, units: int) -> Column:
    """``round(num / den * units)``, half away from zero, as an exact long.

    ``num`` and ``den`` are SQL expressions over exact numbers (integers or
    decimals with at most two places).  NULL when either is NULL or ``den`` is
    0.  The rounded magnitude is ``(2*units*|n| + |d|) div (2*|d|)``, computed
    with SQL's integral division, which is exact on decimals; the sign is then
    restored.
    """
    n = f"CAST(({num}) AS DECIMAL(38,2))"
    d = f"CAST(({den}) AS DECIMAL(38,2))"
    return F.expr(
        f"""CASE WHEN {n} IS NULL OR {d} IS NULL OR {d} = 0 THEN CAST(NULL AS BIGINT)
        ELSE (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)
             * ((abs({n}) * {2 * units} + abs({d})) div (abs({d}) * 2)) END"""
    )


def share_thousandths(part: str, total: str) -> Column:
    """Share of ``part`` in ``total`` rounded to three decimals, in thousandths."""
    return rounded_ratio_units(part, total, 1000)


def thousandths_to_pct(c: str | Column) -> Column:
    """Thousandths of one as a percentage with one decimal (799 -> 79.9)."""
    col = F.col(c) if isinstance(c, str) else c
    return (col / F.lit(10.0)).cast("double")


def rounded_money_ratio(num: str, den: str) -> Column:
    """``round(num / den, 2)`` half away from zero as ``decimal(22,2)``."""
    cents = rounded_ratio_units(num, den, 100)
    return (cents.cast("decimal(24,0)") / F.lit(100)).cast("decimal(22,2)")


def pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double") * F.lit(100.0), w.cast("double"))


def pearson_r(x: str, y: str) -> Column:
    """Sample Pearson correlation as an aggregate.

    NULL when fewer than two complete pairs exist or either side is constant,
    where Spark's ``corr`` would divide by zero.  Rows where either value is
    NULL are ignored.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    return F.when(
        (F.count(xs) >= 2) & (sx > 0) & (sy > 0),
        F.covar_samp(xs, ys) / (sx * sy),
    )
