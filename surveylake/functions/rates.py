"""Exact rate, mean and change arithmetic.

Rates are ``100 · q / n`` rounded half up to a fixed number of decimals.  A
floating-point division followed by ``round`` disagrees with exact decimal
rounding on values such as 23/160 (14.375) or 201/20000 (1.005), so every
rounding here is done on integers:

    round_half_up(s · q / n) = (2·s·q + n) div (2·n)      for q ≥ 0, n > 0

with ``s = 10^(digits+2)`` for percentages.  ``div`` on BIGINT operands is
exact integer division (truncation equals floor for non-negative operands);
only the final scaling by ``10^digits`` happens in DOUBLE, and that division
is correctly rounded.  With ANSI mode on, an overflow fails the job instead
of wrapping; it would need counts above 10^13 at three decimals.

Every function takes column names (or SQL expressions over columns) and
returns one Column compiled from SQL text, so a table with dozens of rates
costs one expression per rate to plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int(x: str) -> str:
    return f"CAST(({x}) AS BIGINT)"


def _half_up_sql(num: str, den: str, scale: int) -> str:
    """SQL for round_half_up(scale · num / den) as BIGINT; NULL when den is NULL or 0."""
    q, n = _int(num), _int(den)
    return f"CASE WHEN {n} <> 0 THEN ({2 * scale} * {q} + {n}) DIV (2 * {n}) END"


def _percent_sql(num: str, den: str, digits: int) -> str:
    unit = 10**digits
    return f"CAST({_half_up_sql(num, den, 100 * unit)} AS DOUBLE) / {unit}D"


def _hundredths_sql(rate: str) -> str:
    return f"CAST(round(({rate}) * 100D) AS BIGINT)"


def half_up_scaled(num: str, den: str, scale: int) -> Column:
    """round_half_up(scale · num / den) as BIGINT; NULL when den is NULL or 0."""
    return F.expr(_half_up_sql(num, den, scale))


def percent(num: str, den: str, digits: int = 2) -> Column:
    """100 · num / den rounded half up to ``digits`` decimals, as DOUBLE; NULL if den is 0."""
    return F.expr(_percent_sql(num, den, digits))


def percent_or_zero(num: str, den: str, digits: int = 2) -> Column:
    """:func:`percent`, but 0.0 when the denominator is 0 (the marts' convention)."""
    return F.expr(f"CASE WHEN ({den}) = 0 THEN 0D ELSE {_percent_sql(num, den, digits)} END")


def percent_or_null(num: str, den: str, digits: int = 2) -> Column:
    """:func:`percent`, NULL when the denominator is 0 (the analyses' convention)."""
    return percent(num, den, digits)


def unrounded_percent(num: str, den: str) -> Column:
    """100 · num / den as an unrounded DOUBLE; NULL when den is 0."""
    n = f"CAST(({den}) AS DOUBLE)"
    return F.expr(f"CASE WHEN {n} <> 0D THEN 100D * CAST(({num}) AS DOUBLE) / {n} END")


def mean_half_up(total: str, count: str, digits: int = 1) -> Column:
    """sum / count rounded half up to ``digits`` decimals (for non-negative sums)."""
    unit = 10**digits
    return F.expr(f"CAST({_half_up_sql(total, count, unit)} AS DOUBLE) / {unit}D")


def hundredths(rate: str) -> Column:
    """A two-decimal rate as an exact BIGINT number of hundredths."""
    return F.expr(_hundredths_sql(rate))


def point_delta(current: str, previous: str) -> Column:
    """current − previous for two-decimal rates, exact to two decimals."""
    return F.expr(f"CAST({_hundredths_sql(current)} - {_hundredths_sql(previous)} AS DOUBLE) / 100D")


def relative_change(current: str, previous: str, digits: int = 2) -> Column:
    """100 · (current − previous) / previous on two-decimal rates.

    Rounded half up in magnitude to ``digits`` decimals with the sign kept;
    NULL when previous is NULL or 0.
    """
    cur, prev = _hundredths_sql(current), _hundredths_sql(previous)
    delta = f"({cur} - {prev})"
    magnitude = _half_up_sql(f"abs{delta}", prev, 100 * 10**digits)
    signed = f"CASE WHEN {delta} < 0 THEN -({magnitude}) ELSE {magnitude} END"
    return F.expr(f"CASE WHEN {prev} <> 0 THEN CAST({signed} AS DOUBLE) / {10**digits}D END")


def _units_sql(x: str) -> str:
    return f"CAST(({x}) AS DECIMAL(38,0))"


def weighted_percent(num_units: str, den_units: str, digits: int = 2) -> Column:
    """100 · num / den for sums of weights held as whole units, rounded half up exactly; NULL if den is 0.

    The sums are DECIMAL(38,0) (a weight with 8 decimals times 10^8), so they
    never overflow where BIGINT would, and the half-up step is the same
    integer formula as :func:`percent`.
    """
    q, n = _units_sql(num_units), _units_sql(den_units)
    scale = 2 * 100 * 10**digits
    return F.expr(f"CASE WHEN {n} <> 0 THEN CAST(({scale} * {q} + {n}) DIV (2 * {n}) AS DOUBLE) / {10**digits}D END")


def round_units(units: str, unit: int) -> Column:
    """A non-negative sum held in ``1/unit`` parts, rounded half up to a whole number (BIGINT)."""
    return F.expr(f"(2 * {_units_sql(units)} + {unit}) DIV {2 * unit}")
