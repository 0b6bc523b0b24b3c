"""Column functions that type and label answer codes.

All of them are plain Catalyst expressions (CASE chains, casts, trims), so they
stay inside whole-stage code generation and fold constants at planning time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from surveylake.model import CodeList


def integer_code_sql(raw: str) -> str:
    """Raw answer text → INT as SQL text: blanks trimmed, leading zeros ignored (``'036 '`` → 36).

    Text counts as an integer if, without blanks and control characters around
    it, it is an optional sign and ASCII digits that fit 32 bits; NULL stays
    NULL.  Other text (letters, decimals, an empty string) fails the job under
    ANSI casts, see :func:`require_ansi`.
    """
    return f"CAST(trim({raw}) AS INT)"


def integer_or_null_sql(raw: str) -> str:
    """As :func:`integer_code_sql`, but other text becomes NULL; for tests of a code before it is typed."""
    return f"try_cast(trim({raw}) AS INT)"


def integer_code(column: str) -> Column:
    """:func:`integer_code_sql` over the named raw column."""
    return F.expr(integer_code_sql(quote(column)))


def require_ansi(spark: SparkSession) -> None:
    """Refuses to type codes in a session whose casts turn malformed text into NULL."""
    if str(spark.conf.get("spark.sql.ansi.enabled", "true")).lower() != "true":
        raise ValueError("typing answer codes needs spark.sql.ansi.enabled=true, so that a malformed code fails the job")


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_integer_text(column: str) -> Column:
    """TRUE when the named column's text types as an integer by the rule of :func:`integer_code_sql`; NULL gives NULL."""
    raw = quote(column)
    return F.expr(f"CASE WHEN {raw} IS NOT NULL THEN {integer_or_null_sql(raw)} IS NOT NULL END")


def decode(code: Column, codes: CodeList | Mapping[int | str, str], default: str | None = None) -> Column:
    """Code → label through a literal lookup map; any other code, or NULL, takes the default.

    The code list becomes one map literal, so the expression is a single
    lookup however long the list is, and it is folded into generated code.
    """
    if isinstance(codes, CodeList):
        labels, default = codes.labels, codes.default
    else:
        labels = codes
    fallback = F.lit(default).cast("string")
    if not labels:
        return fallback
    lookup = F.expr("map(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in labels.items()) + ")")
    return F.coalesce(F.try_element_at(lookup, code), fallback)


def sql_literal(value: int | str) -> str:
    """A Spark SQL literal for an integer or a string (quotes and backslashes escaped)."""
    if isinstance(value, bool) or not isinstance(value, (int, str)):
        raise TypeError(f"code lists hold integers or strings, not {type(value).__name__}")
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def age_band(age: Column, upper_bounds: Sequence[int], labels: Sequence[str], default: str) -> Column:
    """Bins an age into bands with inclusive upper bounds.

    ``labels`` has one more entry than ``upper_bounds``: the last band is open.
    A NULL age takes ``default``.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("age_band needs one label per bound plus an open last band")
    expr = F.when(age.isNull(), F.lit(default))
    for bound, label in zip(upper_bounds, labels):
        expr = expr.when(age <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def equals_code(column: str, code: int) -> Column:
    """``column = code``; NULL never equals a code, so the result is NULL there."""
    return F.col(column) == F.lit(code)


def any_equals(columns: Sequence[str], code: int = 1) -> Column:
    """TRUE when any of ``columns`` equals ``code``; NULLs count as no match."""
    expr = F.lit(False)
    for c in columns:
        expr = expr | F.coalesce(F.col(c) == F.lit(code), F.lit(False))
    return expr


def all_of(*conditions: Column) -> Column:
    """TRUE when every condition is TRUE; NULL counts as FALSE."""
    expr = F.lit(True)
    for cond in conditions:
        expr = expr & F.coalesce(cond, F.lit(False))
    return expr
