"""Row-wise operators: tagging, aligning, selecting, typing, filtering, labelling.

Every operator is a single ``select`` or ``where`` (no shuffle), so a chain of
them collapses into one projection inside one whole-stage-codegen span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.codes import integer_code, require_ansi
from surveylake.model import Variable


def tag_period(df: DataFrame, period: str, column: str = "ano_mes") -> DataFrame:
    """Adds the manifest's period as a STRING column."""
    return df.withColumn(column, F.lit(period).cast("string"))


def align_schema(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Selects ``columns`` by case-insensitive name; absent ones become NULL strings.

    ``keep`` columns are placed first.  Columns of ``df`` outside ``columns``
    are dropped, so every month ends up with the same layout.
    """
    present = {c.lower(): c for c in df.columns}
    out = [F.col(k) for k in keep]
    for c in columns:
        src = present.get(c.lower())
        out.append(F.col(src).alias(c) if src is not None else F.lit(None).cast("string").alias(c))
    return df.select(*out)


def move_first(df: DataFrame, column: str) -> DataFrame:
    """Puts ``column`` first, keeping the others in order."""
    return df.select(column, *[c for c in df.columns if c != column])


def missing_variables(df: DataFrame, variables: Iterable[Variable]) -> list[str]:
    present = {c.lower() for c in df.columns}
    return [v.raw for v in variables if v.raw.lower() not in present]


def select_variables(
    df: DataFrame, variables: Sequence[Variable], keep: Sequence[str] = ("ano_mes",), skip_missing: bool = True
) -> DataFrame:
    """Keeps and renames the mapped variables plus ``keep``; absent ones are skipped or refused."""
    missing = missing_variables(df, variables)
    if missing and not skip_missing:
        raise ValueError(f"raw layer lacks variables: {', '.join(missing)}")
    present = {c.lower(): c for c in df.columns}
    cols = [F.col(present[v.raw.lower()]).alias(v.curated) for v in variables if v.raw.lower() in present]
    return df.select(*cols, *keep)


def cast_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Casts code columns to INT after trimming blanks (``'036'`` → 36)."""
    wanted = set(columns)
    require_ansi(df.sparkSession)
    return df.select(*[integer_code(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def valid_minimum(column: str, minimum: int = 0) -> Column:
    """TRUE when ``column`` is present and at least ``minimum``; FALSE (never NULL) otherwise."""
    return F.coalesce(F.col(column) >= F.lit(minimum), F.lit(False))


def filter_valid(df: DataFrame, column: str, minimum: int = 0) -> DataFrame:
    """Drops rows where ``column`` is NULL or below ``minimum``; no upper bound."""
    return df.where(F.col(column) >= F.lit(minimum))


def add_labels(df: DataFrame, labels: Mapping[str, Callable[[], Column]], order: Sequence[str]) -> DataFrame:
    """Appends label columns, built from the codebook, in ``order``."""
    return df.select(*df.columns, *[labels[name]().alias(name) for name in order])


def fill_labels(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """Replaces NULL with ``value`` in the given label columns."""
    return df.fillna(value, subset=list(columns))
