"""Windows over periods, sorts, top-k and unions.

These operators run after aggregation, on tables with one row per period or
per group of a bounded code list; the window over periods deliberately has no
partition key because its input holds one row per loaded month.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def previous_period(df: DataFrame, value: str, name: str, by: Sequence[str] = (), period: str = "ano_mes") -> DataFrame:
    """Adds ``value`` of the previous row in period order (not the previous calendar month)."""
    w = Window.partitionBy(*by).orderBy(period) if by else Window.orderBy(period)
    return df.withColumn(name, F.lag(value).over(w))


def sort_key(spec: str | Column) -> Column:
    """``'-col'`` sorts descending (NULL last), ``'col'`` ascending (NULL first)."""
    if isinstance(spec, Column):
        return spec
    if spec.startswith("-"):
        return F.col(spec[1:]).desc_nulls_last()
    return F.col(spec).asc_nulls_first()


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return df.orderBy(*[sort_key(k) for k in keys])


def top_k(df: DataFrame, keys: Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``keys`` order; planned as a single take-ordered step."""
    return sort_rows(df, keys).limit(k)


def union_periods(dfs: Sequence[DataFrame]) -> DataFrame:
    """Appends months by column name, keeping duplicates; columns missing in a month are NULL."""
    if not dfs:
        raise ValueError("nothing to union: no period was loaded")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Positional UNION ALL."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.union(b), dfs)
