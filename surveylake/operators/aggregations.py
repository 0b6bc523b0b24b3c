"""Grouped counts, roll-ups of counts into rates, pivots and layer audits.

Aggregates are hash aggregations with a map-side partial step: each task
folds its rows into one buffer per group before the shuffle, so the shuffle
carries at most (groups × tasks) rows however many respondents there are,
and a hot group (one state holding a large share of rows) costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.rates import percent, unrounded_percent


def group_count(df: DataFrame, keys: Sequence[str], name: str = "total_pessoas") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def indicator_aggregates(conditions: Mapping[str, Column]) -> list[Column]:
    """One ``count_if`` per condition; a NULL condition adds nothing."""
    return [F.count_if(cond).alias(name) for name, cond in conditions.items()]


def indicator_counts(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column], total: str = "total_pessoas"
) -> DataFrame:
    """Row count and one count per condition, all in a single aggregation pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total), *indicator_aggregates(conditions))


def group_mean(df: DataFrame, keys: Sequence[str], column: str, name: str, digits: int = 1) -> DataFrame:
    """Mean of ``column`` per group, rounded half up exactly to ``digits`` decimals."""
    from surveylake.functions.rates import mean_half_up

    agg = df.groupBy(*keys).agg(F.sum(column).alias("_s"), F.count(column).alias("_n"))
    return agg.select(*keys, mean_half_up("_s", "_n", digits).alias(name))


def roll_up_rates(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    rates: Mapping[str, tuple[str, str]],
    digits: int = 2,
    rounded: bool = True,
) -> DataFrame:
    """Coarsens a mart: sums its counts over ``keys`` and recomputes rates from the sums.

    ``rates`` maps output column → (numerator, denominator) among the summed
    columns.  Rates are never averaged; a zero denominator gives NULL.
    """
    needed = list(dict.fromkeys([*sums, *[c for pair in rates.values() for c in pair]]))
    agg = df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in needed])
    rate_cols = [
        (percent(num, den, digits) if rounded else unrounded_percent(num, den)).alias(out)
        for out, (num, den) in rates.items()
    ]
    return agg.select(*keys, *sums, *rate_cols)


def pivot_periods(
    df: DataFrame, keys: Sequence[str], value: str, periods: Sequence[str], prefix: str = "pct_", column: str = "ano_mes"
) -> DataFrame:
    """One column per listed period holding ``value``; NULL where a group lacks that period.

    The period list is given, so the pivot needs no extra pass to find it and
    its width is fixed.
    """
    out = df.groupBy(*keys).pivot(column, list(periods)).agg(F.max(value))
    return out.select(*keys, *[F.col(p).alias(f"{prefix}{p}") for p in periods])


def layer_summary(df: DataFrame, period: str = "ano_mes") -> DataFrame:
    """One row: ``linhas`` (rows), ``colunas`` (columns, period included), ``periodos`` (distinct periods)."""
    return df.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.lit(len(df.columns)).cast("int").alias("colunas"),
        F.count_distinct(period).alias("periodos"),
    )


def period_counts(df: DataFrame, planned: DataFrame | None = None, period: str = "ano_mes") -> DataFrame:
    """Rows per period, sorted.  With ``planned`` periods, an absent one shows 0 rows."""
    counts = df.groupBy(period).agg(F.count(F.lit(1)).alias("linhas"))
    if planned is None:
        return counts.orderBy(period)
    plan = planned.select(period).distinct()
    return (
        plan.join(counts, period, "left")
        .select(period, F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"))
        .orderBy(period)
    )


def distinct_periods(df: DataFrame, period: str = "ano_mes") -> DataFrame:
    """The sorted distinct periods present."""
    return df.select(period).distinct().orderBy(period)


def rejection_audit(df: DataFrame, keep: Column) -> DataFrame:
    """Rows before, after and removed by a filter, counted in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(keep).alias("rows_after"))
    return agg.select("rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))
