"""Drift of answers between monthly deliveries: which variables changed their coding or their distribution.

All columns are compared from one scan of each extract, which counts the values of a column batch by batch.  What is shuffled
are distinct values, whether a column has three of them or a million.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.health_survey import HEALTH_SURVEY, PERIOD
from surveylake.model import Survey
from surveylake.operators.values import count_values


def answer_drift(raw: DataFrame, periods: Sequence[str], survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per loaded period after the first and raw column: values new and gone since the period before, and their distance.

    ``distancia`` is half the summed difference of the values' shares: 0 for equal distributions, 1 if no value is shared,
    NULL if one of the periods has no rows.  Values compare as exact text.  NULL is a value too, but neither new nor gone;
    a column that an extract lacks is NULL throughout.
    """
    loaded = sorted(periods)
    sizes = {row[PERIOD]: row["count"] for row in raw.groupBy(PERIOD).count().collect()}  # a row for each period
    spark = raw.sparkSession
    pairs = spark.createDataFrame(
        [(now, sizes.get(now, 0), sizes.get(before, 0)) for before, now in zip(loaded, loaded[1:])],
        f"{PERIOD} string, rows_now long, rows_before long",
    )
    # Each period's values count for itself and for the period after it, so one scan serves both.
    sides = [(now, now, True) for now in loaded[1:]] + [(before, now, False) for before, now in zip(loaded, loaded[1:])]
    sides = spark.createDataFrame(sides, f"counted string, {PERIOD} string, is_now boolean")
    values = count_values(raw, PERIOD, survey.raw_columns).where("valor IS NOT NULL").withColumnRenamed(PERIOD, "counted")

    def apart(now: str, before: str) -> F.Column:
        """The difference of two shares, times both periods' rows: whole numbers, so equal shares give exactly 0."""
        exact = "CAST({} AS DECIMAL(19, 0)) * CAST({} AS DECIMAL(19, 0))"
        return F.expr(f"abs({exact.format(now, 'rows_before')} - {exact.format(before, 'rows_now')})")

    is_now = F.col("is_now")
    compared = (
        values.join(F.broadcast(sides), "counted")
        .groupBy(PERIOD, "variavel", "valor")
        .agg(*[F.sum(F.when(side, F.col("n")).otherwise(0)).alias(name) for name, side in (("now", is_now), ("before", ~is_now))])
        .join(F.broadcast(pairs), PERIOD)
        .groupBy(PERIOD, "variavel")
        .agg(
            F.count_if(F.col("before") == 0).alias("valores_novos"),
            F.count_if(F.col("now") == 0).alias("valores_sumidos"),
            F.sum(apart("now", "before")).cast("double").alias("apart"),
            F.sum("now").alias("now"),
            F.sum("before").alias("before"),
        )
    )
    every = pairs.withColumn("variavel", F.explode(F.array(*[F.lit(c) for c in survey.raw_columns])))
    nulls_apart = apart("(rows_now - now)", "(rows_before - before)").cast("double")
    both = 2 * F.col("rows_now").cast("double") * F.col("rows_before")
    return (
        every.join(compared, [PERIOD, "variavel"], "left")
        .na.fill(0)
        .select(
            PERIOD,
            "variavel",
            "valores_novos",
            "valores_sumidos",
            F.try_divide(F.col("apart") + nulls_apart, both).alias("distancia"),
        )
        .orderBy(PERIOD, "variavel")
    )
