"""How precise the monthly indicators are: standard errors and 95% intervals from the survey's design.

People are not drawn one by one: the survey draws sampling units (``upa``) within strata (``estrato``) and interviews whole
households there, so answers within a unit resemble each other and simple-random-sample formulas are too optimistic.  The
variance is therefore taken between units.  Each unit's weighted residuals from the indicator are summed, and the spread of
those sums within each stratum is added up (Taylor linearisation of a ratio).

One aggregation folds the rows into units, with a map-side partial step; everything after it works on one row per unit,
then per stratum.  Only one row per period is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.health_survey import HEALTH_SURVEY, MONTHLY, PERIOD
from surveylake.model import Survey
from surveylake.plans.estimates import WEIGHT
from surveylake.plans.layers import age_is_valid, typed_codes

STRATUM, UNIT = "estrato", "upa"

#: Half the width of a 95% interval, in standard errors.
NORMAL_95 = 1.96


def precision_columns(survey: Survey = HEALTH_SURVEY) -> list[str]:
    """Raw columns that :func:`indicator_precision` reads."""
    return [*(v.raw for v in survey.variables), STRATUM, UNIT, WEIGHT]


def indicator_precision(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per period and indicator of the monthly mart: weighted estimate, standard error and 95% interval, in percent.

    Rows are those of the curated layer, repeated ones included.  A stratum with a single unit adds that unit's squared
    residual, as it has no spread.  Where all weights are 0 the figures are NULL.  Weight text that is not a number fails
    the job.
    """
    indicators = {f"pct_{column[len('qtd_'):]}": survey.indicators[name] for column, name in MONTHLY.counts}
    ids = range(len(indicators))
    weight = F.trim(WEIGHT).cast("double")
    rows = typed_codes(raw, survey, keep=(STRATUM, UNIT, WEIGHT)).where(age_is_valid(survey)).withColumn("w", weight)
    units = rows.groupBy(PERIOD, STRATUM, UNIT).agg(
        F.count("*").alias("linhas"),
        F.sum("w").alias("w"),
        *[F.sum(F.when(indicator.condition(), F.col("w")).otherwise(0.0)).alias(f"y{i}") for i, indicator in zip(ids, indicators.values())],
    )
    totals = units.groupBy(PERIOD).agg(F.sum("w").alias("total"), *[F.try_divide(F.sum(f"y{i}"), F.sum("w")).alias(f"p{i}") for i in ids])
    residuals = units.join(F.broadcast(totals), PERIOD).select(
        PERIOD,
        STRATUM,
        "linhas",
        *[F.try_divide(F.col(f"y{i}") - F.col(f"p{i}") * F.col("w"), F.col("total")).alias(f"z{i}") for i in ids],
    )
    strata = residuals.groupBy(PERIOD, STRATUM).agg(
        F.sum("linhas").alias("linhas"),
        F.count("*").alias("unidades"),
        *[F.coalesce(F.count("*") * F.var_samp(f"z{i}"), F.sum(F.col(f"z{i}") * F.col(f"z{i}"))).alias(f"v{i}") for i in ids],
    )
    periods = strata.groupBy(PERIOD).agg(
        F.sum("linhas").alias("linhas"),
        F.count("*").alias("estratos"),
        F.sum("unidades").alias("unidades"),
        *[F.sum(f"v{i}").alias(f"v{i}") for i in ids],
    )
    entries = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(name).alias("indicador"),
            (100 * F.col(f"p{i}")).alias("estimativa"),
            (100 * F.sqrt(f"v{i}")).alias("erro_padrao"),
        )
        for i, name in zip(ids, indicators)
    ]
    return (
        periods.join(F.broadcast(totals), PERIOD)
        .select(PERIOD, "linhas", "estratos", "unidades", F.inline(F.array(*entries)))
        .orderBy(PERIOD, "_i")
        .select(
            PERIOD,
            "indicador",
            "linhas",
            "estratos",
            "unidades",
            "estimativa",
            "erro_padrao",
            (F.col("estimativa") - NORMAL_95 * F.col("erro_padrao")).alias("ic_inferior"),
            (F.col("estimativa") + NORMAL_95 * F.col("erro_padrao")).alias("ic_superior"),
        )
    )
