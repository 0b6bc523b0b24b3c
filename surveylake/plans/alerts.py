"""Early warning: states whose symptomatic share in one interview week stands out from the weeks before.

Rows are folded to one per week and state by a single aggregation with a map-side partial step; the comparison with earlier
weeks is a window over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.codes import integer_code
from surveylake.health_survey import HEALTH_SURVEY
from surveylake.model import Survey
from surveylake.plans.layers import age_is_valid, refuse_malformed, typed_codes

YEAR, WEEK = "ano", "v1012"

#: Earlier weeks of a state that a week is compared with.
BASE_WEEKS = 4


def alert_columns(survey: Survey = HEALTH_SURVEY) -> list[str]:
    """Raw columns that :func:`weekly_symptom_alerts` reads."""
    return [*(v.raw for v in survey.variables), YEAR, WEEK]


def weekly_symptom_alerts(raw: DataFrame, threshold: float = 2.0, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per interview week and state: people, how many have symptoms, and how far that share is above the weeks before.

    Rows are those of the curated layer, repeated ones included; an interview counts for its own month and week, whichever
    delivery brought it.  ``desvio`` is the difference from the state's four latest earlier weeks with rows, in standard
    errors of two equal shares.  It is NULL if there is no earlier week, or if nobody or everybody has symptoms.  ``alerta``
    is true from ``threshold`` on.  Rows without a state form a state of their own.
    """
    weeks = (
        typed_codes(refuse_malformed(raw, [YEAR, WEEK]), survey, keep=(YEAR, WEEK))
        .where(age_is_valid(survey))
        .groupBy(integer_code(YEAR).alias("ano"), F.col("mes_pesquisa").alias("mes"), integer_code(WEEK).alias("semana"), "uf")
        .agg(F.count("*").alias("pessoas"), F.count_if(survey.indicators["sintomaticos"].condition()).alias("sintomaticos"))
    )
    before = Window.partitionBy("uf").orderBy("ano", "mes", "semana").rowsBetween(-BASE_WEEKS, -1)
    compared = weeks.select(
        "ano",
        "mes",
        "semana",
        "uf",
        survey.labels["nome_uf"]().alias("nome_uf"),
        "pessoas",
        "sintomaticos",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_base") for c in ("pessoas", "sintomaticos")],
    )
    both = (F.col("sintomaticos") + F.col("sintomaticos_base")) / (F.col("pessoas") + F.col("pessoas_base"))
    share, base = (F.try_divide(f"sintomaticos{x}", f"pessoas{x}") for x in ("", "_base"))
    error = F.sqrt(both * (1 - both) * (1 / F.col("pessoas") + F.try_divide(F.lit(1), "pessoas_base")))
    return (
        compared.withColumn("desvio", F.try_divide(share - base, error))
        .withColumn("alerta", F.coalesce(F.col("desvio") >= threshold, F.lit(False)))
        .orderBy("ano", "mes", "semana", F.asc_nulls_first("uf"))
    )
