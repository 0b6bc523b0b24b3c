"""The respondent panel: people interviewed in more than one month, and how their answers move.

The survey revisits households, so the same person answers again in later
months.  A person is the sampling unit, household and person number
(``upa``, ``v1008``, ``a001``) together with the birth date and sex, which
guard against a person number that a household gave to someone else.  The
sampling unit is compared as trimmed text, the other parts as INT codes.

Only rows that pass curation's age test take part, so the panel describes
the same people as the curated layer and the marts.

Plan, and why it holds at any scale:

* one pruned scan per month, the age presence test pushed into it, and a projection (map only);
* one hash aggregation on (period, person) with a map-side partial step: a
  line repeated any number of times, even a third of all rows, is folded in
  each task before the shuffle, so every person has at most one row per
  loaded month afterwards;
* ``lag`` over each person's months: a window partition holds at most as
  many rows as there are loaded months, never more;
* one aggregation of the transitions, bounded by months × states.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveylake.functions.codes import any_equals, decode, integer_code, require_ansi
from surveylake.functions.rates import percent
from surveylake.health_survey import HEALTH_SURVEY, PERIOD, SYMPTOMS, YES_NO
from surveylake.model import Survey
from surveylake.plans.layers import raw_with_age

# Raw columns that identify one person across months.
PERSON_KEY = ("upa", "v1008", "a001", "a001b1", "a001b2", "a001b3", "a003")

# Key parts compared as trimmed text (an identifier); the others are compared as INT codes, so a change of
# zero padding between months ('5' and '05') does not split one person in two.
TEXT_KEY = ("upa",)

# Curated answers the panel reads: the age (for curation's filter), the five symptoms and work.
PANEL_ANSWERS = ("idade", *SYMPTOMS, "trabalhou_semana_passada")

SYMPTOMATIC = "sintomatico"
WORKED = "trabalhou"

YES, NO = YES_NO.labels[1], YES_NO.labels[2]


def panel_raw_columns(survey: Survey = HEALTH_SURVEY) -> tuple[str, ...]:
    """Raw columns the panel reads: the person key and the followed answers."""
    sources = {v.curated: v.raw for v in survey.variables}
    return (*PERSON_KEY, *[sources[c] for c in PANEL_ANSWERS])


def person_months(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """One row per person and period: symptomatic (BOOLEAN) and the work answer code.

    Exact copies of a line count once.  Should two lines of one person in one
    month ever differ, a symptom reported on either counts and the lowest work
    code (1, worked) is kept, so the result never depends on row order.
    """
    require_ansi(raw.sparkSession)
    sources = {v.curated: v.raw for v in survey.variables}
    present = {c.lower(): c for c in raw.columns}
    typed = raw_with_age(raw, survey).select(
        F.col(present[PERIOD]).alias(PERIOD),
        *[(F.trim(F.col(present[k])) if k in TEXT_KEY else integer_code(present[k])).alias(k) for k in PERSON_KEY],
        *[integer_code(present[sources[c]]).alias(c) for c in PANEL_ANSWERS],
    ).where(F.col(survey.age_column) >= 0)
    return typed.groupBy(PERIOD, *PERSON_KEY).agg(
        F.max(any_equals(SYMPTOMS, 1)).alias(SYMPTOMATIC),
        F.min("trabalhou_semana_passada").alias(WORKED),
    )


def with_previous_interview(people: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Adds the person's previous loaded month and answers (NULL at the first interview)."""
    w = Window.partitionBy(*key).orderBy(PERIOD)
    return people.select(
        "*",
        F.lag(PERIOD).over(w).alias("ano_mes_anterior"),
        F.lag(SYMPTOMATIC).over(w).alias("_sintomatico_antes"),
        F.lag(WORKED).over(w).alias("_trabalhou_antes"),
    )


def _yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit(YES)).otherwise(F.lit(NO))


def respondent_transitions(people: DataFrame) -> DataFrame:
    """People per pair of consecutive interviews and per change of state, with the share of the prior state.

    One row per (previous month, month, indicator, state before, state after)
    that occurs.  ``sintomatico`` is any of the five symptoms (Sim/Não);
    ``trabalhou`` is the work answer with the codebook's yes/no labels.
    ``pct_do_estado_anterior`` is the row's people over all people of the same
    months, indicator and prior state, rounded half up to 2 decimals.
    """
    paired = with_previous_interview(people).where(F.col("ano_mes_anterior").isNotNull())
    moves = paired.select(
        "ano_mes_anterior",
        PERIOD,
        F.inline(
            F.array(
                F.struct(
                    F.lit(SYMPTOMATIC).alias("indicador"),
                    _yes_no(F.col("_sintomatico_antes")).alias("estado_anterior"),
                    _yes_no(F.col(SYMPTOMATIC)).alias("estado_atual"),
                ),
                F.struct(
                    F.lit(WORKED).alias("indicador"),
                    decode(F.col("_trabalhou_antes"), YES_NO).alias("estado_anterior"),
                    decode(F.col(WORKED), YES_NO).alias("estado_atual"),
                ),
            )
        ),
    )
    keys = ["ano_mes_anterior", PERIOD, "indicador", "estado_anterior", "estado_atual"]
    counted = moves.groupBy(*keys).agg(F.count(F.lit(1)).alias("pessoas"))
    prior = Window.partitionBy("ano_mes_anterior", PERIOD, "indicador", "estado_anterior")
    return (
        counted.withColumn("_no_estado_anterior", F.sum("pessoas").over(prior))
        .select(*keys, "pessoas", percent("pessoas", "_no_estado_anterior").alias("pct_do_estado_anterior"))
        .orderBy(*keys)
    )


def panel_overlap(people: DataFrame) -> DataFrame:
    """Per period: people interviewed, how many were seen in an earlier loaded month, and their share."""
    flagged = with_previous_interview(people)
    agg = flagged.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("pessoas"),
        F.count_if(F.col("ano_mes_anterior").isNotNull()).alias("pessoas_retornando"),
    )
    return agg.select(
        PERIOD,
        "pessoas",
        "pessoas_retornando",
        (F.col("pessoas") - F.col("pessoas_retornando")).alias("pessoas_novas"),
        percent("pessoas_retornando", "pessoas").alias("pct_retornando"),
    ).orderBy(PERIOD)
