"""Spread of symptoms within households, from one month's interviews to the next.

The survey interviews whole households again in later months.  People without symptoms in one month are followed into the
next and compared: those who lived with a symptomatic person against those who did not.

Rows are folded to one per person and period before they are shuffled by household.  Both windows then work within that
one partitioning, and each holds a household's or a person's few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.codes import any_equals
from surveylake.functions.rates import percent
from surveylake.health_survey import HEALTH_SURVEY, PERIOD, SYMPTOMS
from surveylake.model import Survey
from surveylake.plans.layers import age_is_valid, typed_codes

HOUSEHOLD = ("upa", "v1008")
PERSON = (*HOUSEHOLD, "a001")


def household_columns(survey: Survey = HEALTH_SURVEY) -> list[str]:
    """Raw columns that :func:`household_spread` reads."""
    return [*(v.raw for v in survey.variables), *PERSON]


def household_spread(raw: DataFrame, periods: Sequence[str], survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per loaded period after the first: new symptomatic people among the exposed and the others, and the risk ratio.

    ``periods`` are the loaded periods; each is compared with the one before it, so a person who missed that one isn't
    counted.  Counted people had no symptom in the earlier period.  They are exposed if anyone of their household had one
    then, also someone who has left since.  Copies of a row count once; of differing rows of one person, a symptom on any
    counts.  A period without such people has zeros.
    """
    loaded = sorted(periods)
    earlier = dict(zip(loaded[1:], loaded))
    people = (
        typed_codes(raw, survey, keep=PERSON)
        .where(age_is_valid(survey))
        .groupBy(PERIOD, *PERSON)
        .agg(F.max(any_equals(SYMPTOMS, 1)).alias("ill"))
        .repartition(*HOUSEHOLD)
    )
    own = Window.partitionBy(*PERSON).orderBy(PERIOD)
    followed = people.withColumn("near", F.max("ill").over(Window.partitionBy(*HOUSEHOLD, PERIOD))).select(
        PERIOD, "ill", *[F.lag(c).over(own).alias(f"{c}_before") for c in (PERIOD, "ill", "near")]
    )
    pairs = raw.sparkSession.createDataFrame(list(earlier.items()), f"{PERIOD} string, before string")
    counted = F.col(f"{PERIOD}_before").eqNullSafe(F.col("before")) & ~F.col("ill_before")
    counts = (
        followed.join(F.broadcast(pairs), PERIOD)  # a row for each period
        .where(counted)
        .groupBy(PERIOD)
        .agg(
            F.count_if("near_before").alias("pessoas_expostas"),
            F.count_if(F.col("near_before") & F.col("ill")).alias("novos_expostas"),
            F.count_if(~F.col("near_before")).alias("pessoas_nao_expostas"),
            F.count_if(~F.col("near_before") & F.col("ill")).alias("novos_nao_expostas"),
        )
    )
    risk, other = (F.try_divide(F.col(f"novos_{x}"), F.col(f"pessoas_{x}")) for x in ("expostas", "nao_expostas"))
    return (
        pairs.join(counts, PERIOD, "left")
        .na.fill(0)
        .select(
            PERIOD,
            "pessoas_expostas",
            "novos_expostas",
            percent("novos_expostas", "pessoas_expostas").alias("pct_expostas"),
            "pessoas_nao_expostas",
            "novos_nao_expostas",
            percent("novos_nao_expostas", "pessoas_nao_expostas").alias("pct_nao_expostas"),
            F.try_divide(risk, other).alias("razao_risco"),
        )
        .orderBy(PERIOD)
    )
