"""Fair comparisons: groups compared as if they held the same mix of people.

Both start from one aggregation of the curated rows by groups of bounded code lists, with a map-side partial step, and
work on those few counts from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.health_survey import HEALTH_SURVEY, PERIOD
from surveylake.model import Survey

#: Exposure → its codes for exposed and unexposed people.
EXPOSURES = {
    "trabalhou_semana_passada": (1, 2),
    "trabalho_remoto": (1, 2),
    "possui_plano_saude": (1, 2),
    "recebeu_bolsa_familia": (1, 2),
    "solicitou_auxilio_emergencial": (1, 2),
    "fez_restricao_contato": (1, 3),
}

#: What is held equal when odds are compared, beside the period.
STRATA = ("regiao", "faixa_etaria", "sexo_desc")

#: Ages and sexes, whose common mix the states' rates are given for.
PROFILE = ("faixa_etaria", "sexo_desc")

#: Counts of the regional mart that are standardised.
STANDARDISED = ("sintomaticos", "procurou_saude", "internados")


def adjusted_symptom_odds(curated: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per exposure: people counted, the crude odds ratio of having symptoms, and the one adjusted for the strata.

    The adjusted ratio pools the strata by Mantel and Haenszel's weights, so no stratum needs to be large.  People whose
    answer is neither of an exposure's two codes don't count for it.  A ratio is NULL if its divisor is 0.
    """
    ill = survey.indicators["sintomaticos"].condition()
    cells = {}
    for i, (exposure, codes) in enumerate(EXPOSURES.items()):
        for code, (with_symptom, without) in zip(codes, ("ab", "cd")):
            answered = F.col(exposure) == code
            cells |= {f"{with_symptom}{i}": answered & ill, f"{without}{i}": answered & ~ill}
    strata = curated.groupBy(PERIOD, *STRATA).agg(*[F.count_if(c).cast("double").alias(name) for name, c in cells.items()])

    def crossed(i: int, left: str, right: str) -> F.Column:
        size = F.expr(f"a{i} + b{i} + c{i} + d{i}")
        return F.sum(F.try_divide(F.col(f"{left}{i}") * F.col(f"{right}{i}"), size))

    pooled = strata.agg(
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in cells],
        *[crossed(i, "a", "d").alias(f"for{i}") for i in range(len(EXPOSURES))],
        *[crossed(i, "b", "c").alias(f"against{i}") for i in range(len(EXPOSURES))],
    )
    entries = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(exposure).alias("exposicao"),
            F.expr(f"bigint(a{i} + b{i} + c{i} + d{i})").alias("pessoas"),
            F.expr(f"try_divide(a{i} * d{i}, b{i} * c{i})").alias("razao_bruta"),
            F.try_divide(f"for{i}", f"against{i}").alias("razao_ajustada"),
        )
        for i, exposure in enumerate(EXPOSURES)
    ]
    return pooled.select(F.inline(F.array(*entries))).orderBy("_i").drop("_i")


def standardised_state_rates(curated: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per period and state: rates as they would be if every state had the whole survey's mix of ages and sexes.

    Each profile's rate in a state is weighted by the profile's number of people in all periods and states; profiles
    without people in a state are left out there.  A value therefore lies between its profiles' lowest and highest rate.
    """
    groups = (PERIOD, "uf", "nome_uf", "regiao")
    counts = curated.groupBy(*groups, *PROFILE).agg(
        F.count("*").alias("pessoas"),
        *[F.count_if(survey.indicators[name].condition()).alias(name) for name in STANDARDISED],
    )
    shares = counts.groupBy(*PROFILE).agg(F.sum("pessoas").cast("double").alias("peso"))  # a row for each profile

    def standardised(name: str) -> F.Column:
        rate = 100 * F.col(name) / F.col("pessoas")
        mean = F.sum(F.col("peso") * rate) / F.sum("peso")
        return F.least(F.greatest(mean, F.min(rate)), F.max(rate)).alias(f"pct_{name}_padronizado")  # against rounding

    return (
        counts.join(F.broadcast(shares), list(PROFILE))
        .groupBy(*groups)
        .agg(F.sum("pessoas").alias("total_pessoas"), *[standardised(name) for name in STANDARDISED])
        .orderBy(PERIOD, F.asc_nulls_first("uf"))
    )
