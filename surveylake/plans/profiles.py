"""Profiles that symptoms hit hardest: combinations of traits whose share is above that of every broader combination.

The rows are folded once into cells, one for each combination of all six traits.  Everything after that works on counts:
the code lists bound the cells and all profiles made of them, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.health_survey import HEALTH_SURVEY
from surveylake.model import Survey

#: Labels that a profile may fix.  The curated layer fills them all, so a NULL always stands for "any".
TRAITS = ("regiao", "faixa_etaria", "sexo_desc", "cor_raca_desc", "escolaridade_desc", "tipo_area_desc")


def _profile(*free: str) -> Column:
    """The row's profile with some traits set free, as a key."""
    return F.struct(*[(F.lit(None).cast("string") if t in free else F.col(t)).alias(t) for t in TRAITS])


def affected_profiles(curated: DataFrame, least_people: int = 100, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Profiles of at least ``least_people`` whose symptomatic share is above that of each profile with one trait less.

    A trait that a profile leaves open is NULL.  Shares are compared exactly, by cross-multiplied counts.
    ``pct_sintomaticos`` is the share in percent; ``desvio`` its distance from that of all other people, in standard errors
    of two equal shares.  Highest ``desvio`` first.
    """
    ill = survey.indicators["sintomaticos"].condition()
    cells = curated.groupBy(*TRAITS).agg(F.count("*").alias("n"), F.count_if(ill).alias("ill"))
    profiles = cells.cube(*TRAITS).agg(F.sum("n").alias("n"), F.sum("ill").alias("ill")).where(F.col("n") >= least_people)

    # A broader profile has no fewer people, so none that is needed is missing from the profiles.
    broader = [F.when(F.col(t).isNotNull(), F.struct(_profile(t).alias("key"), F.lit(True).alias("rival"))) for t in TRAITS]
    everyone = F.struct(_profile(*TRAITS).alias("key"), F.lit(False).alias("rival"))
    links = profiles.where(F.coalesce(*TRAITS).isNotNull()).select(
        *TRAITS, "n", "ill", F.inline(F.filter(F.array(*broader, everyone), lambda link: link.isNotNull()))
    )
    others = profiles.select(_profile().alias("key"), F.col("n").alias("key_n"), F.col("ill").alias("key_ill"))

    exact = "CAST({} AS DECIMAL(19, 0)) * CAST({} AS DECIMAL(19, 0))"
    above = F.expr(f"{exact.format('ill', 'key_n')} > {exact.format('key_ill', 'n')}")
    found = (
        links.join(others, "key")
        .groupBy(*TRAITS, "n", "ill")
        .agg(
            F.bool_and(above | ~F.col("rival")).alias("above"),
            F.max(F.when(~F.col("rival"), F.col("key_n"))).alias("all_n"),
            F.max(F.when(~F.col("rival"), F.col("key_ill"))).alias("all_ill"),
        )
        .where("above")
    )
    overall = F.col("all_ill") / F.col("all_n")
    rest = F.col("all_n") - F.col("n")
    error = F.sqrt(overall * (1 - overall) * (1 / F.col("n") + F.try_divide(F.lit(1), rest)))
    apart = F.col("ill") / F.col("n") - F.try_divide(F.col("all_ill") - F.col("ill"), rest)
    return found.select(
        *TRAITS,
        F.col("n").alias("pessoas"),
        F.col("ill").alias("sintomaticos"),
        (100 * F.col("ill") / F.col("n")).alias("pct_sintomaticos"),
        F.try_divide(apart, error).alias("desvio"),
    ).orderBy(F.desc("desvio"), *TRAITS)
