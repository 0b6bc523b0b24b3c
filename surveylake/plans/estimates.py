"""Population estimates: the monthly and state indicators weighted by the design weight.

Every person row carries a design weight (``v1032``, decimal text with up to
8 decimals): the number of people in the population that the respondent
stands for, already calibrated to population projections.  An estimated
total is the sum of the weights of the rows meeting a condition, and an
estimated share is the ratio of two such sums.  The marts count the sample;
this table sets those sample rates beside the population estimates.

Rows are the curated ones (valid age, repeated lines kept), so the sample
columns equal the monthly and regional marts' counts and rates.

Weights are summed exactly: each is turned into whole units of 10^-8 as
DECIMAL(38,0), which holds any sum a survey can produce, and the shares are
rounded half up with integer arithmetic, like every other rate here.  The
plan is one scan and one aggregation per group (month, or month and state)
with a map-side partial step; the unpivot to one row per indicator runs on
the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.rates import percent, round_units, weighted_percent
from surveylake.health_survey import HEALTH_SURVEY, MONTHLY, PERIOD, REGIONAL, period_label
from surveylake.model import MartSpec, Survey
from surveylake.plans.layers import age_is_valid, typed_codes
from surveylake.plans.marts import grouping_columns

# The design weight column and how many decimals its text may carry.
WEIGHT = "v1032"
WEIGHT_DECIMALS = 8
UNIT = 10**WEIGHT_DECIMALS

_WEIGHT_UNITS = "_peso"


def weight_units(weight: Column) -> Column:
    """Weight text → DECIMAL(38,0) in units of 10^-8 (``'450.90135948'`` → 45090135948).

    Text that is not a decimal number fails the job under ANSI casts, as a bad
    answer code does.
    """
    return (F.trim(weight).cast(f"decimal(20,{WEIGHT_DECIMALS})") * F.lit(UNIT)).cast("decimal(38,0)")


def weighted_rows(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Curated codes of the rows with a valid age, plus each row's weight in units."""
    present = {c.lower(): c for c in raw.columns}
    if WEIGHT not in present:
        raise ValueError(f"raw layer lacks the design weight {WEIGHT}")
    typed = typed_codes(raw, survey, keep=(WEIGHT,)).where(age_is_valid(survey))
    return typed.withColumn(_WEIGHT_UNITS, weight_units(F.col(WEIGHT))).drop(WEIGHT)


def estimates_by(rows: DataFrame, spec: MartSpec, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """One row per group of ``spec`` and indicator it counts: sample count and rate beside the weighted estimate.

    Groups are the mart's: the period plus its keys, where labels of another
    key (state name and region of the state code) are derived after the
    aggregation instead of being grouped on.
    """
    indicators = [indicator for _, indicator in spec.counts]
    grouped = grouping_columns(spec, survey)
    aggs = [F.count(F.lit(1)).alias("pessoas_amostra"), F.sum(_WEIGHT_UNITS).alias("_pop")]
    for i, name in enumerate(indicators):
        cond = F.coalesce(survey.indicators[name].condition(), F.lit(False))
        aggs += [
            F.count_if(cond).alias(f"_q{i}"),
            F.coalesce(F.sum(F.when(cond, F.col(_WEIGHT_UNITS))), F.lit(0).cast("decimal(38,0)")).alias(f"_w{i}"),
        ]
    per_group = rows.groupBy(*grouped).agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(name).alias("indicador"),
            F.col(f"_q{i}").alias("qtd_amostra"),
            F.col(f"_w{i}").alias("_est"),
        )
        for i, name in enumerate(indicators)
    ]
    long = per_group.select(*grouped, "pessoas_amostra", "_pop", F.inline(F.array(*entries)))
    keys = []
    for k in spec.keys:
        if k in grouped:
            keys.append(F.col(k))
        else:
            source, label = survey.derived_keys[k]
            keys.append(label(F.col(source)).alias(k))
    out = long.select(
        PERIOD,
        period_label(F.col(PERIOD)).alias("mes_desc"),
        *keys,
        "indicador",
        F.col("pessoas_amostra").cast("bigint").alias("pessoas_amostra"),
        F.col("qtd_amostra").cast("bigint").alias("qtd_amostra"),
        percent("qtd_amostra", "pessoas_amostra").alias("pct_amostra"),
        round_units("coalesce(_pop, 0)", UNIT).alias("populacao_estimada"),
        round_units("_est", UNIT).alias("estimativa"),
        weighted_percent("_est", "coalesce(_pop, 0)").alias("pct_estimado"),
        "_i",
    )
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in spec.order], "_i").drop("_i")


def monthly_estimates(rows: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per month and indicator of the monthly mart: sample count and rate beside the population estimate."""
    return estimates_by(rows, MONTHLY, survey)


def regional_estimates(rows: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per month, state and indicator of the regional mart: sample count and rate beside the population estimate."""
    return estimates_by(rows, REGIONAL, survey)
