"""Aggregate marts from the curated layer.

Each mart is a :class:`~surveylake.model.MartSpec`: counts of indicator
conditions per group, then rates derived from those counts.  Two plans share
the same expressions:

* one mart: a plain hash aggregation with a map-side partial step;
* several marts: one ``GROUPING SETS`` aggregation over a single scan of the
  curated layer.  Each task expands its rows once per distinct grain and folds
  them into per-grain buffers, so the shuffle carries at most the sum of the
  marts' group counts per task, and the person-level data is read once for
  all marts instead of once per mart.  The result is bounded by the code lists
  (a few thousand groups) and is checkpointed before being split into marts.

Keys that are labels of another key (the month name of the period, the state
name and region of the state code) are not shuffled: they are derived from
the source key after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.rates import mean_half_up, percent_or_null, percent_or_zero
from surveylake.health_survey import HEALTH_SURVEY, MARTS, PERIOD
from surveylake.model import MartSpec, Survey
from surveylake.sources.storage import shared_folder

TOTAL = "total_pessoas"
AGE_SUM = "_soma_idade"


def grouping_columns(spec: MartSpec, survey: Survey = HEALTH_SURVEY) -> tuple[str, ...]:
    """Columns actually grouped on: the period and every key not derivable from another key."""
    present = {PERIOD, *spec.keys}
    keys = [k for k in spec.keys if not (k in survey.derived_keys and survey.derived_keys[k][0] in present)]
    return (PERIOD, *keys)


def _indicator_columns(specs: Sequence[MartSpec]) -> dict[str, str]:
    """Indicator name → internal buffer column, for every indicator the specs count."""
    out: dict[str, str] = {}
    for spec in specs:
        for _, indicator in spec.counts:
            out.setdefault(indicator, f"_n_{indicator}")
    return out


def mart_aggregates(specs: Sequence[MartSpec], survey: Survey = HEALTH_SURVEY) -> list[Column]:
    """Aggregate buffers for the given marts: row count, one count per indicator, age sum."""
    aggs = [F.count(F.lit(1)).alias(TOTAL)]
    aggs += [F.count_if(survey.indicators[i].condition()).alias(c) for i, c in _indicator_columns(specs).items()]
    if any(s.mean_age for s in specs):
        aggs.append(F.sum(F.col(survey.age_column).cast("bigint")).alias(AGE_SUM))
    return aggs


def finish_mart(agg: DataFrame, spec: MartSpec, survey: Survey = HEALTH_SURVEY, sort: bool = True) -> DataFrame:
    """Turns aggregated buffers into the mart's columns: labels, counts, mean age, rates."""
    buffers = _indicator_columns([spec])
    grouped = set(grouping_columns(spec, survey))
    counted = agg.select(
        *[F.col(c) for c in grouped],
        F.col(TOTAL).cast("bigint").alias(TOTAL),
        *[F.col(buffers[i]).cast("bigint").alias(c) for c, i in spec.counts],
        *([F.col(AGE_SUM)] if spec.mean_age else []),
    )
    cols: list[Column] = [F.col(PERIOD)]
    for k in ("mes_desc", *spec.keys):
        if k in grouped:
            cols.append(F.col(k))
        else:
            source, fn = survey.derived_keys[k]
            cols.append(fn(F.col(source)).alias(k))
    cols.append(F.col(TOTAL))
    cols += [F.col(c) for c in spec.count_columns]
    if spec.mean_age:
        cols.append(mean_half_up(AGE_SUM, TOTAL, 1).alias("idade_media"))
    for r in spec.rates:
        fn = percent_or_zero if r.when_zero == 0.0 else percent_or_null
        cols.append(fn(r.numerator, r.denominator).alias(r.column))
    out = counted.select(*cols)
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in spec.order]) if sort else out


def build_mart(curated: DataFrame, spec: MartSpec, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """One mart as a single hash aggregation over the curated rows."""
    agg = curated.groupBy(*grouping_columns(spec, survey)).agg(*mart_aggregates([spec], survey))
    return finish_mart(agg, spec, survey)


def _grouping_id(all_columns: Sequence[str], grouped: Sequence[str]) -> int:
    """Spark's grouping_id(): one bit per column, set when the column is aggregated away."""
    gid = 0
    for col in all_columns:
        gid = (gid << 1) | (0 if col in grouped else 1)
    return gid


def aggregate_grains(curated: DataFrame, specs: Sequence[MartSpec], survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """All marts' buffers from one GROUPING SETS aggregation, tagged with ``_grain``."""
    grains = list(dict.fromkeys(grouping_columns(s, survey) for s in specs))
    all_columns = list(dict.fromkeys(c for g in grains for c in g))
    return curated.groupingSets([list(g) for g in grains], *all_columns).agg(
        *mart_aggregates(specs, survey), F.grouping_id().alias("_grain")
    )


def _grain_columns(specs: Sequence[MartSpec], survey: Survey) -> list[str]:
    return list(dict.fromkeys(c for s in specs for c in grouping_columns(s, survey)))


def merge_counts(counts: DataFrame, specs: Sequence[MartSpec] = MARTS, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Buffers of :func:`aggregate_grains` over several sets of rows, added up as if the rows had been counted together."""
    keys = [*_grain_columns(specs, survey), "_grain"]
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys])


def marts_of(shared: DataFrame, specs: Sequence[MartSpec] = MARTS, survey: Survey = HEALTH_SURVEY) -> dict[str, DataFrame]:
    """The marts that buffers of :func:`aggregate_grains` hold, keyed by table name; ``specs`` are those it was given."""
    every = _grain_columns(specs, survey)
    return {
        spec.table: finish_mart(
            shared.where(F.col("_grain") == F.lit(_grouping_id(every, grouping_columns(spec, survey)))), spec, survey
        )
        for spec in specs
    }


def build_marts(
    curated: DataFrame,
    specs: Sequence[MartSpec] = MARTS,
    survey: Survey = HEALTH_SURVEY,
    checkpoint: bool = True,
) -> dict[str, DataFrame]:
    """Several marts from one scan of the curated rows, keyed by table name.

    With ``checkpoint`` the shared aggregate is materialised once in the
    session's checkpoint directory, so writing the marts one after another
    does not re-read the curated layer, and the lineage is cut.
    """
    if len(specs) == 1:
        return {specs[0].table: build_mart(curated, specs[0], survey)}
    shared = aggregate_grains(curated, specs, survey)
    if checkpoint:
        shared_folder(curated.sparkSession)
        shared = shared.checkpoint(eager=True)
    return marts_of(shared, specs, survey)
