"""Marts kept current from weekly deliveries.

A delivery is what arrives of a month for one interview week.  Its rows are curated and counted once, and the counts are
stored; the marts add up the counts of all deliveries.  So a delivery costs its own rows plus a few thousand counts, however
many rows came before it, and one that arrives again replaces its own counts.

A delivery is entered in the log last.  After a stop, the one at hand is taken again from its start and overwrites what it
had stored.  Such a lake is fed by weekly deliveries alone: its marts don't count the curated layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.health_survey import HEALTH_SURVEY, PERIOD
from surveylake.model import Survey
from surveylake.operators.ordering import union_all
from surveylake.plans.layers import curated_from_extracts
from surveylake.plans.marts import aggregate_grains, marts_of, merge_counts
from surveylake.plans.pipeline import Lake, register_layers, store_marts
from surveylake.sources.storage import read_layer, replace_partitions

WEEK = "v1012"

_KEY = "entrega"
_LOG = f"{PERIOD} string, {WEEK} string, tabela string, linhas long, total_pessoas long, _i int, {_KEY} string"


def take_delivery(
    spark: SparkSession, lake: Lake, period: str, week: str | None, rows: DataFrame, survey: Survey = HEALTH_SURVEY
) -> None:
    """Curates the raw ``rows`` of one delivery, replaces what the lake counted of it before, and updates all marts."""
    key = f"{period}-{week}"
    curated = curated_from_extracts([(period, rows)], survey)
    counts = aggregate_grains(curated, survey.marts, survey).withColumn(_KEY, F.lit(key))
    replace_partitions(counts, lake.deliveries("counts"), [key], by=_KEY)
    merged = merge_counts(read_layer(spark, lake.deliveries("counts"), counts.schema).drop(_KEY), survey.marts, survey)
    stored = store_marts(spark, lake, marts_of(merged.checkpoint(), survey.marts, survey), survey, export=False, register=False)
    sizes = [
        mart.agg(F.count("*").alias("linhas"), F.coalesce(F.sum("total_pessoas"), F.lit(0)).alias("total_pessoas")).select(
            F.lit(period).alias(PERIOD),
            F.lit(week).cast("string").alias(WEEK),
            F.lit(table).alias("tabela"),
            "linhas",
            "total_pessoas",
            F.lit(i).alias("_i"),
            F.lit(key).alias(_KEY),
        )
        for i, (table, mart) in enumerate(stored.items())
    ]
    replace_partitions(union_all(sizes).coalesce(1), lake.deliveries("log"), [key], by=_KEY)


def delivery_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per delivery taken and mart: the mart's rows and people when that delivery had been added."""
    empty = spark.createDataFrame([], _LOG)
    try:
        log = read_layer(spark, lake.deliveries("log"), empty.schema)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        log = empty
    return log.orderBy(PERIOD, F.asc_nulls_first(WEEK), "_i").drop("_i", _KEY)


def take_new_deliveries(
    spark: SparkSession, lake: Lake, extracts: Sequence[tuple[str, DataFrame]], survey: Survey = HEALTH_SURVEY
) -> DataFrame:
    """Takes the extracts' deliveries that the log doesn't hold yet, by period and week; returns the log."""
    taken = {(row[PERIOD], row[WEEK]) for row in delivery_log(spark, lake).select(PERIOD, WEEK).distinct().collect()}
    for period, extract in sorted(extracts, key=lambda pair: pair[0]):
        weeks = [row[0] for row in extract.select(WEEK).distinct().collect()]  # a few values for each month
        for week in sorted(weeks, key=lambda w: (w is not None, w)):
            if (period, week) not in taken:
                take_delivery(spark, lake, period, week, extract.where(F.col(WEEK).eqNullSafe(week)), survey)
    register_layers(spark, lake, survey, tables=[mart.table for mart in survey.marts])
    return delivery_log(spark, lake)
