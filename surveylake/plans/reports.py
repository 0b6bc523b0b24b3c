"""Publishing the analysis reports as tables, from the stored layers alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.health_survey import HEALTH_SURVEY
from surveylake.operators.ordering import union_all
from surveylake.plans import analysis, insights
from surveylake.plans.pipeline import Lake, read_curated, read_mart, register_layers
from surveylake.sources.catalog import register_table
from surveylake.sources.storage import write_table


def all_reports(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Every report with its default parameters, over what ``lake`` holds, keyed by name."""
    marts = {spec.table: read_mart(spark, lake, spec) for spec in HEALTH_SURVEY.marts}
    behaviour = marts["spec_comportamento_pandemia"]
    regional = marts["spec_indicadores_regionais"]
    monthly = marts["spec_evolucao_mensal"]
    return {
        "list_marts": analysis.list_marts(spark, lake.database),
        **analysis.statements(marts),
        "fever_by_month": analysis.fever_by_month(read_curated(spark, lake)),
        "indicator_trend_labels": insights.indicator_trend_labels(monthly),
        "region_alerts": insights.region_alerts(analysis.region_period_delta(regional)),
        "top_states": insights.top_states(regional),
        "indicator_change": insights.indicator_change(monthly),
        "state_aid_growth": insights.state_aid_growth(regional),
        "vulnerable_states": insights.vulnerable_states(regional),
        "behaviour_trend": insights.behaviour_trend(behaviour),
    }


def publish_reports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Stores each report whole, in its own order, and declares it as a table; returns ``relatorio, linhas``.

    A report published before is replaced.  The tables are small: they hold a row per month, state or group of labels.
    """
    register_layers(spark, lake)  # one of the reports lists the declared marts
    sizes = []
    for place, (name, report) in enumerate(all_reports(spark, lake).items()):
        path = lake.report(name)
        write_table(report, path)
        register_table(spark, lake.database, name, report.schema, path)
        stored = spark.read.schema(report.schema).parquet(path)
        sizes.append(stored.agg(F.count("*").alias("linhas")).select(F.lit(name).alias("relatorio"), "linhas", F.lit(place).alias("_i")))
    return union_all(sizes).orderBy("_i").drop("_i")
