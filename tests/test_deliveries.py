"""Marts from stored counts, weekly deliveries and published reports."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from surveylake import jobs
from surveylake.health_survey import HEALTH_SURVEY, MARTS
from surveylake.plans import pipeline
from surveylake.plans.deliveries import WEEK, delivery_log, take_delivery, take_new_deliveries
from surveylake.plans.marts import build_marts
from surveylake.plans.reports import all_reports
from surveylake.sources.extracts import read_source_extracts


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored_marts(spark, lake):
    return {spec.table: rows(pipeline.read_mart(spark, lake, spec)) for spec in MARTS}


def built_marts(curated):
    return {table: rows(mart) for table, mart in build_marts(curated).items()}


@pytest.fixture(scope="module")
def weeks(spark, odd):
    """The two last weeks of the odd extracts' first two months."""
    _, extracts = read_source_extracts(spark, odd)
    return [(period, extract.where(F.col(WEEK) >= "3")) for period, extract in extracts[:2]]


def curated_of(weeks):
    return pipeline.label(pipeline.typed_codes(pipeline.build_raw(weeks)).where(pipeline.age_is_valid()))


def test_marts_after_every_delivery(spark, weeks, lake):
    log = take_new_deliveries(spark, lake, weeks).collect()
    assert [(r.ano_mes, r.v1012) for r in log[:: len(MARTS)]] == [("202009", "3"), ("202009", "4"), ("202010", "3"), ("202010", "4")]
    so_far = build_marts(curated_of([weeks[0], (weeks[1][0], weeks[1][1].where(f"{WEEK} = '3'"))]))
    for row in log[2 * len(MARTS) : 3 * len(MARTS)]:
        mart = so_far[row.tabela]
        assert (row.linhas, row.total_pessoas) == (mart.count(), mart.agg(F.sum("total_pessoas")).first()[0])
    assert stored_marts(spark, lake) == built_marts(curated_of(weeks))


def test_deliveries_resume_and_replace_their_earlier_version(spark, weeks, lake):
    (period, extract), _ = weeks
    third, fourth = (extract.where(F.col(WEEK) == week) for week in "34")
    take_delivery(spark, lake, period, "4", fourth)
    take_delivery(spark, lake, period, "3", third.limit(5))
    take_delivery(spark, lake, period, "3", third)  # arrives again, whole this time
    assert stored_marts(spark, lake) == built_marts(curated_of(weeks[:1]))
    before = rows(delivery_log(spark, lake))
    assert rows(take_new_deliveries(spark, lake, weeks[:1])) == before  # both were taken already
    take_delivery(spark, lake, period, "4", fourth.limit(0))
    assert stored_marts(spark, lake) == built_marts(curated_of([(period, third)]))


def test_reports_are_published_without_the_extracts(spark, odd, lake):
    pipeline.run_all_layers(spark, odd, lake)
    first = rows(jobs.publish_reports(spark, "/no/extracts/here", lake))
    assert rows(jobs.publish_reports(spark, "/no/extracts/here", lake)) == first
    assert len(first) == 28
    for name, report in all_reports(spark, lake).items():
        stored = spark.table(f"{lake.database}.{name}")
        assert stored.schema.simpleString() == report.schema.simpleString()
        assert [tuple(r) for r in stored.collect()] == [tuple(r) for r in report.collect()], name
        if hasattr(jobs, name) and name in ("region_alerts", "top_states", "fever_by_month", "mart_row_counts"):
            assert rows(getattr(jobs, name)(spark, odd)) == rows(stored), name
    assert dict(first)["list_marts"] == len(HEALTH_SURVEY.marts)
