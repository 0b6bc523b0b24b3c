"""Stored layers: reruns change nothing, one period refreshes alone, tables register idempotently."""

import glob
import os

from pyspark.sql import functions as F

from surveylake import jobs
from surveylake.plans import pipeline
from surveylake.plans.analysis import list_marts
from surveylake.plans.marts import build_marts


def table_rows(df):
    return sorted(tuple(r) for r in df.collect())


def files(path):
    return sorted(p for p in glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_rerun_changes_nothing(spark, sf0001, lake):
    first = table_rows(pipeline.run_all_layers(spark, sf0001, lake))
    raw_files = files(lake.raw)
    second = table_rows(pipeline.run_all_layers(spark, sf0001, lake))
    assert first == second
    assert len(files(lake.raw)) == len(raw_files)


def test_refresh_rewrites_only_its_period(spark, sf0001, lake):
    pipeline.run_all_layers(spark, sf0001, lake)
    full = table_rows(pipeline.read_mart(spark, lake, pipeline.HEALTH_SURVEY.mart("spec_evolucao_mensal")))
    untouched = {p: os.path.getmtime(p) for p in files(f"{lake.curated}/ano_mes=202009")}
    for _ in range(2):
        refreshed = table_rows(pipeline.refresh_period(spark, sf0001, lake, "202011"))
    assert refreshed == full
    assert {p: os.path.getmtime(p) for p in files(f"{lake.curated}/ano_mes=202009")} == untouched
    counts = pipeline.read_curated(spark, lake).groupBy("ano_mes").count().collect()
    assert sorted(r[1] for r in counts) == sorted(r[2] for r in full)


def test_register_twice_and_list_marts(spark, sf0001, lake):
    pipeline.run_all_layers(spark, sf0001, lake)
    first = table_rows(pipeline.register_layers(spark, lake))
    second = table_rows(pipeline.register_layers(spark, lake))
    assert first == second
    assert ("raw_survey", True, 3) in first and ("spec_evolucao_mensal", False, 0) in first
    names = [r.tableName for r in list_marts(spark, lake.database).collect()]
    assert names == sorted(m.table for m in pipeline.HEALTH_SURVEY.marts)
    assert spark.table(f"{lake.database}.curated_survey").where(F.col("ano_mes") == "202010").count() > 0


def test_csv_export_has_bom_header_and_order(spark, sf0001, lake):
    pipeline.store_marts(spark, lake, build_marts(jobs.curated_rows(spark, sf0001)), export=False, register=False)
    out = table_rows(jobs.export_mart_csv(spark, "/no/extracts/here", lake))
    regional = pipeline.HEALTH_SURVEY.mart("spec_indicadores_regionais")
    parts = glob.glob(f"{lake.export(regional.table)}/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        header = fh.readline()
        lines = fh.read().splitlines()
    assert header.startswith("﻿ano_mes,mes_desc,uf,nome_uf,regiao")
    keys = [(line.split(",")[0], line.split(",")[4], line.split(",")[3]) for line in lines]
    assert keys == sorted(keys)
    assert dict(out)[regional.table] == len(lines)


def test_preview_takes_first_rows_per_period(spark, sf0001, lake):
    preview = jobs.curated_preview(spark, sf0001, n=5, lake=lake)
    assert preview.groupBy("ano_mes").count().agg(F.max("count")).first()[0] == 5
    assert len(glob.glob(f"{lake.preview}/*/part-*.csv")) == 3


def test_analysis_report_keeps_every_statement_whole_and_in_order(spark, sf0001, lake):
    import json

    from surveylake.plans.analysis import MART_TABLES, analysis_report, statements

    pipeline.run_all_layers(spark, sf0001, lake)
    report = analysis_report(spark, lake.database).collect()
    marts = {t: spark.table(f"`{lake.database}`.`{t}`") for t in MART_TABLES}
    expected = [("list_marts", 0, r.asDict()) for r in list_marts(spark, lake.database).collect()]
    for i, (name, df) in enumerate(statements(marts).items(), start=1):
        expected += [(name, i, r.asDict()) for r in df.collect()]
    assert [(r.consulta, r.ordem, json.loads(r.resultado)) for r in report] == expected


def test_each_source_has_its_own_tables(spark, sf0001, lake, tmp_path):
    """Declaring a table over another lake shows that lake's months and rows only."""
    from surveylake.plans.pipeline import Lake
    from surveylake.sources.extracts import read_source_extracts

    _, extracts = read_source_extracts(spark, sf0001)
    other = Lake(str(tmp_path / "other"), lake.database)
    for here, loaded in ((lake, extracts), (other, extracts[:1])):
        pipeline.ingest(spark, here, loaded)
        pipeline.register_layers(spark, here, tables=("raw_survey",))
        assert spark.sql(f"SHOW PARTITIONS {lake.database}.raw_survey").count() == len(loaded)
        assert spark.table(f"{lake.database}.raw_survey").count() == pipeline.read_raw(spark, here).count()
    assert pipeline.new_lake(spark).database != pipeline.new_lake(spark).database


def test_jobs_read_a_given_lake(spark, sf0001, lake):
    pipeline.run_all_layers(spark, sf0001, lake)
    gone = "/no/extracts/here"
    period = pipeline.read_curated(spark, lake).where(F.col("ano_mes") == "202010").count()
    assert jobs.curated_period_rows(spark, gone, "202010", lake).count() == period
    assert jobs.build_marts(spark, gone, lake).count() == jobs.list_marts(spark, gone, lake).count() == 6
    assert jobs.register_tables(spark, gone, lake).count() == 8
