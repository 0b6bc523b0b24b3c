"""Streams resume after a stop without losing or repeating rows, and end equal to the batch jobs."""

import shutil

import pytest
from pyspark.sql import functions as F

from surveylake import jobs
from surveylake.health_survey import MONTHLY
from surveylake.plans import pipeline
from surveylake.plans.marts import build_mart
from surveylake.sources.extracts import read_source_extracts
from surveylake.streaming.jobs import planned_extracts_glob, start_curation_stream, start_monthly_mart_stream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_curation_stream_resumes(spark, sf0001, lake):
    _, extracts = read_source_extracts(spark, sf0001)
    pipeline.ingest(spark, lake, extracts[:2])
    start_curation_stream(spark, lake).awaitTermination()
    pipeline.ingest(spark, lake, extracts[2:])
    start_curation_stream(spark, lake).awaitTermination()
    assert rows(pipeline.read_curated(spark, lake)) == rows(jobs.curated_rows(spark, sf0001))
    audit = spark.read.parquet(f"{lake.root}/_audit/curation").first()
    raw_rows = pipeline.read_raw(spark, lake).count()
    assert (audit.rows_before, audit.rows_before - audit.rows_removed) == (raw_rows, pipeline.read_curated(spark, lake).count())


def test_reloads_and_the_stream_share_one_curated_layer(spark, sf0001, lake):
    _, extracts = read_source_extracts(spark, sf0001)
    expected = rows(jobs.curated_rows(spark, sf0001))
    for loaded in (extracts, extracts[:1]):
        pipeline.ingest(spark, lake, loaded)
        start_curation_stream(spark, lake).awaitTermination()
        assert rows(pipeline.read_curated(spark, lake)) == expected
    pipeline.refresh_period(spark, sf0001, lake, "202010")
    assert rows(pipeline.read_curated(spark, lake)) == expected
    # A corrected delivery without a valid row empties its month and leaves the others alone.
    period, month = extracts[1]
    pipeline.ingest(spark, lake, [(period, month.limit(5).withColumn("a002", F.lit(None).cast("string")))])
    start_curation_stream(spark, lake).awaitTermination()
    assert rows(pipeline.read_curated(spark, lake)) == [r for r in expected if period not in r]
    pipeline.ingest(spark, lake, [(period, month.limit(0))])
    assert pipeline.read_raw(spark, lake).where(f"ano_mes = '{period}'").count() == 0


def test_batch_and_stream_read_an_undated_extract(spark, sf0001, lake, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("extract_202009", "extract_202010", "extract_202011"):
        shutil.copy(f"{sf0001}/{name}.parquet", landing / f"{name}.parquet")
    undated = "IF(ano_mes = '202010', NULL, delivered_at) AS delivered_at"
    manifest = spark.read.parquet(f"{sf0001}/extract_manifest.parquet").selectExpr("ano_mes", "source_table", undated)
    manifest.write.parquet(str(landing / "extract_manifest.parquet"))
    start_monthly_mart_stream(spark, str(landing), lake).awaitTermination()
    assert rows(pipeline.read_mart(spark, lake, MONTHLY)) == rows(build_mart(jobs.curated_rows(spark, str(landing)), MONTHLY))
    assert pipeline.read_mart(spark, lake, MONTHLY).count() == 3


def test_monthly_stream_picks_up_a_late_extract(spark, sf0001, lake, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("extract_manifest", "extract_202009", "extract_202010"):
        shutil.copy(f"{sf0001}/{name}.parquet", landing / f"{name}.parquet")
    start_monthly_mart_stream(spark, str(landing), lake).awaitTermination()
    early = pipeline.read_mart(spark, lake, MONTHLY)
    assert sorted(r.ano_mes for r in early.collect()) == ["202009", "202010"]
    shutil.copy(f"{sf0001}/extract_202011.parquet", landing / "extract_202011.parquet")
    start_monthly_mart_stream(spark, str(landing), lake).awaitTermination()
    published = pipeline.read_mart(spark, lake, MONTHLY)
    assert rows(published) == rows(build_mart(jobs.curated_rows(spark, sf0001), MONTHLY))


def test_monthly_stream_reads_extracts_stored_as_folders(spark, sf0001, lake, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{sf0001}/extract_manifest.parquet", landing / "extract_manifest.parquet")
    for name in ("extract_202009", "extract_202010"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(landing / f"{name}.parquet"))
    first = start_monthly_mart_stream(spark, str(landing), lake, files_per_batch=2)
    first.awaitTermination()
    assert len(first.recentProgress) >= 3
    assert sorted(r.ano_mes for r in pipeline.read_mart(spark, lake, MONTHLY).collect()) == ["202009", "202010"]
    spark.read.parquet(f"{sf0001}/extract_202011.parquet").repartition(2).write.parquet(str(landing / "extract_202011.parquet"))
    start_monthly_mart_stream(spark, str(landing), lake, files_per_batch=1).awaitTermination()
    published = pipeline.read_mart(spark, lake, MONTHLY)
    assert rows(published) == rows(build_mart(jobs.curated_rows(spark, sf0001), MONTHLY))


def test_table_of_file_handles_single_files_and_folders(spark):
    from surveylake.streaming.jobs import table_of_file

    paths = [
        "file:/lake/in/extract_202009.parquet",
        "file:/lake/in/extract_202010.parquet/part-00000-1.snappy.parquet",
        "s3a://bucket/in/extract_202011.parquet/uf=35/part-00001.parquet",
    ]
    got = spark.createDataFrame([(p,) for p in paths], "p string").select(table_of_file(F.col("p"))).collect()
    assert [r[0] for r in got] == ["extract_202009", "extract_202010", "extract_202011"]


def test_planned_extracts_glob_takes_only_plain_table_names():
    assert planned_extracts_glob("/lake/in/", ["extract_202009", "extract_202010"]) == (
        "/lake/in/{extract_202009,extract_202010}.parquet"
    )
    for names in (["extract_*"], ["a,b"], ["x{1}"], []):
        with pytest.raises(ValueError):
            planned_extracts_glob("/lake/in", names)
