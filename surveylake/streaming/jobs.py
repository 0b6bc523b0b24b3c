"""Structured Streaming jobs: keep the curated layer and the monthly mart current as data lands.

Both jobs are restartable: progress and aggregation state live in checkpoint
folders under the lake, curated periods are replaced whole, and the published
mart is rewritten whole from the complete
aggregation state after every micro-batch, so replaying a batch after a stop
publishes the same table.  ``availableNow`` runs process everything that has
landed and stop; a continuously running deployment starts the same queries
with a processing-time trigger instead.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveylake.health_survey import HEALTH_SURVEY, MONTHLY, PERIOD
from surveylake.model import MartSpec, Survey
from surveylake.plans import pipeline
from surveylake.plans.layers import age_is_valid, extract_schema, raw_schema, typed_codes
from surveylake.plans.marts import finish_mart, grouping_columns, mart_aggregates
from surveylake.plans.pipeline import Lake, new_lake, read_curated, read_mart
from surveylake.sources.extracts import manifest_deliveries, read_manifest, read_source_extracts
from surveylake.sources.storage import write_table

log = logging.getLogger("surveylake")

# Files taken per micro-batch: progress is committed batch by batch, so a stop or a lost executor
# repeats at most one batch of a large backlog instead of all of it.
FILES_PER_BATCH = 1000


def start_curation_stream(
    spark: SparkSession, lake: Lake, survey: Survey = HEALTH_SURVEY, available_now: bool = True
) -> StreamingQuery:
    """Keeps the curated layer current with the stored raw layer, and an audit of the age filter with it.

    New raw files say which periods have been loaded; those periods are then
    curated as the batch job does it, by replacing their partitions.  So batch
    and stream write one and the same layer, a batch repeated after a stop
    changes nothing, and a month loaded again takes the place of its old rows.
    A load lands whole, hence each is one micro-batch and curated once.  Only a
    load without any raw row goes unseen: the batch jobs curate such a month.  The
    audit, in ``<lake>/_audit/curation``, counts both layers from their footers.
    """
    periods = spark.readStream.schema(raw_schema(survey)).parquet(lake.raw).select(PERIOD)
    audit_path = f"{lake.root.rstrip('/')}/_audit/curation"

    def curate_loaded(batch: DataFrame, _epoch: int) -> None:
        loaded = [row[0] for row in batch.distinct().collect()]  # one value for each month
        if not loaded:
            return
        pipeline.curate(spark, lake, loaded, survey)
        before, after = pipeline.read_raw(spark, lake, survey).count(), read_curated(spark, lake, survey).count()
        audit = [(before, after, before - after)]
        write_table(spark.createDataFrame(audit, "rows_before long, rows_after long, rows_removed long"), audit_path)

    writer = periods.writeStream.option("checkpointLocation", lake.stream_state("curate")).foreachBatch(curate_loaded)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def curate_stream(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Curates the raw layer as a stream; returns the curated rows once everything landed is read.

    Without a lake, a fresh one is made and the extracts are first ingested
    into its raw layer, which the stream then reads.
    """
    if lake is None:
        lake = new_lake(spark)
        _, extracts = read_source_extracts(spark, source)
        pipeline.ingest(spark, lake, extracts)
    start_curation_stream(spark, lake).awaitTermination()
    return read_curated(spark, lake)


def start_monthly_mart_stream(
    spark: SparkSession,
    source: str,
    lake: Lake,
    spec: MartSpec = MONTHLY,
    survey: Survey = HEALTH_SURVEY,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Streams the manifest's extracts into a mart kept in the state store and republished per batch.

    The stream watches the path of every planned extract (``<source>/<table>.parquet``,
    a single file or a folder of part files), so a planned month whose
    extract lands later is picked up by the running query.  Each file is tied
    to its period through the delivery manifest, curated as in the
    batch layer, and folded into per-period count buffers.  Rates are derived
    from the complete buffers when the mart is published.
    """
    manifest = read_manifest(spark, source)
    names = sorted({d.source for d in manifest_deliveries(manifest)})
    stream = (
        spark.readStream.schema(extract_schema(survey))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(planned_extracts_glob(source, names))
    )
    with_source = stream.withColumn("source_table", table_of_file(F.col("_metadata.file_path")))
    periods = manifest.select("source_table", F.col("ano_mes").cast("string").alias(PERIOD))
    tagged = with_source.join(periods, "source_table")
    typed = typed_codes(tagged, survey).where(age_is_valid(survey))
    buffers = typed.groupBy(*grouping_columns(spec, survey)).agg(*mart_aggregates([spec], survey))
    target = lake.mart(spec.table)

    def publish(batch: DataFrame, _epoch: int) -> None:
        # The few result rows are shuffled into one file; coalescing would run all the state's partitions in one task.
        write_table(finish_mart(batch, spec, survey, sort=False).select(*spec.columns).repartition(1), target, files=None)

    writer = (
        buffers.writeStream.outputMode("complete")
        .option("checkpointLocation", lake.stream_state(spec.table))
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def planned_extracts_glob(source: str, names: list[str]) -> str:
    """One path pattern matching every planned extract table under ``source``.

    Table names are plain identifiers, so they can stand in a glob unescaped;
    anything else is refused rather than read as a pattern.
    """
    bad = [n for n in names if not re.fullmatch(r"[A-Za-z0-9_.-]+", n)]
    if bad or not names:
        raise ValueError(f"extract table names must be plain identifiers: {bad or names}")
    return f"{source.rstrip('/')}/{{{','.join(names)}}}.parquet"


def table_of_file(path: F.Column) -> F.Column:
    """The table a data file belongs to: ``<table>.parquet`` itself, or the folder ``<table>.parquet/`` holding it."""
    in_folder = F.regexp_extract(path, r"/([^/]+)\.parquet/", 1)
    single = F.regexp_extract(path, r"/([^/]+)\.parquet$", 1)
    return F.when(in_folder != "", in_folder).otherwise(single)


def monthly_mart_stream(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Maintains the monthly mart from the extracts as a stream; returns the published mart."""
    lake = lake or new_lake(spark)
    start_monthly_mart_stream(spark, source, lake).awaitTermination()
    return read_mart(spark, lake, MONTHLY).orderBy(PERIOD)
