"""Stored layers: ingest, curate, build marts, register, export, refresh.

A :class:`Lake` names where each table lives under one root folder (any path
Spark can write: a shared file system or an object store).  The jobs write
Parquet, declare catalog tables, and return small DataFrames that describe
what they stored, read back from storage rather than recomputed.

Idempotence: person-level layers are written with dynamic partition
overwrite, so rerunning a period replaces only that period's directory; marts
are replaced whole.  A stop part-way leaves either the previous or the new
version of a partition, never both.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from surveylake.health_survey import HEALTH_SURVEY, PERIOD
from surveylake.model import MartSpec, Survey
from surveylake.operators.ordering import union_all
from surveylake.plans.layers import (
    age_is_valid,
    build_accepted,
    build_raw,
    curated_schema,
    label,
    raw_schema,
    rejected_rows,
    typed_codes,
)
from surveylake.plans.marts import aggregate_grains, marts_of
from surveylake.sources.catalog import ensure_database, register_table
from surveylake.sources.extracts import read_source_extracts
from surveylake.sources.storage import export_csv, read_layer, replace_partitions, shared_folder, write_table

RAW_TABLE = "raw_survey"
CURATED_TABLE = "curated_survey"
REJECTED_TABLE = "rejected_survey"
DEFAULT_DATABASE = "survey_marts"
LAKE_SETTING = "surveylake.lake"


@dataclass(frozen=True)
class Lake:
    """Folder layout of the stored layers, marts and exports under one root."""

    root: str
    database: str = DEFAULT_DATABASE

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self._path(RAW_TABLE)

    @property
    def curated(self) -> str:
        return self._path(CURATED_TABLE)

    @property
    def counts(self) -> str:
        return self._path("_counts", CURATED_TABLE)

    @property
    def rejected(self) -> str:
        return self._path(REJECTED_TABLE)

    def deliveries(self, name: str) -> str:
        return self._path("_deliveries", name)

    def report(self, name: str) -> str:
        return self._path("reports", name)

    def mart(self, table: str) -> str:
        return self._path("marts", table)

    def export(self, table: str) -> str:
        return self._path("export", table)

    @property
    def preview(self) -> str:
        return self._path("preview", CURATED_TABLE)

    def stream_state(self, name: str) -> str:
        return self._path("_streams", name)

    @property
    def catalog(self) -> str:
        return self._path("_catalog", f"{self.database}.db")


def new_lake(spark: SparkSession) -> Lake:
    """A fresh lake for one run, with a catalog database of its own.

    The root is the ``surveylake.lake`` session setting when given, else a
    new folder under the session's checkpoint directory (the cluster's shared
    folder); each call gets its own sub-folder so concurrent runs never share
    files.
    """
    base = spark.conf.get(LAKE_SETTING, None) or shared_folder(spark)
    run = uuid.uuid4().hex[:12]
    return Lake(f"{base.rstrip('/')}/surveylake-{run}", f"{DEFAULT_DATABASE}_{run}")


def mart_schema(spec: MartSpec) -> StructType:
    """Declared types of a mart: STRING keys (INT state code), BIGINT counts, DOUBLE rates."""
    counts = {"total_pessoas", *spec.count_columns}
    fields = []
    for c in spec.columns:
        if c == "uf":
            dtype = IntegerType()
        elif c in counts:
            dtype = LongType()
        elif c == "idade_media" or c.startswith(("pct_", "taxa_")):
            dtype = DoubleType()
        else:
            dtype = StringType()
        fields.append(StructField(c, dtype, True))
    return StructType(fields)


def read_raw(spark: SparkSession, lake: Lake, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    return read_layer(spark, lake.raw, raw_schema(survey))


def read_curated(spark: SparkSession, lake: Lake, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    return read_layer(spark, lake.curated, curated_schema(survey))


def read_mart(spark: SparkSession, lake: Lake, spec: MartSpec) -> DataFrame:
    return spark.read.schema(mart_schema(spec)).parquet(lake.mart(spec.table)).select(*spec.columns)


def _count_row(df: DataFrame, name: str, i: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas", F.lit(i).alias("_i"))


def stored_counts(spark: SparkSession, lake: Lake, tables: Sequence[str], survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """``tabela, linhas`` for stored tables, counted from storage (Parquet footers)."""
    parts = []
    for i, t in enumerate(tables):
        if t == RAW_TABLE:
            df = read_raw(spark, lake, survey)
        elif t == CURATED_TABLE:
            df = read_curated(spark, lake, survey)
        else:
            df = read_mart(spark, lake, survey.mart(t))
        parts.append(_count_row(df, t, i))
    return union_all(parts).orderBy("_i").drop("_i")


# --- layer jobs ---------------------------------------------------------------------------------


def ingest(spark: SparkSession, lake: Lake, extracts: Sequence[tuple[str, DataFrame]], survey: Survey = HEALTH_SURVEY) -> None:
    """Writes the raw layer for the given periods (other periods stay as they are)."""
    replace_partitions(build_raw(extracts, survey), lake.raw, [period for period, _ in extracts])


def count_periods(spark: SparkSession, lake: Lake, periods: Sequence[str], survey: Survey = HEALTH_SURVEY) -> None:
    """Stores what the marts count in the curated rows of ``periods``, replacing earlier counts of them.

    Every change of the curated layer ends with this, so the marts can be rebuilt from counts alone.
    """
    curated = read_curated(spark, lake, survey).where(F.col(PERIOD).isin(*periods))
    replace_partitions(aggregate_grains(curated, survey.marts, survey), lake.counts, periods)


def marts_from_counts(spark: SparkSession, lake: Lake, survey: Survey = HEALTH_SURVEY) -> dict[str, DataFrame]:
    """All marts from the stored counts of every period; no person-level row is read."""
    schema = aggregate_grains(spark.createDataFrame([], curated_schema(survey)), survey.marts, survey).schema
    return marts_of(read_layer(spark, lake.counts, schema), survey.marts, survey)


def curate(
    spark: SparkSession,
    lake: Lake,
    periods: Sequence[str],
    survey: Survey = HEALTH_SURVEY,
    register: bool = True,
) -> dict[str, int]:
    """Writes the curated partitions of ``periods`` from the stored raw layer; returns the filter's audit.

    The rows before and after the age filter are observed on the write
    itself, so the audit costs no extra pass over the data.
    """
    typed = typed_codes(read_raw(spark, lake, survey).where(F.col(PERIOD).isin(*periods)), survey)
    audit = Observation("curation_audit")
    observed = typed.observe(
        audit, F.count(F.lit(1)).alias("rows_before"), F.count_if(age_is_valid(survey)).alias("rows_after")
    )
    replace_partitions(label(observed.where(age_is_valid(survey)), survey), lake.curated, periods)
    count_periods(spark, lake, periods, survey)
    metrics = audit.get
    before, after = int(metrics["rows_before"]), int(metrics["rows_after"])
    if register:
        register_layers(spark, lake, survey, tables=(CURATED_TABLE,))
    return {"rows_before": before, "rows_after": after, "rows_removed": before - after}


def curate_and_set_aside(
    spark: SparkSession, lake: Lake, extracts: Sequence[tuple[str, DataFrame]], survey: Survey = HEALTH_SURVEY
) -> DataFrame:
    """Curates the rows without problems and sets the others aside with their reasons; returns the rejected ones.

    Both are stored by period and replaced for the given ones, so each period's rejected rows (counted once) and curated
    rows add up to those delivered.  Each output is one map-only pass that reads its own few columns.
    """
    periods = [period for period, _ in extracts]
    identity = ["upa", "v1008", "a001"]
    raw = build_raw(extracts, survey, [*(v.raw for v in survey.variables), *identity])
    rejected = rejected_rows(raw, survey)
    replace_partitions(rejected, lake.rejected, periods)
    replace_partitions(build_accepted(raw, survey), lake.curated, periods)
    count_periods(spark, lake, periods, survey)
    register_layers(spark, lake, survey, tables=(CURATED_TABLE,))
    return read_layer(spark, lake.rejected, rejected.schema)


def store_marts(
    spark: SparkSession,
    lake: Lake,
    built: Mapping[str, DataFrame],
    survey: Survey = HEALTH_SURVEY,
    export: bool = True,
    register: bool = True,
) -> dict[str, DataFrame]:
    """Replaces the stored table of each built mart, and exports it as CSV; returns the tables read back."""
    specs = [survey.mart(table) for table in built]
    for spec in specs:
        write_table(built[spec.table].select(*spec.columns), lake.mart(spec.table))
    stored = {spec.table: read_mart(spark, lake, spec) for spec in specs}
    if export:
        for spec in specs:
            export_csv(stored[spec.table], lake.export(spec.table), spec.order)
    if register:
        register_layers(spark, lake, survey, tables=tuple(built))
    return stored


def register_layers(
    spark: SparkSession, lake: Lake, survey: Survey = HEALTH_SURVEY, tables: Sequence[str] | None = None
) -> DataFrame:
    """Declares stored tables in the lake's database; returns (tabela, particionada, particoes)."""
    ensure_database(spark, lake.database, lake.catalog)
    names = tables or (RAW_TABLE, CURATED_TABLE, *[m.table for m in survey.marts])
    rows = []
    for name in names:
        if name == RAW_TABLE:
            rows.append(register_table(spark, lake.database, name, raw_schema(survey), lake.raw, PERIOD))
        elif name == CURATED_TABLE:
            rows.append(register_table(spark, lake.database, name, curated_schema(survey), lake.curated, PERIOD))
        else:
            spec = survey.mart(name)
            rows.append(register_table(spark, lake.database, name, mart_schema(spec), lake.mart(name)))
    schema = StructType(
        [
            StructField("tabela", StringType(), False),
            StructField("particionada", BooleanType(), False),
            StructField("particoes", LongType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def export_marts(spark: SparkSession, lake: Lake, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Exports every stored mart as one sorted header CSV with a BOM; returns rows written per mart."""
    parts = []
    for i, spec in enumerate(survey.marts):
        mart = read_mart(spark, lake, spec)
        export_csv(mart, lake.export(spec.table), spec.order)
        written = (
            spark.read.option("header", True).csv(lake.export(spec.table)).agg(F.count(F.lit(1)).alias("linhas"))
        )
        parts.append(written.select(F.lit(spec.table).alias("tabela"), "linhas", F.lit(i).alias("_i")))
    return union_all(parts).orderBy("_i").drop("_i")


def run_all_layers(
    spark: SparkSession, source: str, lake: Lake, survey: Survey = HEALTH_SURVEY
) -> DataFrame:
    """Ingest, curate and build marts in order; a failing layer stops the later ones."""
    _, extracts = read_source_extracts(spark, source)
    ingest(spark, lake, extracts, survey)
    register_layers(spark, lake, survey, tables=(RAW_TABLE,))
    curate(spark, lake, [period for period, _ in extracts], survey)
    store_marts(spark, lake, marts_from_counts(spark, lake, survey), survey)
    return stored_counts(spark, lake, (RAW_TABLE, CURATED_TABLE, *[m.table for m in survey.marts]), survey)


def refresh_period(
    spark: SparkSession, source: str, lake: Lake, period: str, survey: Survey = HEALTH_SURVEY
) -> DataFrame:
    """Reloads one period through all layers, then rebuilds the marts; returns the monthly mart.

    Only ``period``'s raw and curated partitions are read and rewritten (a
    partition filter on the reads, dynamic overwrite on the writes).  Of every
    other period only the stored counts are read.  Rerunning converges to the
    same state.
    """
    _, extracts = read_source_extracts(spark, source)
    chosen = [(p, df) for p, df in extracts if p == period]
    if not chosen:
        raise ValueError(f"no delivered extract for period {period}")
    ingest(spark, lake, chosen, survey)
    curate(spark, lake, [period], survey)
    store_marts(spark, lake, marts_from_counts(spark, lake, survey), survey)
    return read_mart(spark, lake, survey.mart("spec_evolucao_mensal")).orderBy(PERIOD)
