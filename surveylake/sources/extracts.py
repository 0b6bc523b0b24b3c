"""Reading monthly extracts and the delivery manifest.

An extract is one month of survey answers, every column a STRING code.  The
manifest lists the planned months (``ano_mes``), the extract that carries each
one (``source_table``) and when it arrived.  Months whose extract is absent are
skipped with a warning, so a late delivery never blocks the months already in.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Delivery:
    """One manifest row: a planned period and where its extract lives."""

    period: str
    source: str


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_manifest(spark: SparkSession, folder: str, name: str = "extract_manifest") -> DataFrame:
    """The delivery manifest: ``ano_mes``, ``source_table``, ``delivered_at``."""
    return spark.read.parquet(table_path(folder, name))


def manifest_deliveries(manifest: DataFrame) -> list[Delivery]:
    """All planned months, in period order.

    Whether a month has arrived is for its extract to tell, not for
    ``delivered_at``: :func:`read_periods` skips a missing one with a warning.
    The manifest holds one row per planned month, so it is bounded by the
    calendar, never by the data; reading it on the driver is planning metadata,
    and it is ordered there too (a cluster sort would cost a sampling job).
    """
    collected = manifest.select("ano_mes", "source_table").collect()
    deliveries = [Delivery(str(r["ano_mes"]), str(r["source_table"])) for r in collected]
    return sorted(deliveries, key=lambda d: (d.period, d.source))


def read_raw_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A header CSV extract with every column read as STRING; empty fields are NULL.

    Column names are lower-cased so that headers in either case align by name.
    A line with more or fewer fields than the header fails the job, naming the
    line, instead of shifting or losing answers.
    """
    df = spark.read.option("columnPruning", False).csv(
        path, header=True, inferSchema=False, sep=sep, encoding="UTF-8", escape='"', mode="FAILFAST"
    )
    return df.toDF(*[c.lstrip("\ufeff").lower() for c in df.columns])


def read_parquet_extract(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet extract; column names are lower-cased."""
    df = spark.read.parquet(path)
    return df.toDF(*[c.lower() for c in df.columns])


def _is_missing(problem: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(problem) or "Path does not exist" in str(problem)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet extract at ``path``, or else the header CSV of the same name ending in ``.csv``."""
    try:
        return read_parquet_extract(spark, path)
    except AnalysisException as problem:
        if not _is_missing(problem):
            raise
    return read_raw_csv(spark, path.removesuffix(".parquet") + ".csv")


def read_periods(
    spark: SparkSession,
    deliveries: list[Delivery],
    locate: Callable[[Delivery], str],
    reader: Callable[[SparkSession, str], DataFrame] = read_parquet_extract,
) -> list[tuple[str, DataFrame]]:
    """One lazy scan per delivered period; a missing extract is warned about and skipped.

    Each month is scanned on its own because layouts drift between months (new
    columns in the middle of the row); a single multi-file scan would bind
    columns by position across files.
    """
    found = []
    for d in deliveries:
        path = locate(d)
        try:
            df = reader(spark, path)
        except AnalysisException as exc:
            if _is_missing(exc):
                warnings.warn(f"extract for period {d.period} not found at {path}; skipped", stacklevel=2)
                continue
            raise
        found.append((d.period, df))
    return found


def read_source_extracts(spark: SparkSession, folder: str) -> tuple[DataFrame, list[tuple[str, DataFrame]]]:
    """Manifest and delivered extracts of a folder.

    The manifest names each extract's table; it is read from
    ``<folder>/<source_table>.parquet``, or from ``<source_table>.csv`` beside it.
    """
    manifest = read_manifest(spark, folder)
    deliveries = manifest_deliveries(manifest)
    extracts = read_periods(spark, deliveries, lambda d: table_path(folder, d.source), read_extract)
    return manifest, extracts
