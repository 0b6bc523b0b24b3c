"""Parquet and CSV sinks, and reading stored layers back.

Layers are Snappy Parquet.  The person-level layers are partitioned by period
and rewritten one period at a time with dynamic partition overwrite, so a
corrected delivery replaces its own month and leaves the others untouched.
Marts are small aggregate tables (their size is bounded by the code lists, not
by the number of respondents) and are replaced whole.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BOM = "﻿"


def write_partitioned(df: DataFrame, path: str, by: str = "ano_mes") -> None:
    """Writes Snappy Parquet partitioned by ``by``, replacing only the partitions in ``df``.

    No repartition by the period: every input split already belongs to one
    period, so each task writes one file into one partition directory.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, values: Sequence[str], by: str = "ano_mes") -> None:
    """:func:`write_partitioned` for named partitions: one of ``values`` without rows in ``df`` becomes empty.

    A dynamic overwrite leaves a partition alone when nothing is written to it,
    so a period whose corrected delivery holds no row would keep its old ones.
    """
    written = Observation("written_partitions")
    write_partitioned(df.observe(written, F.collect_set(by).alias("values")), path, by)
    for value in sorted({*values} - {*written.get["values"]}):
        empty = df.sparkSession.createDataFrame([], df.drop(by).schema)
        empty.write.mode("overwrite").parquet(f"{path}/{by}={value}")


def write_table(df: DataFrame, path: str, files: int | None = 1) -> None:
    """Replaces an unpartitioned Snappy Parquet table.

    ``files`` coalesces small aggregate outputs into that many files; pass
    None to keep the producing partitioning.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a stored layer with its declared schema, in declared column order.

    Giving the schema keeps a partition column such as ``ano_mes`` a STRING
    instead of letting partition discovery turn ``202009`` into an INT.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


def with_bom_header(df: DataFrame) -> DataFrame:
    """Renames the first column so that the header line starts with a UTF-8 BOM."""
    first = df.columns[0]
    return df.withColumnRenamed(first, BOM + first)


def export_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Writes ``df`` as one header CSV file (UTF-8 with BOM) sorted by ``order``.

    Only for outputs whose size is bounded (marts, previews): the global sort
    is kept by concatenating the range partitions into one writer task.
    """
    sorted_df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    (
        with_bom_header(sorted_df)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .csv(path)
    )


def export_csv_per_group(df: DataFrame, path: str, by: str, order: Sequence[str]) -> None:
    """One header CSV file (UTF-8 with BOM) per value of ``by``, rows sorted by ``order``.

    The group value is copied into a directory column so that every file still
    carries all of ``df``'s columns.
    """
    folder = f"{by}_grupo"
    out = (
        df.withColumn(folder, F.col(by))
        .repartition(folder)
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    )
    (
        with_bom_header(out)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .partitionBy(folder)
        .csv(path)
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's checkpoint directory.

    It is read from ``spark.checkpoint.dir`` (or the directory already set on
    the context), and also becomes the context's checkpoint directory so that
    ``checkpoint()`` writes there.  Only a local-mode session, whose executors
    share the driver's disk, gets a fresh temporary folder when none is set;
    a cluster session without one is refused.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="surveylake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder
