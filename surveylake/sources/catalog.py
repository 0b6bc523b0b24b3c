"""Declaring stored layers and marts as catalog tables.

Tables are external Parquet tables over the lake paths, declared from the same
``StructType`` that drives the writes.  Declaring is idempotent: an existing
table is left as is, or declared anew when its location moved (the data of an
external table stays where it is).  Only partitioned
tables get their partitions recovered; an unpartitioned table has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ddl_columns(schema: StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


def table_location(spark: SparkSession, qualified: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _same_location(a: str | None, b: str) -> bool:
    if a is None:
        return False

    def norm(p: str) -> str:
        return p.removeprefix("file:").rstrip("/")

    return norm(a) == norm(b)


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    path: str,
    partition_by: str | None = None,
) -> tuple[str, bool, int]:
    """Declares ``database.name`` over ``path``; returns (name, partitioned, visible partitions)."""
    qualified = f"{quote(database)}.{quote(name)}"
    declare = (
        f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl_columns(schema)}) USING parquet"
        + (f" PARTITIONED BY ({quote(partition_by)})" if partition_by else "")
        + f" LOCATION '{path}'"
    )
    spark.sql(declare)
    if not _same_location(table_location(spark, qualified), path):
        # Declared anew, not moved: a moved table would keep the partitions of its old location.
        spark.sql(f"DROP TABLE {qualified}")
        spark.sql(declare)
    partitions = 0
    if partition_by:
        recover_partitions(spark, f"{database}.{name}")
        partitions = spark.sql(f"SHOW PARTITIONS {qualified}").count()
    return name, bool(partition_by), partitions


def recover_partitions(spark: SparkSession, qualified: str) -> None:
    """Makes period directories written since the last declaration visible."""
    spark.catalog.recoverPartitions(qualified)
    spark.catalog.refreshTable(qualified)


def list_tables(spark: SparkSession, database: str, pattern: str = "*") -> DataFrame:
    """Catalog tables of ``database`` whose names match ``pattern`` (``*`` wildcards).

    Temporary views, which every database listing also shows, are left out.
    """
    return (
        spark.sql(f"SHOW TABLES IN {quote(database)} LIKE '{pattern}'")
        .where("NOT isTemporary")
        .select("tableName")
        .orderBy("tableName")
    )
