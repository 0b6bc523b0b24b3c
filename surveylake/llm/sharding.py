"""Random shards of a table too large for memory, by a two-pass shuffle in DataFrame functions only.

The first pass scatters the records over buckets, each small enough for a task's memory, by a seeded hash of what tells a
record apart. The second shuffles every bucket by itself (Spark's ``shuffle`` of an array is a Fisher-Yates shuffle) and
writes it. One bucket after another, that is a random order of the whole table, which is cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of records in a bucket, as planned. A task holds a bucket a few times over while it shuffles it.
BUCKET_BYTES = 16 << 20


def write_shards(
    records: DataFrame,
    path: str,
    shards: int,
    size: Column,
    identity: Column | None = None,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Writes all records in random order as ``shards`` folders of Parquet files, ``<path>/shard=<n>``, and reads them back.

    Shards differ by one record at most. Each row holds ``slot``, its place in the shard from 0 without gaps, and
    ``record``, a struct of all its columns, whatever their names. A file's rows are in order of ``slot``.

    ``size`` gives a record's bytes (null counts as none) and only serves to plan buckets of ``bucket_bytes``; a record
    beyond that makes its bucket as large. ``identity`` must tell records apart, repeated ones too, or they pile up in one
    bucket. By default it is a row's place in the table as Spark reads it; the order then depends on ``seed`` and on how the
    table is split for reading. Where ``identity`` doesn't depend on that, nor does the order. A table without rows gives
    shards without rows.
    """
    identity = F.monotonically_increasing_id() if identity is None else identity
    total = records.agg(F.sum(F.coalesce(size, F.lit(0)).cast("long"))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    draw = F.xxhash64(F.lit(seed), identity)
    bucket = F.pmod(draw, F.lit(buckets)).cast("int")

    # A row for each bucket: where it starts in the whole order. It travels to its bucket with the records.
    counts = records.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("filled"))
    starts = counts.select(
        "bucket",
        (F.sum("filled").over(Window.orderBy("bucket")) - F.col("filled")).alias("start"),
        F.sum("filled").over(Window.partitionBy()).alias("rows"),
    )
    scattered = (
        records.select(bucket.alias("bucket"), F.xxhash64(draw, identity).alias("draw"), F.struct("*").alias("record"))
        .unionByName(starts, allowMissingColumns=True)
        .repartitionById(buckets, "bucket")
        .sortWithinPartitions("bucket", "draw")
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.max("start").alias("start"), F.max("rows").alias("rows"), F.collect_list("record").alias("records"))
        .select("start", "rows", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
        .withColumn("place", F.col("start") + F.col("place"))
    )
    # The first rows % shards shards hold one record more than the others.
    shard = F.expr(f"""
        IF(place < (rows % {shards}) * (rows div {shards} + 1),
           place div (rows div {shards} + 1),
           (place - rows % {shards}) div greatest(rows div {shards}, 1))
    """)
    before = F.expr(f"shard * (rows div {shards}) + least(shard, rows % {shards})")
    placed = shuffled.withColumn("shard", shard.cast("int")).select((F.col("place") - before).alias("slot"), "record", "shard")
    placed.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(placed.schema).parquet(path)
