"""The tree of shared beginnings of conversations, built as a burst trie.

A turn is named by a hash of its role and text, and a conversation by its path, the names of its turns one after another.
Conversations of one path are folded into one row first. All paths then lie in one container under the root. A container
that holds too many bytes bursts: its paths move on to containers of their own, one for each next turn after the beginning
they share. What is left are containers under the heads of the trie, small enough for one task each. A container is sorted
and swept once, path by path, closing each node when the next path leaves it. The heads add up what lies below them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from surveylake.sources.storage import shared_folder

#: Bytes of paths beyond which a container bursts.
CONTAINER_BYTES = 256 << 10

#: Bytes of a turn's name: a 128-bit hash, then the length of its text in bytes.
_NAME = 24

#: Conversation ids in a run that is written out at once; a path's digest then reads one run after another.
_RUN = 4096

_NOBODY = hashlib.sha256().hexdigest()

_SEQUENCE = "path binary, conv_id long, n_convs long, ends_sha256 string"
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)
_COLUMNS = [field.split()[0] for field in _NODE.split(", ")]


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _sequences(turns: DataFrame) -> DataFrame:
    """One row for each distinct path, with its conversations: smallest id, number, and digest of the ids in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.concat(
        F.md5(F.encode(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), "UTF-8")),
        F.lpad(F.hex(F.octet_length(text)), 2 * (_NAME - 16), "0"),
    )
    step = F.when(F.col("position").isNotNull(), F.struct("position", name.alias("name")))
    runs = (
        turns.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        .select("conv_id", F.unhex(F.array_join("steps.name", "")).alias("path"))
        .groupBy("path", F.expr(f"conv_id div {_RUN}").alias("run"))
        .agg(F.min("conv_id").alias("first"), F.count("*").alias("members"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .withColumn("ids", F.array_join(F.transform("ids", lambda i: i.cast("string")), ","))
    )
    schema = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, least, count, digest = None, 0, 0, None
        for batch in batches:
            done = []
            for path, first, members, ids in _rows(batch):
                if path == at:
                    digest.update(b",")
                else:
                    if at is not None:
                        done.append((at, least, count, digest.hexdigest()))
                    at, least, count, digest = path, first, 0, hashlib.sha256()
                digest.update(ids.encode())
                count += members
            yield _batch(done, schema)
        yield _batch([] if at is None else [(at, least, count, digest.hexdigest())], schema)

    sorted_runs = runs.repartition("path").sortWithinPartitions("path", "run")
    return sorted_runs.select("path", "first", "members", "ids").mapInArrow(fold, _SEQUENCE)


def _beginning(path: str, depth: Column | str) -> Column:
    """The first ``depth`` turns of a path."""
    return F.substring(path, F.lit(1), (F.col(depth) if isinstance(depth, str) else depth) * _NAME)


def _turns(path: str) -> Column:
    return F.expr(f"int(octet_length({path}) div {_NAME})")


@F.pandas_udf(IntegerType())
def _shared_turns(first: pd.Series, last: pd.Series) -> pd.Series:
    """How many turns two paths begin with alike; of a sorted container's first and last path, what all of it shares."""
    return pd.Series([len(os.path.commonprefix(pair)) // _NAME for pair in zip(first, last)], dtype="int32")


def _contained(sequences: DataFrame, container_bytes: int) -> DataFrame:
    """Each path with the depth of the head above it, bursting containers until none is too large.

    A path that ends above its container's heads has a ``depth`` beyond its own length.
    """
    settled, moving = [], sequences.withColumn("depth", F.lit(0))
    while True:
        headed = moving.withColumn("head", _beginning("path", "depth"))
        full = (
            headed.where(_turns("path") >= F.col("depth"))
            .groupBy("head")
            .agg(F.sum(F.octet_length("path")).alias("bytes"), F.min("path").alias("first"), F.max("path").alias("last"))
            .where((F.col("bytes") > container_bytes) & (F.col("first") < F.col("last")))
            .select("head", (_shared_turns("first", "last") + 1).alias("deeper"))
            .checkpoint()
        )
        if full.isEmpty():
            settled.append(moving)
            break
        burst = headed.join(full, "head", "left").drop("head").checkpoint()
        settled.append(burst.where("deeper IS NULL").drop("deeper"))
        moving = burst.where("deeper IS NOT NULL").withColumn("depth", F.col("deeper")).drop("deeper")
    together = settled[0]
    for more in settled[1:]:
        together = together.unionByName(more)
    return together


class _Node:
    """A node that is still open while its container is swept."""

    __slots__ = ("conv_id", "n_convs", "ends", "children", "leaves", "saved")

    def __init__(self) -> None:
        self.conv_id, self.n_convs, self.ends, self.children, self.leaves, self.saved = None, 0, _NOBODY, [], 0, 0

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def sweep(paths: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes at and below the heads, from sorted paths: node columns, then its path if it is a head, else null.

    ``paths`` holds ``head's depth, path, conv_id, n_convs, ends_sha256``. A node waits for its parent to close, as only
    then the parent's smallest conversation is known.
    """
    opened: list[_Node] = []
    before, top = b"", 0

    def close() -> Iterator[tuple]:
        node, depth = opened.pop(), top + len(opened)
        if depth:
            node.saved += (node.n_convs - 1) * int.from_bytes(before[depth * _NAME - 8 : depth * _NAME])
        node.leaves = node.leaves or 1
        for child in node.children:
            yield (*child[:2], node.conv_id, *child[2:], None)
        row = (node.conv_id, depth, node.n_convs, len(node.children), node.leaves, node.saved, node.ends)
        if opened:
            parent = opened[-1]
            parent.add(node.conv_id, node.n_convs)
            parent.children.append(row)
            parent.leaves += node.leaves
            parent.saved += node.saved
        else:
            yield (*row[:2], None, *row[2:], before[: depth * _NAME])

    for head, path, conv_id, n_convs, ends in paths:
        same = opened and head == top and path.startswith(before[: head * _NAME])
        shared = len(os.path.commonprefix([before, path])) // _NAME if same else head - 1
        while opened and (not same or top + len(opened) - 1 > shared):
            yield from close()
        before, top = path, head
        while top + len(opened) <= len(path) // _NAME:
            opened.append(_Node())
        opened[-1].add(conv_id, n_convs)
        opened[-1].ends = ends
    while opened:
        yield from close()


def _swept(contained: DataFrame) -> DataFrame:
    schema = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in _COLUMNS] + [("path", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for node in sweep(row for batch in batches for row in _rows(batch)):
            ready.append(node)
            if len(ready) == 10_000:
                yield _batch(ready, schema)
                ready = []
        yield _batch(ready, schema)

    return (
        contained.select("depth", "path", "conv_id", "n_convs", "ends_sha256")
        .repartition(_beginning("path", "depth"))
        .sortWithinPartitions("path")
        .mapInArrow(run, f"{_NODE}, path binary")
    )


def prefix_trie(turns: DataFrame, container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` needs ``conv_id`` and ``position`` (whole numbers), ``role`` and ``text``; other columns are ignored. A
    conversation's turns are ordered by ``position``, then by hash. A null role or text is an empty one. A row without
    ``position`` adds no turn, but makes sure that its conversation is there, even if it has none. Rows without ``conv_id``
    belong to no conversation and are left out. Without conversations there are no nodes, not even the root.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns), ``parent_conv_id`` (its parent's ``conv_id``, null
    for the root), ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (childless nodes in the subtree,
    itself included), ``saved_tokens`` (bytes that need no second reading: over the subtree, ``n_convs - 1`` times the bytes
    of the node's last text) and ``ends_sha256`` (digest of the ids that end here, ascending and joined by commas).

    A task holds one conversation's turn names (24 bytes a turn, never the texts) or one container of ``container_bytes``.
    """
    shared_folder(turns.sparkSession)
    contained = _contained(_sequences(turns).checkpoint(), container_bytes).withColumn("turns", _turns("path"))
    swept = _swept(contained.where("turns >= depth")).checkpoint()
    tops = swept.where("path IS NOT NULL AND depth > 0")
    figures = ["conv_id", "n_convs", "n_leaves", "saved_tokens", "ends_sha256"]

    # Every container, and every path that ended above one, counts for all heads on its way.
    passing = tops.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("depth") - 1))).withColumn("ends_sha256", F.lit(None))
    ended = (
        contained.where("turns < depth")
        .withColumns({"n_leaves": F.lit(0), "saved_tokens": F.lit(0)})
        .withColumn("at", F.explode(F.sequence(F.lit(0), "turns")))
        .withColumn("ends_sha256", F.when(F.col("at") == F.col("turns"), F.col("ends_sha256")))
    )
    heads = (
        passing.select(_beginning("path", "at").alias("path"), *figures)
        .unionByName(ended.select(_beginning("path", "at").alias("path"), *figures))
        .groupBy("path")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("below"),
            F.coalesce(F.max("ends_sha256"), F.lit(_NOBODY)).alias("ends_sha256"),
        )
        .withColumn("depth", _turns("path").cast("long"))
        .checkpoint()
    )
    last_text = F.coalesce(F.conv(F.hex(F.substring("path", -8, 8)), 16, 10).cast("long"), F.lit(0))
    above = F.explode(F.sequence(F.lit(0), "depth"))
    saved = (
        heads.select("path", above.alias("at"), ((F.col("n_convs") - 1) * last_text).alias("own"))
        .groupBy(_beginning("path", "at").alias("path"))
        .agg(F.sum("own").alias("own"))
    )
    parent = _beginning("path", F.col("depth") - 1).alias("parent")
    children = heads.where("depth > 0").select(parent).unionByName(tops.select(parent)).groupBy("parent").agg(F.count("*").alias("n_children"))
    parents = heads.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = (
        heads.join(saved, "path")
        .join(children.withColumnRenamed("parent", "path"), "path")
        .withColumn("saved_tokens", F.col("below") + F.col("own"))
        .withColumn("parent", F.when(F.col("depth") > 0, parent))
        .join(parents, "parent", "left")
    )
    joined = tops.drop("parent_conv_id").withColumn("parent", parent).join(parents, "parent")
    inner = swept.where("path IS NULL OR depth = 0")
    return inner.select(*_COLUMNS).unionByName(joined.select(*_COLUMNS)).unionByName(upper.select(*_COLUMNS))
