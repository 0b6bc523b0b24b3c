"""SimHash near-duplicates: 64-bit fingerprints of texts, linked where they differ in few bits.

Fingerprints within ``distance`` bits are found exactly, by vantage-point trees. A tree splits its fingerprints by their
Hamming distance to a vantage point; by the triangle inequality a close pair can only be parted by a split if both lie
near its boundary, so those on the far side within the radius are also sent to the near side.

Over all 64 bits most fingerprints of unlike texts lie near every boundary, and trees would hardly prune. So the bits are
cut into three parts, each with trees of its own: of ``d`` differing bits, some part has at most ``d // 3``, and within a
part that radius is small against the spread of distances. Every link is still tested on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.llm.components import connected_components
from surveylake.llm.text_bytes import batch_texts
from surveylake.sources.storage import shared_folder

#: The parts that fingerprints are cut into.
PARTS = tuple(np.uint64(bits) for bits in (0x3FFFFF, 0x7FFFFC00000, 0xFFFFF80000000000))

#: Fingerprints that the shards' vantage points and boundaries are chosen from, at most.
SAMPLE = 20_000

#: Fingerprints in a shard, as planned, and in a leaf within a shard, whose pairs are compared.
SHARD_SIZE, LEAF_SIZE = 30_000, 512


def fingerprint(text: bytes, words_per_shingle: int = 4, seed: int = 42, block: int = 1 << 16) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the XXH64 hashes of its shingles.

    Words are what stands between ASCII white space, with A-Z in lower case; shingles are joined by single spaces and
    count as often as they occur. A shorter text is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), block):
        pairs = zip(starts[at : at + block], ends[at : at + block])
        hashes = np.array([digest(joined[start:end], seed) for start, end in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column | str, words_per_shingle: int = 4) -> Column:
    """The fingerprint of a text column as a signed long; null is a text without words."""

    @F.arrow_udf(T.LongType())
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint(each.tobytes(), words_per_shingle) for each in batch_texts(texts)]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


class VantageTree:
    """Splits fingerprints into overlapping shards; every pair within ``radius`` on the ``part`` bits shares one."""

    def __init__(self, sample: np.ndarray, part: np.uint64, radius: int, shards: int):
        self.part, self.radius = part, radius
        self.splits: list[tuple[np.uint64, int, int, int]] = []  # vantage point, boundary, near child, far child
        self.shards = 0
        self.root = self._grow(np.unique(sample & part), shards)

    def _grow(self, points: np.ndarray, shards: int) -> int:
        """A node over the sampled points: the number of a split, or of a shard as its complement."""
        split = choose_split(points, self.radius) if shards > 1 else None
        if split is None:
            self.shards += 1
            return -self.shards
        vantage, boundary = split
        away = np.bitwise_count(points ^ vantage)
        self.splits.append((vantage, boundary, 0, 0))
        at = len(self.splits) - 1
        near = self._grow(points[away <= boundary], shards // 2)
        far = self._grow(points[away > boundary], shards - shards // 2)
        self.splits[at] = (vantage, boundary, near, far)
        return at

    def place(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the positions of the points that belong to it or lie within reach of its boundary."""
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, here = waiting.pop()
            if node < 0:
                yield -node - 1, here
                continue
            vantage, boundary, near, far = self.splits[node]
            away = np.bitwise_count((points[here] & self.part) ^ vantage)
            waiting += [(near, here[away <= boundary + self.radius]), (far, here[away > boundary])]


def choose_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point among the points, and the boundary that halves them best; None if none parts them."""
    best = None
    for vantage in points[:: max(1, len(points) // 4)][:4]:
        sizes = np.bincount(np.bitwise_count(points ^ vantage), minlength=65).cumsum()
        near = np.concatenate([sizes[radius:], np.full(radius, sizes[-1])])
        larger = np.maximum(near, sizes[-1] - sizes)
        boundary = int(larger.argmin())
        if larger[boundary] < 0.9 * len(points) and (best is None or larger[boundary] < best[0]):
            best = larger[boundary], vantage, boundary
    return best and (best[1], best[2])


def close_links(points: np.ndarray, part: np.uint64, radius: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same distinct fingerprints as all pairs within ``distance`` (and ``radius`` on the part) do."""
    waiting = [points]
    while waiting:
        points = waiting.pop()
        if len(points) <= LEAF_SIZE:
            yield from _leaf_links(points, distance)
            continue
        split = choose_split(points & part, radius)
        if split is None:
            yield from _crowd_links(points, distance)
            continue
        away = np.bitwise_count((points & part) ^ split[0])
        waiting += [points[away <= split[1] + radius], points[away > split[1]]]


def _leaf_links(points: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from each point of a few to the smallest point of its component."""
    one, other = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= distance)
    if len(one) == len(points):
        return
    label = np.arange(len(points))
    while True:
        lower = label.copy()
        np.minimum.at(lower, one, label[other])
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    linked = label != np.arange(len(points))
    yield points[linked], points[label[linked]]


def _crowd_links(points: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of many points that no vantage point parts, such as the near copies of one text.

    All points around a centre are linked to it and need no comparison among themselves. Only points within twice the
    distance can be linked to them; each of those is compared until its first link. Then the crowd around the centre is
    done with.
    """
    while len(points):
        away = np.bitwise_count(points ^ points[0])
        crowd, rim = points[away <= distance], points[(away > distance) & (away <= 2 * distance)]
        yield crowd[1:], np.full(len(crowd) - 1, points[0])
        for start in range(0, len(crowd), 64):
            if not len(rim):
                break
            close = np.bitwise_count(rim[:, None] ^ crowd[None, start : start + 64]) <= distance
            found = close.any(1)
            yield rim[found], np.full(found.sum(), points[0])
            rim = rim[~found]
        points = points[away > distance]


def fingerprint_links(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``one, other`` whose components are those of all pairs of fingerprints within ``distance`` bits.

    ``fingerprints`` has one column of distinct longs. The driver sees ``SAMPLE`` of them, to choose the shards' vantage
    points; which are chosen changes the work, never the links' components.
    """
    spark = fingerprints.sparkSession
    (name,) = fingerprints.columns
    count = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64(name)).limit(SAMPLE).toPandas()[name].to_numpy(np.int64).view(np.uint64)
    radius, shards = distance // len(PARTS), max(1, count // SHARD_SIZE)
    trees = spark.sparkContext.broadcast([VantageTree(sample, part, radius, shards) for part in PARTS])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for part, tree in enumerate(trees.value):
                for shard, here in tree.place(points):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(here), part, np.int32)),
                            pa.array(np.full(len(here), shard, np.int32)),
                            pa.array(points[here].view(np.int64)),
                        ],
                        ["part", "shard", "point"],
                    )

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["point"].to_numpy(np.int64).view(np.uint64))
        found = [*close_links(points, PARTS[shard["part"].iat[0]], radius, distance)]
        one, other = (np.concatenate([np.empty(0, np.uint64), *(f[side] for f in found)]).view(np.int64) for side in (0, 1))
        return pd.DataFrame({"one": one, "other": other}).drop_duplicates()

    return (
        fingerprints.mapInArrow(place, "part int, shard int, point long")
        .groupBy("part", "shard")
        .applyInPandas(link, "one long, other long")
        .distinct()
    )


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", distance: int = 4) -> DataFrame:
    """The group of near-duplicates of each row: ``key``, its ``fingerprint`` and ``component_id``.

    Rows belong together if a chain of fingerprints, each within ``distance`` bits of the next, joins them; the group is
    named by its smallest key (nulls don't name one). Equal texts, empty and null ones included, always belong together.
    Rows with the same key stay separate rows.
    """
    shared_folder(documents.sparkSession)
    marked = documents.select(key, fingerprint_column(text).alias("fingerprint")).checkpoint()
    smallest = marked.groupBy("fingerprint").agg(F.min(key).alias("smallest")).checkpoint()
    groups = connected_components(fingerprint_links(smallest.select("fingerprint"), distance))
    named = smallest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = named.join(names, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(key, "fingerprint", "component_id")
