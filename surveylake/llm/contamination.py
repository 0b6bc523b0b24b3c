"""Benchmark decontamination by winnowing.

Both sides are cut into windows of ten words, and each window is named by the smallest hash of its five-word runs, its
fingerprint. Windows that hold the same words have the same fingerprint wherever they stand, so joining the fingerprints
of training texts and benchmark items misses no shared window. A hit is then extended: the whole window must agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.llm.text_bytes import BYTE_VALUES, batch_texts, inverse_powers, mix, powers, window_hashes

#: Words in a window, and in the runs whose smallest hash is its fingerprint.
WINDOW, RUN = 10, 5

#: Bits of the filter that spares the join fingerprints which no item has: 1 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 23

#: The value of each byte in a word; zero for bytes between words. A-Z count as a-z.
_WORD_VALUES = np.where(
    [chr(b).isdigit() or chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)],
    BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]],
    np.uint64(0),
)

_WINDOWS = T.ArrayType(
    T.StructType(
        [
            T.StructField("print", T.LongType()),
            T.StructField("window", T.LongType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("words", T.IntegerType()),
        ]
    )
)
_MARKED = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("digest", T.LongType()), T.StructField("windows", _WINDOWS)]
)


def word_hashes(text: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word: each longest run of ASCII letters and digits and of bytes from 0x80."""
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        values = _WORD_VALUES[text[at : at + block]]
        if at + block < len(text):  # a word that may go on belongs to the next block
            gaps = np.flatnonzero(values == 0)
            if not len(gaps):
                block *= 2
                continue
            values = values[: gaps[-1] + 1]
        at += len(values)
        edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
        found.append(mix((sums[edges[1::2]] - sums[edges[::2]]) * inverse_powers(len(values) + 1)[edges[::2]]))
    return np.concatenate(found)


def smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count, length = len(values) - width + 1, 1
    while length * 2 <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[:count], values[width - length : width - length + count])


def windows_of(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and full hash of each window of ``width`` words; one shorter than usual is its own fingerprint."""
    if len(words) < width or not width:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    full = window_hashes(words, width)
    return (smallest_of(window_hashes(words, RUN), WINDOW - RUN + 1) if width == WINDOW else full), full


def _marked(cut: Callable[[np.ndarray], Iterator[tuple]]) -> Callable:
    """A column function from texts to their number of words, a digest, and the windows that ``cut`` gives of the words."""

    @F.arrow_udf(_MARKED)
    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, digests, sizes, columns = [], [], [0], [[], [], [], []]
            for text in batch_texts(texts):
                words = word_hashes(text)
                counts.append(len(words))
                digests.append(int(np.bitwise_xor.reduce(mix(words + np.arange(len(words), dtype=np.uint64)))))
                size = 0
                for prints, full, starts, width in cut(words):
                    size += len(starts)
                    for column, values in zip(columns, (prints, full, starts, np.full(len(starts), width))):
                        column.append(values)
                sizes.append(size)
            prints, full, starts, widths = (np.concatenate([np.empty(0, np.uint64), *c]).astype(np.uint64) for c in columns)
            windows = pa.StructArray.from_arrays(
                [
                    pa.array(prints.view(np.int64)),
                    pa.array(full.view(np.int64)),
                    pa.array(starts.astype(np.int32)),
                    pa.array(widths.astype(np.int32)),
                ],
                ["print", "window", "start", "words"],
            )
            yield pa.StructArray.from_arrays(
                [
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), windows),
                ],
                ["n_words", "digest", "windows"],
            )

    return mark


def _item_windows(words: np.ndarray) -> Iterator[tuple]:
    """All windows of a benchmark item; one of fewer than ten words is a single window."""
    width = min(WINDOW, len(words))
    prints, full = windows_of(words, width)
    yield prints, full, np.arange(len(full)), width


def find_contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", least_words: int = 1) -> DataFrame:
    """How far each document repeats benchmark items.

    ``documents`` needs ``key`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are ignored. An
    item's windows are its runs of ten words, or all its words if it has fewer; items under ``least_words`` have none.
    Returns per document ``key``, ``n_words``, ``n_hit`` (words inside an occurrence of some window) and ``items`` (the ids
    of the items with such windows, as sorted strings; an item without id is found but not listed). Null and empty texts
    have no words; rows equal in key and words are one document.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", _marked(_item_windows)("text").alias("marked")).select(
        F.col("item_id").cast("string").alias("item_id"), F.inline("marked.windows")
    ).where(F.col("words") >= least_words)
    known = items.groupBy("print", "window", "words").agg(F.collect_set("item_id").alias("items"))
    widths = sorted(row["words"] for row in items.select("words").distinct().collect())  # ten values at most
    in_filter = _fingerprint_filter(items)
    shared = spark.sparkContext.broadcast(in_filter)

    def candidates(words: np.ndarray) -> Iterator[tuple]:
        for width in widths:
            prints, full = windows_of(words, width)
            slots = prints % np.uint64(FILTER_BITS)
            here = np.flatnonzero(shared.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
            yield prints[here], full[here], here, width

    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("words")).alias("end")))
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["reach"], s["start"]))).alias("hit"),
            F.greatest(a["reach"], s["end"]).alias("reach"),
        ),
        lambda a: a["hit"].cast("long"),
    )
    return (
        documents.select(F.col(key).alias("key"), _marked(candidates)("text").alias("marked"))
        .select("key", "marked.n_words", "marked.digest", F.inline_outer("marked.windows"))
        .join(known, ["print", "window", "words"], "left")
        .groupBy("key", "n_words", "digest")
        .agg(F.collect_set(span).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            F.col("key").alias(key),
            "n_words",
            covered.alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def _fingerprint_filter(items: DataFrame) -> np.ndarray:
    """A bit for the fingerprints of the items, as bytes; the driver receives ``FILTER_BITS / 32`` rows at most."""
    rows = (
        items.select(F.pmod("print", F.lit(FILTER_BITS)).alias("slot"))
        .selectExpr("int(slot div 32) AS word", "shiftleft(1L, int(slot % 32)) AS bit")
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    words = np.zeros(FILTER_BITS // 32, "<u4")
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return words.view(np.uint8)
