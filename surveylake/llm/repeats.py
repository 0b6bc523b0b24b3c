"""Removal of passages that an earlier document already holds, by sorting suffixes on their first 50 bytes.

Suffixes that begin alike must meet in one task. Each 50-byte string is therefore anchored at the smallest hash of its
12-byte runs, which depends on nothing but its own bytes, and is dealt out by that anchor. Neighbouring suffixes mostly
share an anchor, so a document travels as a few overlapping stretches rather than as a string for each byte. In a task the
suffixes are sorted by a 64-bit name of their first 50 bytes, then by document, and neighbours are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.llm.contamination import smallest_of
from surveylake.llm.text_bytes import BYTE_VALUES, batch_texts, inverse_powers, mix, powers, window_hashes

#: Bytes that must repeat, and in the runs that anchor them.
LENGTH, ANCHOR = 50, 12

#: Bytes of text for each shard, as planned; a task holds some thirty times as much while it sorts one.
SHARD_BYTES = 3 << 20

#: Bytes of text that a task cuts into stretches at a time.
_SLICE_BYTES = 10 << 20

#: Suffixes named at a time.
_BLOCK = 1 << 19

_STRETCH = np.dtype([("doc", "<i8"), ("start", "<i4"), ("size", "<i4")])


def cut_stretches(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts a text where the anchor of its 50-byte strings changes: start, size, anchor and full hash of each stretch.

    Stretches overlap by 49 bytes, so each 50-byte string lies whole in exactly one.
    """
    if len(text) < LENGTH:
        return (*(np.empty(0, np.int64) for _ in range(2)), *(np.empty(0, np.uint64) for _ in range(2)))
    values = BYTE_VALUES[text]
    anchors = smallest_of(window_hashes(values, ANCHOR), LENGTH - ANCHOR + 1)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    ends = np.concatenate([starts[1:], [len(anchors)]]) + LENGTH - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
    return starts, ends - starts, anchors[starts], mix((sums[ends] - sums[starts]) * inverse_powers(len(values))[starts])


def _gather(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the stretches, one after the other."""
    ends = np.cumsum(sizes)
    return text[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _equal_pairs(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of places where a value of ``wanted`` equals one of ``known``, which is sorted."""
    first = np.searchsorted(known, wanted)
    counts = np.searchsorted(known, wanted, "right") - first
    places = np.arange(counts.sum()) + np.repeat(first + counts - np.cumsum(counts), counts)
    return np.repeat(np.arange(len(wanted)), counts), places


def repeated_spans(stretches: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What repeats a smaller document among stretches whose bytes stand in ``text``: the stretch's place, start and end."""
    order = np.argsort(stretches["doc"], kind="stable")
    sizes = stretches["size"].astype(np.int64)
    text = _gather(text, (np.cumsum(sizes) - sizes)[order], sizes[order])
    stretches, sizes = stretches[order], sizes[order]
    counts = sizes - LENGTH + 1  # suffixes with 50 bytes, of each stretch
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(sizes - counts) - (sizes - counts), counts)
    # In blocks, as the steps of a hash take many times the text's size; only places where a suffix starts are named.
    names = np.empty(len(at), np.uint64)
    for start in range(0, len(text) - LENGTH + 1, _BLOCK):
        values = BYTE_VALUES[text[start : start + _BLOCK + LENGTH - 1]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
        here = slice(*np.searchsorted(at, [start, start + _BLOCK]))
        places = at[here] - start
        names[here] = mix((sums[places + LENGTH] - sums[places]) * inverse_powers(len(values))[places])
    by_name = np.argsort(names)
    names = names[by_name]
    again = names[1:] == names[:-1]
    shared = np.append(again, False) | np.append(False, again)  # most strings stand alone and need no further look
    by_name, names = by_name[shared], names[shared]
    if not len(names):
        return (np.empty(0, np.int64),) * 3
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    # Suffixes stand in the order of their documents, so the first of equal names belongs to the smallest document.
    leader = np.repeat(np.minimum.reduceat(by_name, first), np.diff(np.append(first, len(names))))
    doc = stretches["doc"]
    repeats = doc[owner[by_name]] > doc[owner[leader]]
    here, there = by_name[repeats], leader[repeats]
    same = np.ones(len(here), bool)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # the eight bytes from each place on
    for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        same &= words[at[here] + step] == words[at[there] + step]
    here = np.sort(here[same])
    if not len(here):
        return (np.empty(0, np.int64),) * 3
    opens = np.concatenate([[True], (np.diff(here) > 1) | (owner[here[1:]] != owner[here[:-1]])])
    begin, end = here[opens], here[np.append(opens[1:], True)]
    start = stretches["start"][owner[begin]] + at[begin] - (np.cumsum(sizes) - sizes)[owner[begin]]
    return order[owner[begin]], start, start + end - begin + LENGTH


def _pack(stretches: np.ndarray, text: np.ndarray) -> bytes:
    # Columns apart, so that like values stand together for the compressor.
    head = b"".join(stretches[name].tobytes() for name in _STRETCH.names)
    return zstandard.ZstdCompressor(level=9).compress(head + text.tobytes())


def _unpack(data: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    stretches = np.empty(count, _STRETCH)
    stretches["doc"] = data[: 8 * count].view("<i8")
    stretches["start"] = data[8 * count : 12 * count].view("<i4")
    stretches["size"] = data[12 * count : 16 * count].view("<i4")
    return stretches, data[16 * count :]


def _slices(batch: pa.RecordBatch) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Documents with an id, as many at a time as fit a slice."""
    here, size = [], 0
    for key, text in zip(batch.column(0), batch_texts(batch.column(1))):
        if key.is_valid:
            here.append((key.as_py(), text))
            size += len(text)
        if size >= _SLICE_BYTES:
            yield here
            here, size = [], 0
    if here:
        yield here


def find_repeats(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The spans ``key, start, end`` (bytes) covered by 50-byte strings that also start in a row with a smaller key.

    Spans of one document may touch or overlap. Rows without a key or text neither repeat nor are repeated.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in _slices(batch):
                cuts = [cut_stretches(text) for _, text in docs]
                starts, sizes, anchors, hashes = (np.concatenate([c[i] for c in cuts]) for i in range(4))
                counts = [len(c[0]) for c in cuts]
                stretches = np.empty(len(starts), _STRETCH)
                stretches["doc"] = np.repeat(np.array([doc for doc, _ in docs], np.int64), counts)
                stretches["start"], stretches["size"] = starts, sizes
                text = np.concatenate([t for _, t in docs])
                offsets = np.cumsum([0, *(len(t) for _, t in docs[:-1])])
                places = starts + np.repeat(offsets, counts)
                # Of equal stretches only the first of the smallest document has to travel. Those of other documents are known
                # to repeat it; further copies in its own document share its fate, so their starts travel with it.
                order = np.lexsort((stretches["doc"], hashes))
                fresh = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]) if len(order) else np.empty(0, bool)
                leader = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]] if len(order) else order
                own = stretches["doc"][order] == stretches["doc"][leader]
                known = order[~own]
                copies, copied = order[own & ~fresh], leader[own & ~fresh]
                by_copied = np.argsort(copied, kind="stable")
                copies, copied = copies[by_copied], copied[by_copied]
                rows = [(int(hashes[0] % np.uint64(shards)), True, known, text[:0], b"")] if len(known) else []
                sent = order[fresh]
                shard = (mix(anchors[sent]) % np.uint64(shards)).astype(np.int64)
                by_shard = np.argsort(shard, kind="stable")
                sent, shard = sent[by_shard], shard[by_shard]
                for chosen in np.split(sent, np.flatnonzero(np.diff(shard)) + 1) if len(sent) else ():
                    chosen = np.sort(chosen)
                    number = int(mix(anchors[chosen[:1]])[0] % np.uint64(shards))
                    place, copy = _equal_pairs(chosen, copied)
                    again = np.stack([place, stretches["start"][copies[copy]]]).astype("<i4").tobytes()
                    rows.append((number, False, chosen, _gather(text, places[chosen], sizes[chosen]), again))
                for number, repeated, chosen, content, again in rows:
                    data = _pack(stretches[chosen], content)
                    yield pa.RecordBatch.from_pylist(
                        [{"shard": number, "known": repeated, "count": len(chosen), "data": data, "copies": again}], dealt
                    )

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        for known, rows in shard.groupby("known"):
            parts = [_unpack(data, count) for data, count in zip(rows["data"], rows["count"])]
            stretches, text = (np.concatenate([part[i] for part in parts]) for i in range(2))
            if known:
                found.append((stretches["doc"], stretches["start"], stretches["start"] + stretches["size"]))
            else:
                place, start, end = repeated_spans(stretches, text)
                found.append((stretches["doc"][place], start, end))
                copies = [np.frombuffer(data, "<i4").reshape(2, -1).astype(np.int64) for data in rows["copies"]]
                before = np.cumsum(rows["count"]) - rows["count"]
                copied = np.concatenate([copy[0] + count for copy, count in zip(copies, before)])
                span, copy = _equal_pairs(place, copied)
                moved = np.concatenate([copy[1] for copy in copies])[copy] - stretches["start"][place[span]]
                found.append((stretches["doc"][place[span]], start[span] + moved, end[span] + moved))
        doc, start, end = (np.concatenate([f[i] for f in found]) for i in range(3))
        return pd.DataFrame({"doc": doc, "start": start, "end": end})

    dealt = pa.schema(
        [("shard", pa.int64()), ("known", pa.bool_()), ("count", pa.int64()), ("data", pa.binary()), ("copies", pa.binary())]
    )
    return (
        documents.select(F.col(key).cast("long"), "text")
        .where(F.octet_length("text") >= LENGTH)
        .mapInArrow(deal, "shard long, known boolean, count long, data binary, copies binary")
        .groupBy("shard")
        .applyInPandas(compare, "doc long, start long, end long")
        .withColumnRenamed("doc", key)
    )


_KEPT = T.StructType(
    [
        T.StructField("kept", T.BinaryType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
    ]
)


@F.arrow_udf(T.BinaryType())
def _packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    compressor = zstandard.ZstdCompressor(level=9)
    for texts in batches:
        yield pa.array((compressor.compress(text.tobytes()) for text in batch_texts(texts)), pa.binary())


@F.arrow_udf(_KEPT)
def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    unpacker = zstandard.ZstdDecompressor()
    for texts, spans in batches:
        rows = []
        for packed, removed in zip(batch_texts(texts), spans):
            text = np.frombuffer(unpacker.decompress(packed), np.uint8)
            kept, at, count, gone = [], 0, 0, 0
            for span in removed.as_py() or ():
                start, end = min(span["start"], len(text)), min(span["end"], len(text))
                if start > at or not count:
                    kept.append(text[at:start].tobytes())
                    count += end > start
                    at = start
                gone += max(0, end - at)
                at = max(at, end)
            rows.append({"kept": b"".join([*kept, text[at:].tobytes()]), "n_removed": gone, "n_spans": count})
        yield pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document without what :func:`find_repeats` finds: ``key, n_bytes, kept, n_removed, n_spans``.

    ``kept`` holds the remaining bytes, which may begin or end inside a character. Keys should be unique: rows that share
    one lose each other's spans as well.
    """
    spans = (
        find_repeats(documents, key).groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        documents.select(key, size.alias("n_bytes"), _packed("text").alias("text"))  # packed, as the join moves all texts
        .join(spans, key, "left")
        .select(key, "n_bytes", _without("text", "spans").alias("k"))
        .select(key, "n_bytes", "k.*")
    )
