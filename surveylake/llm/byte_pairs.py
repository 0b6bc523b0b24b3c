"""Byte-level BPE: encode texts into token ids by a table of merge ranks, and decode ids back into bytes.

A pre-token (one match of the split pattern) is merged with a rank queue: each merge rank has a bucket of positions, and
a two-level bitmap of the filled buckets gives the lowest rank by find-first-set. The tokens are a linked list over the
pre-token's bytes, so a merge costs the same in a word as in a megabyte without a space. Positions whose pair has changed
since they were queued are skipped when they come up.

The new words of a batch of texts share one queue: a bucket then holds positions in many words, which are merged together.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into pre-tokens: contractions, words, numbers, other signs (each with a space before), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bits in one word of the lower bitmap; the upper bitmap has a bit for each word.
_LEAF_BITS = 256

#: Words, and as many pre-tokens, in one filling of a Python worker's memory of encoded strings (some 20 MB).
REMEMBERED = 100_000

#: Longest word worth remembering, in characters, and longest pre-token that shares a queue, in bytes.
_LONGEST_REMEMBERED = 64

#: Bytes of pre-tokens that share a queue, and how few are better merged one by one.
_SHARED_BYTES, _FEW_BYTES = 2 << 20, 100_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class BytePairEncoder:
    """Encodes and decodes by one table of merge ranks, whose ranks are the token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(pattern).findall
        # A space before a visible character always opens a pre-token of the pattern, whatever stands before it.
        self._words = re.compile(r" (?=\S)").split if pattern == SPLIT_PATTERN else lambda text: [text]
        self._known_words = _Remembered(self._encode_word)
        self._known_pieces = _Remembered(lambda piece: self._ids(piece.encode()))
        self._pairs: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        self._fresh: dict[bytes, bytes] = {}
        self._places = [(rank // _LEAF_BITS, 1 << rank % _LEAF_BITS) for rank in range(max(ranks.values()) + 1)]

    def merge(self, piece: bytes) -> list[int]:
        """The token ids of one pre-token: always the lowest rank first, the leftmost of equal ranks first."""
        get, places, size = self.ranks.get, self._places, len(piece)
        if (whole := get(piece)) is not None:
            return [whole]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # The rank of the pair that starts at each position, while it can be merged.
        queued = [get(piece[at : at + 2]) for at in range(size - 1)]
        queued.append(None)
        buckets: dict[int, list[int]] = {}
        leaves: dict[int, int] = {}
        summary = 0

        for at, rank in enumerate(queued):
            if rank in buckets:
                buckets[rank].append(at)
            elif rank is not None:
                buckets[rank] = [at]
                leaf, bit = places[rank]
                leaves[leaf] = leaves.get(leaf, 0) | bit
                summary |= 1 << leaf
        while summary:
            leaf = (summary & -summary).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf * _LEAF_BITS + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket) if len(bucket) > 1 else bucket.pop()
            if not bucket:
                del buckets[rank]
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            if queued[at] != rank:
                continue
            joined = after[at]
            after[at] = end = after[joined]
            queued[joined] = None
            pairs = []
            if end < size:
                before[end] = at
                pairs.append((at, after[end]))
            else:
                queued[at] = None
            if at:
                pairs.append((before[at], end))
            for start, stop in pairs:
                queued[start] = rank = get(piece[start:stop])
                if rank in buckets:
                    heappush(buckets[rank], start)
                elif rank is not None:
                    buckets[rank] = [start]
                    leaf, bit = places[rank]
                    leaves[leaf] = leaves.get(leaf, 0) | bit
                    summary |= 1 << leaf
        ids, at = [], 0
        while at < size:
            ids.append(get(piece[at : after[at]]))
            at = after[at]
        return ids

    def _pair_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of tokens that merge, as sorted numbers, their merge ranks, and the ranks of all pairs of bytes."""
        if self._pairs is None:
            get, none = self.ranks.get, len(self._places)
            merged = {}
            for token, rank in self.ranks.items():
                for cut in range(1, len(token)):
                    left, right = get(token[:cut]), get(token[cut:])
                    if left is not None and right is not None:
                        merged[left * (none + 1) + right] = rank
            keys = np.array(sorted(merged), np.int64)
            byte_pairs = [[get(bytes([a, b]), none) for b in range(256)] for a in range(256)]
            self._pairs = keys, np.array([merged[key] for key in keys.tolist()], np.int32), np.array(byte_pairs, np.int32)
        return self._pairs

    def merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of many short pre-tokens, as :meth:`merge` gives them, from one rank queue over all of them."""
        keys, merged, byte_pairs = self._pair_table()
        none = np.int32(len(self._places))  # the rank of pairs that don't merge, and the token between two pieces
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        between = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        token = np.array([self.ranks.get(bytes([b]), none) for b in range(256)], np.int32)[data]
        token[between] = none
        owner = np.zeros(len(data), np.int32)
        owner[between] = 1
        owner = np.cumsum(owner, dtype=np.int32)
        after, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
        queued = np.append(byte_pairs[data[:-1], data[1:]], none)
        queued[between] = queued[between[1:] - 1] = none

        buckets: dict[int, list[np.ndarray]] = {}
        leaves: dict[int, int] = {}
        summary = 0

        def push(at: np.ndarray, ranks: np.ndarray) -> None:
            """Queues positions, given in order of rank and place, in the buckets of their ranks."""
            nonlocal summary
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for rank, start, stop in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
                if rank in buckets:
                    buckets[rank].append(at[start:stop])
                    continue
                buckets[rank] = [at[start:stop]]
                leaf, bit = self._places[rank]
                leaves[leaf] = leaves.get(leaf, 0) | bit
                summary |= 1 << leaf

        at = np.flatnonzero(queued != none).astype(np.int32)
        at = at[np.argsort(queued[at], kind="stable")]
        if len(at):
            push(at, queued[at])
        while summary:
            leaf = (summary & -summary).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf * _LEAF_BITS + (bits & -bits).bit_length() - 1
            leaves[leaf] = bits = bits & (bits - 1)
            if not bits:
                summary &= summary - 1
            bucket = buckets.pop(rank)
            at = bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))
            at = at[queued[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:  # in each piece the leftmost first; its neighbours may merge before the next one's turn
                own = owner[at]
                again = np.append(False, own[1:] == own[:-1])
                if again.any():
                    later, at = at[again], at[~again]
                    push(later, np.full(len(later), rank))
            joined = after[at]
            end = after[joined]
            token[at], after[at], before[end] = rank, end, at
            token[joined], queued[joined] = -1, none
            changed = np.concatenate([at, before[at]])
            pair = token[changed].astype(np.int64) * (int(none) + 1) + token[after[changed]]
            slot = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            found = np.where(keys[slot] == pair, merged[slot], none)
            queued[changed] = found
            changed, found = changed[found != none], found[found != none]
            if len(changed):
                order = np.lexsort((changed, found))
                push(changed[order], found[order])

        left = np.flatnonzero((token >= 0) & (token != none))
        ends = 4 * np.cumsum(np.bincount(owner[left], minlength=len(pieces) + 1))
        ids = token[left].astype("<u4").tobytes()
        return [ids[start:stop] for start, stop in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def prepare(self, texts: list[str]) -> None:
        """Merges the new short pre-tokens of ``texts`` together, for :meth:`encode` to find until the next call."""
        words: set[str] = set()
        for text in texts:
            words.update(self._words(text))
        pieces: set[str] = set()
        for word in words:
            if word in self._known_words or word in self._known_words.older:
                continue
            stem = word if word.isalpha() else word[:-1]
            pieces.update([" " + stem] if stem.isalpha() else self._pieces(" " + word))
        new = [p for piece in pieces if len(p := piece.encode()) <= _LONGEST_REMEMBERED and p not in self.ranks]
        self._fresh = {}
        start, size = 0, 0
        for stop, piece in enumerate(new, 1):
            size += len(piece)
            if size >= _SHARED_BYTES or stop == len(new) and size >= _FEW_BYTES:
                self._fresh.update(zip(new[start:stop], self.merge_together(new[start:stop])))
                start, size = stop, 0

    def _ids(self, piece: bytes) -> bytes:
        ids = self._fresh.get(piece)
        return array("I", self.merge(piece)).tobytes() if ids is None else ids

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._known_pieces.__getitem__, self._pieces(text)))

    def _encode_word(self, word: str) -> bytes:
        """The ids of a space and a word; letters are one pre-token, and a single sign after them is the next."""
        if word.isalpha():
            return self._ids(b" " + word.encode())
        if word[:-1].isalpha():
            return self._known_words[word[:-1]] + self._known_pieces[word[-1]]
        return self._encode_pieces(" " + word)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        first, *words = self._words(text)
        return self._encode_pieces(first) + b"".join(map(self._known_words.__getitem__, words))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text of an Arrow array; null encodes as empty."""
        texts = [text or "" for text in texts.to_pylist()]
        self.prepare(texts)
        return pa.array(map(self.encode, texts), pa.binary())

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; an id outside the table raises ``KeyError``."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Remembered(dict):
    """Results by string, computed on first use; what was not asked for while the memory filled twice is forgotten."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            ids = self.compute(key)
        if len(key) <= _LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = ids
        return ids


_encoders: dict[tuple[bytes, str], BytePairEncoder] = {}


def _encoder(data: bytes, pattern: str) -> BytePairEncoder:
    """This Python worker's encoder for a rank file, kept between tasks together with the words it remembers."""
    key = hashlib.sha256(data).digest(), pattern
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(read_ranks(data), pattern)
    return _encoders[key]


class BytePairColumns:
    """Column functions that encode and decode with one rank file.

    The file (about a megabyte) is read here and broadcast, so executors need no path to it.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as file:
            data = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(data.value, pattern)
            for texts in batches:
                yield encoder.encode_all(texts)

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(data.value, pattern)
            for ids in batches:
                yield pa.array((encoder.decode(each.as_py() or b"") for each in ids), pa.binary())

        @F.arrow_udf("ids binary, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(data.value, pattern)
            for texts in batches:
                ids = encoder.encode_all(texts)
                decoded = pa.array((encoder.decode(each.as_py()) for each in ids), pa.binary())
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text column, as a binary of little-endian unsigned 32-bit integers; null encodes as empty."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The UTF-8 bytes that such ids stand for; null decodes as empty."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A text column's token ids and the bytes they decode to, as ``ids`` and ``decoded`` of a struct.

        One Python worker does both, where decoding the result of ``encode`` would keep a second one for each core.
        """
        return self._round_trip(text)
