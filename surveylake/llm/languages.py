"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to three bytes deep, holds how often each byte followed each context. A text
is scored by its exact code length under each tree: a byte seen after the longest known context costs the logarithm of its
share there; one not seen there pays the context's escape probability and is looked up after the next shorter context.
The statistics are frozen after learning, so the cost of four bytes in a row never changes and is stored ready-made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.llm.text_bytes import batch_texts

#: Longest context in bytes; a context and its byte fit 32 bits.
DEPTH = 3

#: What is predicted for a text without letters.
UNDETERMINED = "und"

_SLOT_BITS = 18

#: Bytes scored at a time, so that memory doesn't follow the longest text.
_BLOCK = 1 << 20

_letter = regex.compile(r"\p{L}").search

PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def _runs(text: np.ndarray, length: int) -> np.ndarray:
    """Each byte of the text with the ``length - 1`` bytes before it, as one number; zeros stand before the text."""
    padded = np.concatenate([np.zeros(DEPTH, np.uint32), text.astype(np.uint32)])
    run = np.zeros(len(text), np.uint32)
    for back in range(length - 1, -1, -1):
        run = run << np.uint32(8) | padded[DEPTH - back : len(padded) - back]
    return run


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    return at, known[at] == wanted if len(known) else np.zeros(len(wanted), bool)


@dataclass(frozen=True)
class _Level:
    """Contexts of one length: their escape costs, and the full costs of the runs (context and byte) seen after them."""

    contexts: np.ndarray
    escapes: np.ndarray  # bits, context by language; none where the language doesn't know the context
    runs: np.ndarray
    costs: np.ndarray  # bits, run by language


class LanguageModel:
    """Frozen context trees of several languages. Without any language it predicts ``und`` for every text."""

    def __init__(self, texts: dict[str, list[bytes]]):
        self.languages = sorted(texts)
        corpora = [[np.frombuffer(text, np.uint8) for text in texts[name]] for name in self.languages]
        self.levels: list[_Level] = []
        for length in range(1, DEPTH + 2) if corpora else ():
            self.levels.append(self._level(corpora, length))
        if corpora:
            self._make_slots()

    def _level(self, corpora: list[list[np.ndarray]], length: int) -> _Level:
        counted = [
            np.unique(np.concatenate([_runs(text, length) for text in texts] or [np.empty(0, np.uint32)]), return_counts=True)
            for texts in corpora
        ]
        runs = np.unique(np.concatenate([values for values, _ in counted]))
        context_of = runs >> np.uint32(8)
        contexts, inverse = np.unique(context_of, return_inverse=True)
        counts = np.zeros((len(runs), len(corpora)))
        for language, (values, times) in enumerate(counted):
            counts[np.searchsorted(runs, values), language] = times
        total, kinds = (np.zeros((len(contexts), len(corpora))) for _ in range(2))
        np.add.at(total, inverse, counts)
        np.add.at(kinds, inverse, counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            costs = np.log2((total + kinds)[inverse] / counts)
        if self.levels:
            below = self.levels[-1]
            shorter = runs & np.uint32(2 ** (8 * (length - 1)) - 1)
            rest = below.costs[np.searchsorted(below.runs, shorter)]
        else:
            rest = np.full(costs.shape, 8.0)
        return _Level(contexts, escapes, runs, np.where(counts > 0, costs, escapes[inverse] + rest))

    def _make_slots(self) -> None:
        """A table that finds most of the longest runs in one step; those that share a slot are found by search."""
        top = self.levels[-1]
        slots = self._slot(top.runs)
        self._slot_run = np.zeros(2**_SLOT_BITS, np.uint32)
        self._slot_costs = np.zeros((2**_SLOT_BITS, len(self.languages)), np.float32)
        self._slot_used = np.zeros(2**_SLOT_BITS, bool)
        self._slot_run[slots], self._slot_costs[slots], self._slot_used[slots] = top.runs, top.costs, True

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return runs * np.uint32(2_654_435_761) >> np.uint32(32 - _SLOT_BITS)

    def code_lengths(self, text: np.ndarray) -> np.ndarray:
        """The bits that the whole text takes under each language."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), _BLOCK):
            before = min(start, DEPTH)
            runs = _runs(text[start - before : start + _BLOCK], DEPTH + 1)[before:]
            slots = self._slot(runs)
            quick = (self._slot_run[slots] == runs) & self._slot_used[slots]
            total += self._slot_costs[slots[quick]].sum(0, dtype=np.float64)
            left = runs[~quick]
            for shorter in range(DEPTH, -1, -1):
                level = self.levels[shorter]
                at, known = _find(level.runs, left)
                total += level.costs[at[known]].sum(0)
                left = left[~known]
                at, known = _find(level.contexts, left >> np.uint32(8))
                total += level.escapes[at[known]].sum(0)
                left = left & np.uint32(2 ** (8 * shorter) - 1)
            total += 8.0 * len(left)
        return total

    def predict(self, text: np.ndarray) -> tuple[str, float]:
        """The language with the shortest code (of equals the first by name) and its share of the likelihood."""
        if not self.languages or not _letter(text.tobytes().decode("utf-8", "replace")):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum())


def learn_languages(
    labelled: DataFrame, key: str = "doc_id", documents_per_language: int = 300, longest: int = 20_000
) -> LanguageModel:
    """Learn context trees from a bounded sample of labelled rows.

    ``labelled`` needs ``text``, ``lang`` and the column ``key``, whose hash picks ``documents_per_language`` rows of each
    language. Where too few have at most ``longest`` bytes, longer ones teach by their first ``longest`` bytes. So the driver
    receives at most their product in bytes for each language. Rows without text, language or key teach nothing; of rows
    that share key and language one does.
    """
    first = Window.partitionBy("lang").orderBy("row.long", F.xxhash64(key), key)
    usable = labelled.where(F.col("lang").isNotNull() & F.col(key).isNotNull() & F.col("text").isNotNull()).select(
        key,
        "lang",
        (F.octet_length("text") > longest).alias("long"),
        F.substring(F.col("text").cast("binary"), 1, longest).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    picked = (
        usable.groupBy(key, "lang")
        .agg(F.min(F.struct("long", "hash")).alias("row"))
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= documents_per_language)
        .select(key, "lang", "row.hash")
    )
    same = [key, "lang", "hash"]
    fetched = usable.join(F.broadcast(picked), same, "left_semi").dropDuplicates(same).select("lang", "text")
    texts: dict[str, list[bytes]] = {}
    for row in fetched.toLocalIterator():
        texts.setdefault(row["lang"], []).append(bytes(row["text"]))
    return LanguageModel(texts)


def language_column(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    """The predicted ``lang`` and its ``score`` (0 to 1) for a text column; null and letterless texts are ``und``, 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(each) for each in batch_texts(texts)]
            yield pa.StructArray.from_arrays(
                [pa.array([name for name, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["lang", "score"],
            )

    return predict(text)
