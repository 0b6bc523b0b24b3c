"""Ranked lexical search by the Best Position Algorithm.

Every term of a query has a list of the documents that hold it, highest impact first. The lists are read from the top, all
at once, and a document met in one of them is looked up directly in the others. That also shows where it stands there, so
each list has a best position: the last one before the first document not met yet. No document still unmet can score more
than the impacts at the best positions add up to. Once that sum lies strictly below the lowest score kept, none can enter
the ranking, not even by a tie. Best positions lie at or below the last position read, so they stop the search earlier.

Documents are searched in slices, each with lists of its own; the rankings of the slices are merged.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.llm.contamination import word_hashes
from surveylake.llm.text_bytes import batch_texts
from surveylake.sources.storage import shared_folder

#: Bytes of query text that are searched for in one pass over the documents, and sent to all executors.
QUERY_BYTES = 4 << 20

#: Documents times terms of one query that a task looks up at a time.
_CELLS = 1 << 19

#: Positions read from every list before the first stopping test; then twice as many each time.
_FIRST_READ = 64

_COUNTED = T.StructType(
    [
        T.StructField("words", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())),
        T.StructField("counts", T.ArrayType(T.IntegerType())),
    ]
)


def _term_counter(vocabulary) -> Callable:
    """A column function from texts to their number of words and how often each term of the vocabulary occurs."""

    @F.arrow_udf(_COUNTED)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary.value
        for texts in batches:
            words_of, sizes, terms, counts = [], [0], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch_texts(texts):
                words = word_hashes(text)
                at = np.searchsorted(known, words)
                at = at[known[np.minimum(at, len(known) - 1)] == words] if len(known) else at[:0]
                found, times = np.unique(at, return_counts=True)
                words_of.append(len(words))
                sizes.append(sizes[-1] + len(found))
                terms.append(found)
                counts.append(times)
            ends = pa.array(sizes, pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v).astype(np.int32))) for v in (terms, counts))
            yield pa.StructArray.from_arrays([pa.array(words_of, pa.int64()), *lists], ["words", "terms", "counts"])

    return count


def best_of_slice(
    owner: np.ndarray, impact: np.ndarray, starts: np.ndarray, documents: int, k: int, floor: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores that hold the ``k`` highest scores of a slice, ties included, as far as they reach ``floor``.

    The lists lie one after another, each from ``starts[i]`` to ``starts[i + 1]``, by falling ``impact``; ``owner`` is
    the document at each position. Documents beyond the ranking may be returned too; none of those it needs is missing.
    """
    lengths = np.diff(starts)
    of_list = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(owner)) - starts[of_list]
    # Direct access: a document's impact and position in each list. The spare last position stands for "not in the list".
    impact_in = np.zeros((len(lengths), documents), np.int64)
    impact_in[of_list, owner] = impact
    position_in = np.full((len(lengths), documents), len(owner))
    position_in[of_list, owner] = np.arange(len(owner))
    met = np.zeros(len(owner) + 1, bool)

    found, scores, read = np.empty(0, np.int64), np.empty(0, np.int64), _FIRST_READ
    while True:
        new = np.unique(owner[(depth < read) & ~met[:-1]])
        met[position_in[:, new]] = True
        met[-1] = False
        found, scores = np.concatenate([found, new]), np.concatenate([scores, impact_in[:, new].sum(0)])
        unmet = np.append(np.flatnonzero(~met[:-1]), len(owner))
        first_unmet = unmet[np.searchsorted(unmet, starts[:-1])]
        open_lists = first_unmet < starts[1:]
        if not open_lists.any():
            return found, scores
        bound = impact[first_unmet[open_lists] - 1].sum()  # impacts at the best positions; a list met to its end adds none
        kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
        if bound < max(kth, floor):
            return found, scores
        read *= 2


def _searcher(queries, weights, k: int) -> Callable:
    """A function from batches of counted documents to the best documents of each query among all of them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = queries.value, weights.value
        ids = [np.empty(0, np.int64)] * len(asked)
        scores = [np.empty(0, np.int64)] * len(asked)
        step = max(1, _CELLS // max((len(terms) for terms, _ in asked), default=1))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                doc_ids, damping = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                terms, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                owner = np.repeat(np.arange(len(part)), pa.compute.list_value_length(part.column(2)).to_numpy())
                impact = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * damping[owner]))
                order = np.lexsort((-impact, terms))
                owner, impact = owner[order], impact[order]
                bounds = np.searchsorted(terms[order], np.arange(len(weight) + 1))
                for i, (wanted, times) in enumerate(asked):
                    lengths = bounds[wanted + 1] - bounds[wanted]
                    wanted, times, lengths = wanted[lengths > 0], times[lengths > 0], lengths[lengths > 0]
                    if not len(wanted):
                        continue
                    starts = np.append(0, np.cumsum(lengths))
                    here = np.arange(starts[-1]) + np.repeat(bounds[wanted] - starts[:-1], lengths)
                    floor = scores[i][-1] if len(scores[i]) == k else 0
                    found, sums = best_of_slice(owner[here], impact[here] * np.repeat(times, lengths), starts, len(part), k, floor)
                    found, sums = found[sums > 0], sums[sums > 0]
                    all_ids, all_scores = np.append(ids[i], doc_ids[found]), np.append(scores[i], sums)
                    kept = np.lexsort((all_ids, -all_scores))[:k]
                    ids[i], scores[i] = all_ids[kept], all_scores[kept]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(asked)), [len(found) for found in ids]), pa.int64()),
                pa.array(np.concatenate([np.empty(0, np.int64), *ids])),
                pa.array(np.concatenate([np.empty(0, np.int64), *scores])),
            ],
            ["query", "doc_id", "score"],
        )

    return search


def _terms_of(text: str) -> np.ndarray:
    return word_hashes(np.frombuffer((text or "").encode(), np.uint8))


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id, rank, doc_id, score``.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``, ``queries`` needs ``item_id`` and ``text``; other columns
    are ignored. Terms are the longest runs of ASCII letters and digits and of other characters from U+0080, A-Z lowered;
    they are told apart by 64-bit hashes. With N documents that have terms, L terms in all of them, n in one document and
    df documents holding a term, the term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document's score adds up,
    over the query's terms with repeats, ``weight * (10**9 * tf div (1000 * tf + 12 * m))`` for tf occurrences, where
    ``m = 75 + 25 * n * N div L``.

    Equal scores are ranked by ``doc_id``; documents that score 0 are left out. Null and empty texts have no terms: such
    documents are never found and such queries find none. Repeated documents are ranked one by one. Documents without an id
    count for N, L and df but can't be named, so they are not ranked. Rows equal in ``item_id`` and ``text`` are one query.

    Queries are handled in blocks of ``query_bytes``, each with one pass over the documents.
    """
    spark = documents.sparkSession
    asked = queries.select("item_id", "text").distinct().withColumn("bytes", F.octet_length("text").cast("long"))
    blocks = (asked.agg(F.sum("bytes")).first()[0] or 0) // query_bytes + 1
    folder = f"{shared_folder(spark)}/lexical-{uuid.uuid4().hex}"
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        _rank_block(documents, rows, asked.schema["item_id"].dataType, k, f"{folder}/terms-{block}").write.parquet(f"{folder}/ranked/block={block}")
    return spark.read.parquet(f"{folder}/ranked").select("item_id", "rank", "doc_id", "score")


def _rank_block(documents: DataFrame, rows: list, id_type: T.DataType, k: int, folder: str) -> DataFrame:
    """The ranking of a block of queries; ``folder`` will hold how often its terms occur in each document."""
    spark = documents.sparkSession
    words = [_terms_of(row["text"]) for row in rows]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *words]))
    count = _term_counter(spark.sparkContext.broadcast(vocabulary))
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), count("text").alias("found")).select(
        "doc_id", "found.*"
    ).where("words > 0").write.parquet(folder)
    counted = spark.read.parquet(folder)

    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()  # a row per known term
    total, length = counted.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(1))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[holding["term"]] = [math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holding["count"]]
    asked = [np.unique(np.searchsorted(vocabulary, own), return_counts=True) for own in words]

    search = _searcher(spark.sparkContext.broadcast(asked), spark.sparkContext.broadcast(weights), k)
    damping = F.expr(f"75 + (25 * words * {total}L) div {length}L")
    best = (
        counted.where("doc_id IS NOT NULL")
        .select("doc_id", damping.alias("damping"), "terms", "counts")
        .mapInArrow(search, "query long, doc_id long, score long")
    )
    names = spark.createDataFrame(
        [(i, row["item_id"]) for i, row in enumerate(rows)],
        T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", id_type)]),
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score")
