"""Turns a table of documents into training tokens, in five stages.

Each stage takes the documents its predecessor kept, as ``(spark, docs, source)``, and decides on all of them:

1. documents without any language are dropped, missing language labels are filled in;
2. of each group of near-duplicates one document stays, that with the smallest ``doc_id``;
3. documents that repeat ten words or more of a benchmark item are dropped;
4. secrets in the texts are replaced by a mark;
5. the texts become token ids.

:func:`run` stores each result as Parquet in the folder that the cluster shares and reads it again, so a lost executor
never costs more than the current stage. Those tables stay there, one folder for each run.

``docs`` needs ``doc_id, text, lang, n_chars``; further columns pass through the first four stages unchanged, unless their
names begin with ``_document_row``. Rows may hold nulls anywhere: a document is told apart by its id and text together. A repeated row is a near-duplicate of itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.llm.byte_pairs import BytePairColumns
from surveylake.llm.contamination import WINDOW, find_contamination
from surveylake.llm.languages import UNDETERMINED, language_column, learn_languages
from surveylake.llm.queries import multilingual_ranks
from surveylake.llm.secrets import redact
from surveylake.llm.simhash import near_duplicates
from surveylake.sources.storage import shared_folder

#: Names a document within a stage: its id and a hash of its text.
_ROW = "_document_row"

#: Spark's limit on the bytes that a Python worker receives at once, and the value it gets unless the session has one.
#: Each core holds several such batches beside the rows that wait for their results, and their words while it encodes them.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "1m"


def _limit_batches(spark: SparkSession) -> None:
    """Keeps the texts small that executors hold at once; applies to the session from here on."""
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_ROW, F.struct("doc_id", F.xxhash64("text").alias("hash")))


def keep_written_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents in which no language is written; gives documents without a label the predicted one.

    If no document has a label to learn from, labels stay missing.
    """
    _limit_batches(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn(_ROW, language_column(spark, model, "text")["lang"])
    return found.where(F.col(_ROW) != UNDETERMINED).withColumn("lang", F.coalesce("lang", _ROW)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    _limit_batches(spark)
    marked = _with_row(docs)
    kept = near_duplicates(marked, key=_ROW).where(F.col(_ROW) == F.col("component_id")).select(_ROW).distinct()
    number = f"{_ROW}_copy"
    copy = F.row_number().over(Window.partitionBy(_ROW).orderBy(_ROW))
    return (
        marked.join(kept, _ROW, "left_semi").withColumn(number, copy).where(F.col(number) == 1).select(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str, least_words: int = WINDOW) -> DataFrame:
    """Drops documents that repeat ten words or more of a benchmark item.

    Items under ``least_words`` drop nothing: one of a few words is too common to tell anything. With 1, every document that
    holds all words of a short item goes too.
    """
    _limit_batches(spark)
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    marked = _with_row(docs)
    hits = f"{shared_folder(spark)}/contaminated-{uuid.uuid4().hex}"
    found = find_contamination(marked, benchmark, key=_ROW, least_words=least_words)
    found.where(F.col("n_hit") > 0).select(_ROW).write.parquet(hits)
    # Read back, the hits have a known size: if they are few, Spark sends them to the texts and shuffles no text.
    return marked.join(spark.read.parquet(hits), _ROW, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; other texts stay as they are."""
    _limit_batches(spark)
    changed = ~F.col(_ROW).eqNullSafe(F.col("text"))
    return (
        docs.withColumn(_ROW, redact("text"))
        .withColumn("n_chars", F.when(changed, F.length(_ROW).cast("long")).otherwise(F.col("n_chars")))
        .withColumn("text", F.col(_ROW))
        .select(*docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token ids of each document (little-endian unsigned 32-bit), and whether they decode to its text again."""
    _limit_batches(spark)
    tokens = BytePairColumns(spark, multilingual_ranks())
    return docs.select("doc_id", "lang", "text", tokens.round_trip("text").alias("tokens")).select(
        "doc_id",
        "lang",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.col("tokens.ids").alias("token_ids"),
        (F.col("tokens.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("round_trip"),
    )


STAGES = [
    ("language", keep_written_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to ``<source>/documents.parquet`` and returns the tokens."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
