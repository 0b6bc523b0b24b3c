"""One entry point for each text operator, over the tables in a folder: ``(spark, source) -> DataFrame``.

Each reads its whole table, applies the operator with its production settings, and returns one row per document, page or
query with counts and digests of what the operator made.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.byte_pairs import BytePairColumns
from surveylake.llm.contamination import find_contamination
from surveylake.llm.languages import language_column, learn_languages
from surveylake.llm.lexical_search import rank_documents
from surveylake.llm.main_text import main_text_column
from surveylake.llm.neighbours import nearest_neighbours
from surveylake.llm.repeats import remove_repeats
from surveylake.llm.secrets import PATTERNS, secret_spans
from surveylake.llm.sharding import write_shards
from surveylake.llm.simhash import near_duplicates
from surveylake.llm.web_archive import archive_pages, read_archive
from surveylake.sources.storage import shared_folder

#: Rank file of the multilingual byte-level vocabulary, in the tokenizer folder.
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def multilingual_ranks() -> str:
    """Path of the multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def encode_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's token ids and their round trip: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    tokens = BytePairColumns(spark, multilingual_ranks())
    return (
        _table(spark, source, "documents")
        .select("doc_id", tokens.round_trip("text").alias("tokens"))
        .select(
            "doc_id",
            (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("tokens.ids", 256).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def find_contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """How far every document repeats benchmark items: words, words hit, and the items as a count and a digest."""
    found = find_contamination(_table(spark, source, "documents"), _table(spark, source, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of them: a hash of the id holds out the rest."""
    documents = _table(spark, source, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    )
    model = learn_languages(documents.where(~F.col("held_out")))
    return documents.select("doc_id", "held_out", language_column(spark, model, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal, and the smallest id among its near-duplicates."""
    return near_duplicates(_table(spark, source, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def scan_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the pattern spans, and all spans as text."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    named = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return (
        _table(spark, source, "documents")
        .select("doc_id", secret_spans("text").alias("spans"))
        .select(
            "doc_id",
            *(counted(kind).alias(f"n_{kind}") for kind in PATTERNS),
            F.sha2(written(named), 256).alias("base_sha256"),
            written(F.col("spans")).alias("spans"),
        )
    )


def archive_and_read_pages(spark: SparkSession, source: str) -> DataFrame:
    """Every page's archive record, read back from bundles stored in the cluster's shared folder."""
    path = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    archive_pages(_table(spark, source, "pages")).write.parquet(path)
    return read_archive(spark.read.parquet(path))


def find_nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest vectors, by cosine, of each vector whose id is divisible by 50."""
    return nearest_neighbours(_table(spark, source, "embeddings"), "vec_id % 50 = 0")


def extract_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    pages = _table(spark, source, "pages")
    return pages.select("page_id", "url", main_text_column(spark, "html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document holds, as counts and a digest."""
    return remove_repeats(_table(spark, source, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def search_documents(spark: SparkSession, source: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return rank_documents(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in eight random shards of equal length, read back from the cluster's shared folder."""
    path = f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}"
    place_in_file = F.struct("_metadata.file_name", "_metadata.row_index")
    shards = write_shards(_table(spark, source, "documents"), path, 8, F.octet_length("text"), place_in_file)
    text = F.coalesce("record.text", F.lit(""))
    return shards.select(
        "record.doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
