"""Stages of the pipeline from documents to tokens, on small rows that the tests build."""

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, n_chars long"


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    long_item = "one two three four five six seven eight nine ten"
    items = [(1, "yes"), (2, long_item)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "Oh yes.", "en", 7), (2, f"Count {long_item}!", "en", 55)], DOCUMENTS)
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [1]


def test_texts_without_letters_go_without_any_label(spark):
    texts = [None, "", "12 ²!", "some words", "слово"]
    docs = spark.createDataFrame([(i, text, None, 0) for i, text in enumerate(texts)], DOCUMENTS)
    kept = corpus_pipeline.keep_written_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(3, None), (4, None)]


def test_python_workers_get_few_texts_at_once(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('word ', 2000) AS text", "'en' AS lang", "10000L AS n_chars")
    corpus_pipeline.redact_secrets(spark, docs, "")

    def sizes(batches):
        for batch in batches:
            yield batch.slice(0, 1).set_column(0, "text", [str(batch.nbytes)])

    found = docs.coalesce(1).select("text").mapInArrow(sizes, "text string").collect()
    assert max(int(row.text) for row in found) < 2 << 20
