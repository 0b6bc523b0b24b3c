"""Removal of repeated passages, against a search of every 50-byte string."""

import random
import tracemalloc

import numpy as np

from surveylake.llm import repeats


def plain_repeats(docs):
    """For each row the flags of its removed bytes."""
    texts = [(key, (text or "").encode()) for key, text, *_ in docs]
    first = {}
    for key, text in texts:
        if key is not None:
            for i in range(len(text) - 49):
                first[text[i : i + 50]] = min(key, first.get(text[i : i + 50], key))
    for key, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if key is not None and first[text[i : i + 50]] < key:
                gone[i : i + 50] = b"\1" * 50
        yield key, text, gone


def test_removal_against_every_string(spark, monkeypatch):
    rng = random.Random(2)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.choice([40, 49, 50, 51, 90, 300]))) for _ in range(25)]
    docs = []
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abc é") for _ in range(rng.randint(0, 80))) for _ in range(6)]
        docs.append((i * 7 % 150, "".join(parts), "x"))
    docs += [(500 + i, "a" * (45 + i), None) for i in range(12)] + [(600, None, None), (601, "", None), (None, docs[0][1], None), docs[3]]
    docs += [(700 + i, docs[0][1] + "ab" * 60, None) for i in range(40)]
    monkeypatch.setattr(repeats, "SHARD_BYTES", 9000)
    table = spark.createDataFrame(docs, "doc_id long, text string, start string").repartition(3)
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(table).collect())
    expected = []
    for key, text, gone in plain_repeats(docs):
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        expected.append((str(key), len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    assert got == sorted(expected)
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_every_copy_in_a_document_goes(spark, monkeypatch):
    rng = random.Random(3)
    passage, *between = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(5))
    docs = [(1, between[0] + passage), (2, passage.join(between[1:])), (3, passage[:200] + between[1] + passage[100:] * 2)]
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    apart = spark.sparkContext.parallelize(docs, len(docs))  # no task cuts two of the documents
    got = repeats.remove_repeats(spark.createDataFrame(apart, "doc_id long, text string")).collect()
    expected = {key: bytes(b for b, g in zip(text, gone) if not g) for key, text, gone in plain_repeats(docs)}
    assert {r.doc_id: bytes(r.kept) for r in got} == expected


def test_only_starts_of_suffixes_are_named(monkeypatch):
    count = 20_000
    text = np.random.default_rng(1).integers(97, 123, 60 * count, dtype=np.uint8)
    text[-60:] = text[:60]
    stretches = np.zeros(count, repeats._STRETCH)
    stretches["doc"], stretches["size"] = np.arange(count), 60
    expected = [[count - 1], [0], [60]]
    assert [found.tolist() for found in repeats.repeated_spans(stretches, text)] == expected
    tracemalloc.start()
    repeats.repeated_spans(stretches, text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 23 * len(text)
    monkeypatch.setattr(repeats, "_BLOCK", 1000)
    assert [found.tolist() for found in repeats.repeated_spans(stretches, text)] == expected
