"""Lexical search, sharding and the prefix trie, against plain versions on small rows that the tests build."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surveylake.llm.lexical_search import rank_documents
from surveylake.llm.prefix_trie import prefix_trie
from surveylake.llm.sharding import write_shards

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranking(documents, queries, k):
    counted = [(doc_id, terms(text)) for doc_id, text in documents if terms(text)]
    total, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id, text in {*queries}:
        scores = []
        for doc_id, c in counted:
            m = 75 + 25 * c.total() * total // length
            score = sum(
                times * math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in terms(text).items()
                if t in c
            )
            scores += [(-score, doc_id)] * (score > 0 and doc_id is not None)
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


# Made-up texts: few words, so that many documents tie; some hold nothing but signs, some are repeated or very long.
def made_up_documents(count: int) -> list[tuple]:
    rng = random.Random(11)
    words = ["Rain", "rain", "sun", "WIND", "Été", "été", "a1", "b_2", "中文", "fog", "ice", "\U0001f600"]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 9))) for _ in range(count)]
    rows = [(i, text) for i, text in enumerate(texts)]
    return [*rows, *rows[:5], (-1, None), (-2, ""), (-3, "--- !"), (None, "rain fog"), (-4, "ice wind " * 20_000)]


@pytest.mark.parametrize("query_bytes", [1 << 20, 20])
def test_ranking_equals_scoring_every_document(spark, query_bytes):
    documents = made_up_documents(1500)
    queries = [(1, "rain Rain fog"), (2, "ÉTÉ été B 2"), (3, None), (4, "unknown"), (5, "ice"), (5, "ice"), (None, "sun wind 中文")]
    found = rank_documents(
        spark.createDataFrame(documents, "doc_id long, text string").withColumn("rank", F.lit("x")).repartition(3),
        spark.createDataFrame(queries, "item_id int, text string").withColumn("score", F.lit("x")),
        k=7,
        query_bytes=query_bytes,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(row) for row in found.collect()), key=str) == plain_ranking(documents, queries, 7)


def test_ranking_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "rain")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "rain")], "item_id int, text string")
    assert rank_documents(documents.limit(0), queries).count() == 0
    assert rank_documents(documents, queries.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_bytes", [100, 1 << 20])
def test_shards_hold_every_record_once_in_random_order(spark, tmp_path, bucket_bytes):
    rows = [(i % 40, None if i % 7 == 0 else "x" * (i % 50), i) for i in range(203)] + [(1, "same", 0)] * 60 + [(None, "y" * 5000, None)]
    table = spark.createDataFrame(rows, "shard int, slot string, record int").repartition(4)
    shards = write_shards(table, str(tmp_path / "s"), 5, F.octet_length("slot"), bucket_bytes=bucket_bytes)
    found = shards.orderBy("shard", "slot").collect()
    assert sorted((tuple(r.record) for r in found), key=str) == sorted(rows, key=str)
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert {shard: len(s) for shard, s in slots.items()} == {0: 53, 1: 53, 2: 53, 3: 53, 4: 52}
    assert all(s == list(range(len(s))) for s in slots.values())
    order = [r.record.record for r in found if r.record.record]
    rises = sum(a < b for a, b in zip(order, order[1:]))
    assert 70 < rises < 130  # about half of 201 steps in a random order


def test_shard_order_follows_the_seed_alone(spark, tmp_path):
    table = spark.range(500)
    orders = []
    for n, (seed, parts) in enumerate([(1, 3), (1, 7), (2, 3)]):
        shards = write_shards(table.repartition(parts), str(tmp_path / str(n)), 4, F.lit(10), F.col("id"), seed, bucket_bytes=900)
        orders.append([r.record.id for r in shards.orderBy("shard", "slot").collect()])
    assert orders[0] == orders[1] != orders[2]


def test_shards_of_few_or_no_records(spark, tmp_path):
    few = write_shards(spark.range(3), str(tmp_path / "few"), 8, F.lit(1))
    assert sorted((r.shard, r.slot) for r in few.collect()) == [(0, 0), (1, 0), (2, 0)]
    assert write_shards(spark.range(0), str(tmp_path / "none"), 8, F.lit(1)).count() == 0


def plain_trie(rows):
    """Nodes by their turns, each counted from all conversations that begin so."""
    said = defaultdict(list)
    for conv_id, position, role, text in rows:
        said[conv_id] += [(position, role or "", text or "")] * (position is not None)
    said = {c: tuple(turn[1:] for turn in sorted(turns)) for c, turns in said.items() if c is not None}
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    for node, convs in members.items():
        below = list(subtree(node))
        ends = ",".join(str(c) for c in sorted(convs) if said[c] == node)
        yield (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        )


# Made-up turns: many conversations begin alike, a third of them are the same, some have no turn at all.
@pytest.mark.parametrize("container_bytes", [1 << 20, 500, 1])
def test_trie_equals_counting_every_beginning(spark, container_bytes):
    rng = random.Random(4)
    rows = []
    for conv_id in range(-5, 300):
        size = rng.choice([0, 1, 2, 4, 7])
        turns = ["hello", "été", "bye"] if conv_id % 3 == 0 else ["hello"] * (conv_id % 5) + rng.choices(["a", "b", None, "ççç"], k=size)
        rows += [(conv_id, i, rng.choice(["user", None]) if i > 5 else "user", text) for i, text in enumerate(turns)]
        rows.append((conv_id, None, None, None))
    rows += [(500, i, "user", "on and on") for i in range(300)] + [(None, 0, "user", "nobody's")]
    table = spark.createDataFrame(rows, "conv_id long, position int, role string, text string").withColumn("path", F.lit(1))
    found = prefix_trie(table, container_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_trie(rows), key=str)
    assert prefix_trie(table.limit(0), container_bytes).count() == 0
