"""Questions asked only after a certain answer, against a plain Python count of all pairs."""

import math
import os
from collections import defaultdict

import duckdb

from surveylake.plans import routing
from surveylake.plans.routing import question_routing
from surveylake.sources.extracts import read_source_extracts


def plain_routing(extracts, least_rows, least_correlation):
    """``extracts`` are lists of rows as dicts; sets of rows are bits of whole numbers."""
    answered, given, present, start = defaultdict(int), defaultdict(int), defaultdict(int), 0
    for columns, rows in extracts:
        for c in columns:
            present[c] |= ((1 << len(rows)) - 1) << start
        for i, row in enumerate(rows, start):
            for c, value in row.items():
                if value is not None:
                    answered[c] |= 1 << i
                    given[c, value.strip(" ")] |= 1 << i
        start += len(rows)
    given = {key: holds for key, holds in given.items() if holds.bit_count() >= least_rows}
    for question, asked in answered.items():
        for (column, value), holds in given.items():
            shared = present[question] & present[column]
            n, r, c, both = (x.bit_count() for x in (shared, asked & shared, holds & shared, asked & holds))
            spread = r * (n - r) * c * (n - c)
            if question != column and both >= least_rows and spread:
                correlation = (n * both - r * c) / math.sqrt(spread)
                if correlation >= least_correlation:
                    yield (question, column, value), (n, r, c, both, correlation)


def same(found, expected):
    found, expected = {tuple(r)[:3]: tuple(r)[3:] for r in found}, dict(expected)
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][:4] == row[:4] and math.isclose(found[key][4], row[4], rel_tol=1e-9)
    return len(found)


def test_routing_of_the_odd_rows(spark, odd):
    extracts = []
    for period in ("202009", "202010", "202011"):
        table = duckdb.sql(f"SELECT * FROM '{os.path.join(odd, f'extract_{period}.parquet')}'")
        columns = [c.lower() for c in table.columns]
        extracts.append((columns, [dict(zip(columns, row)) for row in table.fetchall()]))
    found = question_routing(read_source_extracts(spark, odd)[1]).collect()
    assert same(found, plain_routing(extracts, 30, 0.8))


# Made-up answers: a007a is asked after c001 = 1, but only the second extract has it; no answer decides the others.
def test_a_question_that_one_extract_lacks(spark):
    first = [{"c001": "1", "uf": "35"}] * 5 + [{"c001": None, "uf": "35"}] * 3
    second = [{"c001": " 1", "uf": "35", "a007a": "9"}] * 4 + [{"c001": "01", "uf": None, "a007a": None}] * 4
    extracts = [("202009", spark.createDataFrame([(r["c001"], r["uf"]) for r in first], "C001 string, uf string"))]
    rows = [(r["c001"], r["uf"], r["a007a"]) for r in second]
    extracts.append(("202010", spark.createDataFrame(rows, "c001 string, uf string, a007a string")))
    found = question_routing(extracts, least_rows=2).collect()
    assert same(found, plain_routing([(["c001", "uf"], first), (["c001", "uf", "a007a"], second)], 2, 0.8))
    assert ("a007a", "c001", "1", 8, 4, 4, 4, 1.0) in [tuple(r) for r in found]
    assert question_routing(extracts, least_rows=100).collect() == []


# Made-up answers: a question that few rows answer, and a value of another column that only they hold.
def test_rare_and_frequent_values_give_the_same_pairs(spark, monkeypatch):
    rows = [{"c001": str(i % 3), "uf": " 9" if i % 20 == 0 else None, "a007a": "x" if i % 20 == 0 else "y"} for i in range(400)]
    rows = [{**row, "c002": "5" if row["c001"] == "1" else None} for row in rows]
    columns = ["c001", "uf", "a007a", "c002"]
    table = spark.createDataFrame([tuple(row[c] for c in columns) for row in rows], ", ".join(f"{c} string" for c in columns))
    for frequent in (1, 10, 1000):  # all pairs are joined, some, none
        monkeypatch.setattr(routing, "FREQUENT", frequent)
        found = question_routing([("202009", table)], least_rows=5).collect()
        assert same(found, plain_routing([(columns, rows)], 5, 0.8)) == 2


def test_frequent_pairs_are_counted_without_a_row_for_each_answer(spark, monkeypatch):
    counted = []
    count = routing._count_frequent
    monkeypatch.setattr(routing, "_count_frequent", lambda *given: counted.append(count(*given)) or counted[-1])
    table = spark.range(4000).selectExpr("CAST(id % 2 AS STRING) AS c001", "IF(id % 2 = 1, '7', NULL) AS c002").coalesce(1)
    assert question_routing([("202009", table)]).count() == 1
    assert counted[0].count() == 2  # c001 = 0 is held by as many rows, so only the count rules it out
