"""Reusable operators on small hand-built rows, odd rows included (NULLs, padding, ties, empty groups)."""

import re
import warnings

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from surveylake.functions.codes import age_band, all_of, any_equals, decode, integer_code, is_integer_text
from surveylake.health_survey import AGE_BOUNDS, AGE_LABELS, RACE, YES_NO
from surveylake.model import Variable
from surveylake.operators.aggregations import (
    distinct_periods,
    group_count,
    group_mean,
    indicator_counts,
    layer_summary,
    period_counts,
    pivot_periods,
    rejection_audit,
    roll_up_rates,
)
from surveylake.operators.ordering import previous_period, sort_rows, top_k, union_all, union_periods
from surveylake.operators.projections import (
    align_schema,
    cast_codes,
    fill_labels,
    filter_valid,
    move_first,
    select_variables,
    tag_period,
    valid_minimum,
)
from surveylake.sources.extracts import Delivery, read_periods, read_raw_csv


def test_decode_defaults_cover_unlisted_and_null(spark):
    df = spark.createDataFrame([(1,), (5,), (9,), (None,), (4,)], "c int")
    out = [r[0] for r in df.select(decode(F.col("c"), RACE)).collect()]
    assert out == ["Branca", "Indígena", "Ignorado", "Ignorado", "Parda"]
    out = [r[0] for r in df.select(decode(F.col("c"), YES_NO)).collect()]
    assert out == ["Sim", "Não aplicável", "Ignorado", "Não aplicável", "Não aplicável"]


def test_decode_handles_quotes_in_labels(spark):
    df = spark.createDataFrame([("a'b",), ("x",)], "c string")
    out = [r[0] for r in df.select(decode(F.col("c"), {"a'b": "it's"}, "other")).collect()]
    assert out == ["it's", "other"]


def test_age_band_edges_are_inclusive(spark):
    ages = [None, 0, 17, 18, 29, 30, 39, 40, 49, 50, 59, 60, 69, 70, 120]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    out = [r[0] for r in df.select(age_band(F.col("a"), AGE_BOUNDS, AGE_LABELS, "Não informado")).collect()]
    assert out == ["Não informado", "0-17", "0-17", "18-29", "18-29", "30-39", "30-39", "40-49", "40-49",
                   "50-59", "50-59", "60-69", "60-69", "70+", "70+"]


def test_any_and_all_treat_null_as_no(spark):
    df = spark.createDataFrame([(1, None, 1), (None, None, 1), (2, 1, None), (None, None, None)], "a int, b int, w int")
    out = df.select(any_equals(("a", "b"), 1).alias("any"), all_of(any_equals(("a", "b"), 1), F.col("w") == 1).alias("all"))
    assert [(r.any, r.all) for r in out.collect()] == [(True, True), (False, False), (True, False), (False, False)]


def test_integer_text_check(spark):
    df = spark.createDataFrame([("036",), (" 7 ",), ("1.5",), ("x",), (None,), ("-2",), ("99999999999",)], "c string")
    assert [r[0] for r in df.select(is_integer_text("c")).collect()] == [True, True, False, False, None, True, False]


# Signs, tabs and other control or Unicode blanks, non-ASCII digits, decimals, exponents, the INT limits and one past them.
TRICKY = ["+1", "\t1", "1\t", " 1 ", "01", "-0", "--1", "-", "", "  ", "1 2", "1.0", "1.", ".5", "\u0661", "\u00a01",
          "1\u2003", "0x1", "1e2", "+", "-+1", "2147483647", "2147483648", "-2147483648", "-2147483649", "\n7\n", "007 "]
AROUND = "".join(map(chr, range(0x21))) + "\x7f"


def _valid(text):
    t = text.strip(AROUND)
    return bool(re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII)) and -(2**31) <= int(t) < 2**31


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+- .\t\u00a0\u0661x", max_size=6), max_size=30))
def test_integer_text_agrees_with_the_rule(spark, texts):
    values = TRICKY + texts
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert [r[0] for r in df.select(is_integer_text("c")).collect()] == [_valid(v) for v in values]


def test_integer_code_types_valid_text_and_fails_on_the_rest(spark):
    valid = [v for v in TRICKY if _valid(v)]
    assert {"+1", "\t1", "1\t", "\n7\n"} < {*valid}
    df = spark.createDataFrame([(v,) for v in valid] + [(None,)], "c string")
    assert [r[0] for r in df.select(integer_code("c")).collect()] == [int(v.strip(AROUND)) for v in valid] + [None]
    for bad in [v for v in TRICKY if not _valid(v)]:
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "c string").select(integer_code("c")).collect()


def test_read_csv_strips_bom_and_lowercases(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text("﻿UF,A002,B0011\n35,036,\n,40,1\n", encoding="utf-8")
    df = read_raw_csv(spark, str(path))
    assert df.columns == ["uf", "a002", "b0011"]
    assert [tuple(r) for r in df.collect()] == [("35", "036", None), (None, "40", "1")]


def test_read_periods_skips_a_missing_month(spark, tmp_path):
    (tmp_path / "m1.csv").write_text("a,b\n1,2\n", encoding="utf-8")
    deliveries = [Delivery("202009", "m1"), Delivery("202010", "m2")]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        found = read_periods(spark, deliveries, lambda d: str(tmp_path / f"{d.source}.csv"), read_raw_csv)
    assert [p for p, _ in found] == ["202009"]
    assert any("202010" in str(w.message) for w in caught)


def test_union_by_name_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "k string, v string")
    b = spark.createDataFrame([("y", "2", "z")], "v string, k string, extra string")
    out = union_periods([a, b]).orderBy("k", "v").collect()
    assert [tuple(r) for r in out] == [("1", "x", None), ("1", "x", None), ("2", "y", "z")]
    with pytest.raises(ValueError):
        union_periods([])
    assert union_all([a, a]).count() == 4


def test_projections(spark):
    df = spark.createDataFrame([("036 ", "2", "x"), (None, "-1", "y")], "A002 string, a003 string, other string")
    tagged = tag_period(df, "202009")
    assert move_first(tagged, "ano_mes").columns[0] == "ano_mes"
    aligned = align_schema(tagged, ["a002", "a003", "a006a"], keep=["ano_mes"])
    assert aligned.columns == ["ano_mes", "a002", "a003", "a006a"]
    assert aligned.first()["a006a"] is None
    chosen = select_variables(aligned, [Variable("a002", "idade"), Variable("a009", "nope")])
    assert chosen.columns == ["idade", "ano_mes"]
    with pytest.raises(ValueError, match="a009"):
        select_variables(aligned, [Variable("a009", "nope")], skip_missing=False)
    typed = cast_codes(aligned, ["a002", "a003"])
    assert [(r.a002, r.a003) for r in typed.collect()] == [(36, 2), (None, -1)]
    assert filter_valid(typed.withColumnRenamed("a002", "idade"), "idade").count() == 1
    assert [r[0] for r in typed.select(valid_minimum("a003")).collect()] == [True, False]
    filled = fill_labels(spark.createDataFrame([(None, "b")], "x string, y string"), ["x"], "Não informado")
    assert tuple(filled.first()) == ("Não informado", "b")


def test_group_counts_and_means(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", None, 11), ("a", 2, None), ("b", 1, 1), (None, 1, 2)], "k string, c int, age int"
    )
    assert sorted(tuple(r) for r in group_count(df, ["k"]).fillna("-").collect()) == [("-", 1), ("a", 3), ("b", 1)]
    counts = indicator_counts(df, ["k"], {"qtd_um": F.col("c") == 1}).where("k = 'a'").first()
    assert (counts.total_pessoas, counts.qtd_um) == (3, 1)
    means = {r.k: r.m for r in group_mean(df, ["k"], "age", "m").collect()}
    assert means["a"] == 10.5 and means["b"] == 1.0


def test_roll_up_recomputes_rates_from_sums(spark):
    mart = spark.createDataFrame([("x", 10, 1, 0), ("x", 30, 3, 0), ("y", 0, 0, 0)], "k string, n long, q long, z long")
    out = {r.k: r for r in roll_up_rates(mart, ["k"], ["n"], {"pct": ("q", "n"), "zero": ("q", "z")}).collect()}
    assert (out["x"].n, out["x"].pct, out["x"].zero) == (40, 10.0, None)
    assert out["y"].pct is None
    raw = roll_up_rates(mart, ["k"], [], {"pct": ("q", "n")}, rounded=False).where("k = 'x'").first()
    assert raw.pct == pytest.approx(10.0)


def test_pivot_leaves_absent_period_null(spark):
    df = spark.createDataFrame([("a", "202009", 1.0), ("a", "202011", 3.0), ("b", "202010", 2.0)], "k string, ano_mes string, v double")
    out = {r.k: tuple(r)[1:] for r in pivot_periods(df, ["k"], "v", ["202009", "202010", "202011"]).collect()}
    assert out == {"a": (1.0, None, 3.0), "b": (None, 2.0, None)}


def test_layer_and_period_audits(spark):
    df = spark.createDataFrame([("202010", 5), ("202009", -1), ("202009", None), ("202009", 7)], "ano_mes string, idade int")
    summary = layer_summary(df).first()
    assert (summary.linhas, summary.colunas, summary.periodos) == (4, 2, 2)
    planned = spark.createDataFrame([("202009",), ("202010",), ("202012",)], "ano_mes string")
    assert [tuple(r) for r in period_counts(df, planned).collect()] == [("202009", 3), ("202010", 1), ("202012", 0)]
    assert [r[0] for r in distinct_periods(df).collect()] == ["202009", "202010"]
    audit = rejection_audit(df, valid_minimum("idade")).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (4, 2, 2)


def test_previous_period_follows_rows_not_calendar(spark):
    df = spark.createDataFrame([("202011", 3.0), ("202009", 1.0)], "ano_mes string, v double")
    out = [tuple(r) for r in previous_period(df, "v", "prev").orderBy("ano_mes").collect()]
    assert out == [("202009", 1.0, None), ("202011", 3.0, 1.0)]


def test_sort_and_top_k_order_nulls_and_ties(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 2.0)], "k string, v double")
    assert [r.k for r in sort_rows(df, ["-v", "k"]).collect()] == ["d", "a", "b", "c"]
    assert [r.k for r in sort_rows(df, ["v", "k"]).collect()] == ["c", "a", "b", "d"]
    assert [r.k for r in top_k(df, ["-v", "k"], 2).collect()] == ["d", "a"]


def test_typing_codes_is_refused_without_ansi_casts(spark):
    df = spark.createDataFrame([("1",)], "c string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(ValueError, match="ansi"):
            cast_codes(df, ["c"])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
