"""Exact half-up rounding of rates, means and changes."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveylake.functions.rates import (
    mean_half_up,
    percent,
    percent_or_null,
    percent_or_zero,
    point_delta,
    relative_change,
    unrounded_percent,
)


def half_up(value: Fraction, digits: int) -> float:
    scaled = value * 10**digits
    return float(Fraction(int(scaled + Fraction(1, 2)), 10**digits)) if scaled >= 0 else -half_up(-value, digits)


def rates(spark, pairs, fn, digits=2):
    df = spark.createDataFrame(pairs, "q long, n long")
    return [r[0] for r in df.select(fn("q", "n", digits)).collect()]


def test_known_values(spark):
    assert rates(spark, [(23, 160), (201, 20000), (1, 3), (2, 3), (0, 5), (5, 5)], percent) == [
        14.38,
        1.01,
        33.33,
        66.67,
        0.0,
        100.0,
    ]


def test_three_digits(spark):
    assert rates(spark, [(2, 8657), (4, 17138)], percent, 3) == [0.023, 0.023]


def test_rate_may_exceed_hundred(spark):
    assert rates(spark, [(2, 1)], percent_or_zero) == [200.0]


def test_zero_denominator(spark):
    assert rates(spark, [(0, 0)], percent_or_zero) == [0.0]
    assert rates(spark, [(0, 0)], percent_or_null) == [None]
    df = spark.createDataFrame([(1, 0)], "q long, n long")
    assert df.select(unrounded_percent("q", "n")).first()[0] is None


def test_large_counts_stay_exact(spark):
    n = 987_654_321_987
    q = n // 7
    got = rates(spark, [(q, n)], percent)[0]
    assert got == half_up(Fraction(100 * q, n), 2)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_matches_fraction_arithmetic(spark, pairs):
    pairs = [(min(q, n * 3), n) for q, n in pairs]
    got = rates(spark, pairs, percent)
    assert got == [half_up(Fraction(100 * q, n), 2) for q, n in pairs]


def test_mean(spark):
    df = spark.createDataFrame([(3705, 100), (1, 2), (1, 3)], "s long, n long")
    assert [r[0] for r in df.select(mean_half_up("s", "n", 1)).collect()] == [37.1, 0.5, 0.3]


def test_point_delta_and_relative_change(spark):
    df = spark.createDataFrame(
        [(2.09, 2.44), (2.32, 2.09), (1.0, 0.0), (1.0, None), (2.58, 2.01)], "cur double, prev double"
    )
    out = df.select(point_delta("cur", "prev").alias("d"), relative_change("cur", "prev").alias("r")).collect()
    assert [(r.d, r.r) for r in out] == [(-0.35, -14.34), (0.23, 11.0), (1.0, None), (None, None), (0.57, 28.36)]


@pytest.mark.parametrize("cur,prev", [(0.68, 0.78), (3.33, 3.0)])
def test_relative_change_sign_symmetry(spark, cur, prev):
    df = spark.createDataFrame([(cur, prev)], "cur double, prev double")
    value = df.select(relative_change("cur", "prev")).first()[0]
    expected = half_up(abs(Fraction(round(cur * 100) - round(prev * 100)) * 100 / round(prev * 100)), 2)
    assert value == (-expected if cur < prev else expected)
    assert df.select(F.lit(1)).count() == 1
