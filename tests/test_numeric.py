"""Exact half-away-from-zero rounding of decimal ratios."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from stockroom.functions.numeric import exact_round_ratio, round_ratio

CENTS = st.integers(min_value=-10**14, max_value=10**14)


def _expected(a, b):
    if b == 0:
        return None
    # Exact rational rounding: sign * floor((2|a| * 100 + |b|) / (2|b|)) / 100.
    n = 200 * abs(a) + abs(b)
    v = Decimal(n // (2 * abs(b))) / 100
    return -v if (a < 0) != (b < 0) and v != 0 else v


def _check(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(38,2), b decimal(38,2)")
    got = df.select(round_ratio("a", "b").alias("r"), exact_round_ratio("a", "b").alias("e")).collect()
    for (a, b), r in zip(pairs, got):
        exp = _expected(a, b)
        assert r["r"] == exp and r["e"] == exp, (a, b, r, exp)


def test_boundaries(spark):
    _check(spark, [(2010001, 2000001), (201, 200), (-201, 200), (201, -200), (1, 3), (2, 3), (0, 5),
                   (5, 0), (100499999, 100000000), (100500000, 100000000), (10**16, 3), (-7, 2)])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=1, max_size=50))
def test_random_ratios(spark, pairs):
    _check(spark, pairs)
