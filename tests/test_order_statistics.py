"""Test exact quantiles, ranks and counts against an in-memory sort of the same values."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookspark.operators import order_statistics
from bookspark.operators.approximate_ranks import with_approximate_percentiles
from bookspark.operators.order_statistics import QUARTILES, OrderStatistics
from bookspark.operators.search import with_count_below

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "one value": np.array([4.5]),
    "all equal": np.full(50, 0.1),
    "a third tied": np.concatenate([RNG.normal(size=2000), np.full(1000, 0.25)]),
    "tightly clustered": 0.37 + RNG.normal(size=40_000) * 1e-13,
    "all magnitudes": np.concatenate(
        [10.0 ** RNG.integers(-300, 300, 300), [-1e300, -0.0, 0.0]]
    ),
    "small whole numbers": RNG.integers(-3, 9, 500).astype(float),
}


def make_values_df(spark, values):
    df = spark.createDataFrame(pd.DataFrame({"x": values}), "x double")
    return df.union(spark.sql("SELECT NULL"))


def make_order_statistics(spark, values):
    return OrderStatistics(make_values_df(spark, values), {"x": F.col("x")})


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_quantiles_and_counts_are_exact(spark, shape):
    values = DISTRIBUTIONS[shape]
    stats = make_order_statistics(spark, values)
    probabilities = [Fraction(step, 10) for step in range(11)]
    expected = np.quantile(values, np.array(probabilities, float))
    np.testing.assert_allclose(
        stats.quantiles(probabilities)["x"], expected, rtol=1e-12
    )
    assert stats.counts_below("x", expected) == [
        (values < threshold).sum() for threshold in expected
    ]
    assert (stats.count("x"), stats.maximum("x")) == (len(values), values.max())


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=12)
)
def test_ties_at_matches_sorted_order(spark, values):
    ties = make_order_statistics(spark, values).ties_at({"x": range(len(values))})["x"]
    assert [tie.value for tie in ties] == sorted(values)
    assert [tie.before for tie in ties] == [
        sum(v < tie.value for v in values) for tie in ties
    ]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_rank_scale_matches_average_rank_scores(spark, shape):
    values = DISTRIBUTIONS[shape]
    scale = make_order_statistics(spark, values).rank_scales()["x"]
    scored_pdf = (
        make_values_df(spark, values)
        .withColumn("score", scale.score(F.col("x")))
        .toPandas()
    )
    np.testing.assert_array_equal(
        scored_pdf.score, np.ceil(5 * scored_pdf.x.rank() / len(values))
    )


def test_weights_are_treated_as_frequencies(spark):
    df = spark.createDataFrame(
        [(1.0, 3), (2.0, 0), (5.0, 1), (9.0, 2)], "x double, copies int"
    )
    stats = OrderStatistics(df, {"x": F.col("x")}, weight=F.col("copies"))
    expected = np.quantile([1, 1, 1, 5, 9, 9], [0.25, 0.5, 0.75])
    assert stats.quantiles(QUARTILES)["x"] == list(expected)


def test_quantiles_are_none_without_finite_values(spark):
    stats = make_order_statistics(spark, [math.inf, math.nan])
    assert stats.quantiles(QUARTILES) == {"x": [None] * 3}
    assert stats.maximum("x") is None


def test_result_size_per_pass_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "PARTS_PER_CELL", 8)
    monkeypatch.setattr(order_statistics, "LISTED_CELL_ROWS", 9)
    result_sizes = []
    original_count_cells = OrderStatistics._count_cells

    def count_cells_spy(self, *args):
        cells = original_count_cells(self, *args)
        result_sizes.extend(map(len, cells))
        return cells

    monkeypatch.setattr(OrderStatistics, "_count_cells", count_cells_spy)
    values = DISTRIBUTIONS["tightly clustered"]
    (tie,) = make_order_statistics(spark, values).ties_at({"x": [12_345]})["x"]
    assert tie.value == np.sort(values)[12_345]
    assert len(result_sizes) > 3 and max(result_sizes) <= 9


@pytest.mark.parametrize("constants", [[], [3], [1, 3, 3, 6], list(range(0, 16, 2))])
def test_binary_search_counts_constants_below_value(spark, constants):
    rows = with_count_below(spark.range(-1, 18), "below", "id", constants).collect()
    assert [row.below for row in rows] == [
        sum(c < row.id for c in constants) for row in rows
    ]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_approximate_percentiles_are_within_tolerance_and_monotonic(spark, shape):
    ranked_pdf = with_approximate_percentiles(
        make_values_df(spark, DISTRIBUTIONS[shape]), {"share": "x"}
    ).toPandas()
    np.testing.assert_allclose(
        ranked_pdf.share, ranked_pdf.x.rank(pct=True), atol=0.003
    )
    non_null_pdf = ranked_pdf.dropna().sort_values("x")
    assert non_null_pdf.share.is_monotonic_increasing
    assert non_null_pdf.groupby("x").share.nunique().max() == 1
    assert non_null_pdf.share.between(0, 1, inclusive="right").all()
