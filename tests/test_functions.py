"""Tests for column expressions, checked against plain Python equivalents."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from kerbline.functions import clock, vectors
from kerbline.functions.constants import create_literal_df, level_index
from kerbline.functions.numbers import mean_amount, round_to_cents
from tests.made_up import NULL_AND_NON_FINITE, make_df


def evaluate(spark, values, data_type, expression):
    """Evaluate an expression on column ``x`` for each value, preserving input order."""
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def written_cents(amount):
    if amount is None or not math.isfinite(amount):
        return None
    return float(
        Decimal(repr(amount)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
        )
    )


def test_round_to_cents_rounds_to_nearest_with_ties_away_from_zero(spark):
    rng = random.Random(1)
    ties = [(rng.randrange(10**digits) + 0.5) / 100 for digits in [*range(1, 15)] * 300]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    amounts = [1.005, 2.675, 0.125, 1e12, 1e308, *ties, *near_ties]
    amounts += [-amount for amount in amounts] + list(NULL_AND_NON_FINITE)
    assert evaluate(spark, amounts, "double", round_to_cents("x")) == list(
        map(written_cents, amounts)
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(), min_size=20, max_size=200))
def test_round_to_cents_matches_decimal_rounding_for_any_double(spark, amounts):
    assert evaluate(spark, amounts, "double", round_to_cents("x")) == list(
        map(written_cents, amounts)
    )


def test_round_to_cents_avoids_negative_zero(spark):
    (rounded,) = evaluate(spark, [-0.001], "double", round_to_cents("x"))
    assert math.copysign(1, rounded) == 1


def test_mean_amount_returns_identical_doubles_for_equal_means(spark):
    rows = [("a", 0.1), ("a", 0.2), ("a", 0.3), ("b", 0.2)]
    means_df = (
        make_df(spark, rows, "key string, x double")
        .groupBy("key")
        .agg(mean_amount("x"))
    )
    assert dict(means_df.collect()) == {"a": 0.2, "b": 0.2}


def test_timestamps_are_truncated_without_timezone_conversion(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59)
    timestamps = [in_dst_gap, before_epoch, datetime(2023, 11, 5, 1), None]
    assert evaluate(
        spark, timestamps, "timestamp_ntz", clock.truncate_to_hour("x")
    ) == [timestamp and timestamp.replace(minute=0) for timestamp in timestamps]
    labels = evaluate(spark, timestamps, "timestamp_ntz", clock.month_label("x"))
    assert labels == ["2024-03", "1969-12", "2023-11", "unknown"]


def test_truncate_to_hour_can_be_used_twice_in_one_projection(spark):
    hours = F.array(
        clock.truncate_to_hour("x"),
        clock.truncate_to_hour(F.expr("x + INTERVAL 40 MINUTES")),
    )
    actual = evaluate(spark, [datetime(2023, 5, 1, 8, 30)], "timestamp_ntz", hours)
    assert actual == [[datetime(2023, 5, 1, 8), datetime(2023, 5, 1, 9)]]


@pytest.mark.parametrize(
    ("kind", "levels", "values"),
    [
        ("bigint", [7, -2, 263], [263, -2, 7, 8, 264, -(2**63), 2**32 + 7, None]),
        ("bigint", [2**40, 1], [1, 2**40, 2, None]),
        ("string", ["rain", "", 'a"b', "é"], ["é", "", "Rain", 'a"b', None]),
        ("int", [], [1, None]),
    ],
)
def test_level_index_returns_list_position_or_null(spark, kind, levels, values):
    field = make_df(spark, [], f"x {kind}").schema["x"]
    actual = evaluate(spark, values, kind, level_index(field, list(map(str, levels))))
    assert actual == [
        levels.index(value) if value in levels else None for value in values
    ]


def test_one_hot_encodes_last_level_as_zero_vector(spark):
    assert evaluate(spark, [0, 1, 2, None], "int", vectors.one_hot(F.col("x"), 2)) == [
        Vectors.dense(1, 0),
        Vectors.dense(0, 1),
        Vectors.dense(0, 0),
        None,
    ]


def test_vector_accessors_agree_on_dense_and_sparse_vectors(spark):
    rows = [(Vectors.dense(2, 0, -1),), (Vectors.sparse(3, {0: 2, 2: -1}),)]
    accessors = (
        vectors.vector_width,
        vectors.nonzero_positions,
        vectors.nonzero_amounts,
    )
    df = spark.createDataFrame(rows, ["v"]).select(
        *(accessor("v") for accessor in accessors)
    )
    assert df.collect() == [(3, [0, 2], [2.0, -1.0])] * 2


def test_create_literal_df_preserves_precision_and_nulls(spark):
    rows = [{"x": 0.1 + 0.2, "day": "2023-05-01", "undeclared": 1}, {"x": None}]
    assert create_literal_df(spark, rows, "x double, day date").collect() == [
        (0.1 + 0.2, date(2023, 5, 1)),
        (None, None),
    ]
