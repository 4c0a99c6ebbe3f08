"""Tests that compare quantiles and outlier bounds with sort-based Python reference results."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.operators import outliers, quantiles
from kerbline.queries import shared_sql
from kerbline.queries.earnings import service_box_stats_approx
from kerbline.queries.outliers import approx_quartiles, trim_outliers_approx
from kerbline.sources.results import ResultFolder
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import NULL_AND_NON_FINITE, make_df

RNG = random.Random(3)
DISTRIBUTIONS = {
    "cents": [round(RNG.lognormvariate(3, 1), 2) for _ in range(2000)],
    "both signs": [RNG.gauss(0, 1e-3) for _ in range(2000)] + [0.0, -0.0],
    "one narrow band": [5 + RNG.random() * 1e-11 for _ in range(2000)] + [5.0001],
    "one hot value": [1.5] * 900 + [1.5 + RNG.gauss(0, 1e-6) for _ in range(1100)],
    "huge": [RNG.uniform(1, 1.7) * 1e308 * RNG.choice([1, -1]) for _ in range(50)],
    "single": [4.0],
}


def column(spark, values):
    return make_df(spark, [(value,) for value in values], "x double")


def has_rank_near(sorted_values, value, probability):
    """Return whether the value occurs within 1% rank error of the target quantile."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = probability * len(sorted_values)
    tolerance = 0.01 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def load_valid_trips(data_dir):
    return run_sql(
        f"WITH {shared_sql.TRIPS_CTE} SELECT * FROM valid", data_dir
    ).to_pandas()


@pytest.mark.parametrize("spread", DISTRIBUTIONS)
def test_column_quantiles_are_exact_or_within_rank_error(spark, spread):
    sorted_values = sorted(DISTRIBUTIONS[spread])
    probabilities = quantiles.QUARTILES
    df = column(spark, [*DISTRIBUTIONS[spread], *NULL_AND_NON_FINITE])

    exact = quantiles.compute_column_quantiles(df, ["x"], probabilities)["x"]
    assert exact.rows == len(sorted_values) + len(NULL_AND_NON_FINITE)
    assert exact.values == {
        p: sorted_values[math.ceil(p * len(sorted_values)) - 1] for p in probabilities
    }

    approx = quantiles.compute_column_quantiles(
        df, ["x"], probabilities, rank_error=0.01
    )["x"]
    assert all(has_rank_near(sorted_values, approx.values[p], p) for p in probabilities)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=40), st.floats(0, 1))
def test_quantile_is_exact_for_arbitrary_values_and_probability(
    spark, values, probability
):
    result = quantiles.compute_column_quantiles(
        column(spark, values), ["x"], [probability]
    )["x"]
    assert (
        result.values[probability]
        == sorted(values)[max(math.ceil(probability * len(values)), 1) - 1]
    )


def test_approximate_quartiles_are_independent_of_partitioning(spark):
    df = column(spark, DISTRIBUTIONS["cents"])
    assert outliers.fit_bounds(df.coalesce(1), "x") == outliers.fit_bounds(
        df.repartition(7), "x"
    )


@pytest.mark.parametrize("few_groups", [False, True])
def test_grouped_quantiles_interpolate_like_numpy(spark, few_groups):
    groups = {name: values for name, values in DISTRIBUTIONS.items() if name != "huge"}
    groups[None] = [3.0, 1.0]
    rows = [
        (name, x)
        for name, values in groups.items()
        for x in (*values, *NULL_AND_NON_FINITE)
    ]
    values = quantiles.to_weighted_values(
        make_df(spark, rows, "name string, x double"), "x", ["name"]
    )
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    assert_same_rows(
        quantiles.compute_grouped_quantiles(
            values, ["name"], probabilities, few_groups
        ).collect(),
        [
            (name, len(xs), *np.quantile(xs, list(probabilities.values())))
            for name, xs in groups.items()
        ],
        tolerance=1e-13,
    )


def test_zero_iqr_keeps_only_quartile_value_and_warns(spark, caplog):
    tips = column(spark, [0.0] * 90 + [2.0] * 10)
    assert (
        tips.where(
            outliers.fit_bounds(tips, "x", outliers.EXACT_RANK_ERROR).admits()
        ).count()
        == 90
    )
    assert "no other value is kept" in caplog.text


def test_bounds_fitted_without_finite_values_reject_all_rows(spark):
    bounds = outliers.fit_bounds(column(spark, NULL_AND_NON_FINITE), "x")
    assert bounds == outliers.OutlierBounds("x", rows_in=4)
    assert column(spark, [1.0]).where(bounds.admits()).isEmpty()


def test_null_rows_widen_bounds_and_floor_can_be_disabled(spark):
    df = column(spark, [-2.0, -1.0, 1.0, 2.0] + [None] * 96)
    bounds = outliers.fit_bounds(df, "x", outliers.EXACT_RANK_ERROR, floor=-math.inf)
    assert bounds.lower_fence == -2 - (math.sqrt(math.log(100)) - 0.5) * 3


def test_approx_quartiles_are_within_rank_error(spark, awkward_dir):
    raw_trips = run_sql("FROM raw_trips", awkward_dir).to_pandas()
    profile = approx_quartiles(spark, awkward_dir).collect()
    assert [row.column_name for row in profile] == list(shared_sql.MEASURES[:4])
    for name, count, q1, q3 in profile:
        sorted_values = sorted(filter(math.isfinite, raw_trips[name]))
        assert count == len(sorted_values)
        assert has_rank_near(sorted_values, q1, 0.25) and has_rank_near(
            sorted_values, q3, 0.75
        )


def test_approx_outlier_trimming_applies_steps_sequentially(
    spark, medium_dir, tmp_path, monkeypatch
):
    results = ResultFolder(spark, str(tmp_path))
    monkeypatch.setattr("kerbline.queries.outliers.scratch_results", lambda *_: results)
    trips = load_valid_trips(medium_dir)
    steps = trim_outliers_approx(spark, medium_dir).collect()
    assert [(s.step_no, s.column_name) for s in steps] == list(
        enumerate(shared_sql.MEASURES, 1)
    )
    for step in steps:
        sorted_values = sorted(trips[step.column_name])
        assert has_rank_near(sorted_values, step.q1, 0.25) and has_rank_near(
            sorted_values, step.q3, 0.75
        )
        margin = (math.sqrt(math.log(len(trips))) - 0.5) * (step.q3 - step.q1)
        assert (step.lower_fence, step.upper_fence) == (
            max(step.q1 - margin, 0),
            step.q3 + margin,
        )
        trips = trips[
            trips[step.column_name].between(step.lower_fence, step.upper_fence)
        ]
        assert (step.rows_in, step.rows_out) == (len(sorted_values), len(trips))
    trimmed_df = spark.read.parquet(results.path("trimmed_trips"))
    assert_same_rows(
        trimmed_df.collect(), trips[trimmed_df.columns].itertuples(index=False)
    )


def test_approx_box_stats_are_consistent_with_quartiles(spark, medium_dir):
    trips = load_valid_trips(medium_dir)
    stats_by_service = {
        stats.service_name: stats
        for stats in service_box_stats_approx(spark, medium_dir).collect()
    }
    for code, name in {"HV0003": "Uber", "HV0005": "Lyft"}.items():
        stats, hourly_earnings = stats_by_service[name], np.sort(
            trips.earnings_per_hour[trips.hvfhs_license_num == code]
        )
        for probability, quartile in {
            0.25: stats.q1,
            0.5: stats.median,
            0.75: stats.q3,
        }.items():
            assert has_rank_near(
                hourly_earnings, round(math.expm1(quartile), 2), probability
            )
        log_earnings = np.log1p(hourly_earnings)
        margin = 1.5 * (stats.q3 - stats.q1)
        low_mask = log_earnings < stats.q1 - margin
        high_mask = log_earnings > stats.q3 + margin
        assert stats.trip_count == len(log_earnings)
        assert (stats.outliers_low, stats.outliers_high) == (
            sum(low_mask),
            sum(high_mask),
        )
        assert stats.whisker_low == pytest.approx(log_earnings[~low_mask][0])
        assert stats.whisker_high == pytest.approx(log_earnings[~high_mask][-1])
