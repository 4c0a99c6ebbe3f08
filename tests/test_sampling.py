"""Tests that samples are reproducible subsets of approximately the expected size."""

import math
from collections import Counter

import pytest

from kerbline.operators.cleaning import TRIP_COLUMNS
from kerbline.operators.sampling import hash_sample
from kerbline.queries import samples, shared_sql
from kerbline.queries.cleaning import drop_columns
from tests.comparison import run_sql


def is_plausible_size(sample_size, total, fraction):
    return abs(sample_size - fraction * total) <= 6 * math.sqrt(fraction * total) + 6


@pytest.mark.parametrize("query", [samples.sample_trips, samples.sample_rows])
def test_sample_is_uniform_reproducible_subset(spark, medium_dir, query):
    all_rows = drop_columns(spark, medium_dir).collect()
    sampled_rows = query(spark, medium_dir).collect()
    assert (
        Counter(sampled_rows)
        == Counter(query(spark, medium_dir).collect())
        <= Counter(all_rows)
    )
    assert is_plausible_size(len(sampled_rows), len(all_rows), 0.05)
    for key in ("pulocationid", "hvfhs_license_num"):
        sample_sizes, totals = (
            Counter(row[key] for row in rows) for rows in (sampled_rows, all_rows)
        )
        assert all(
            is_plausible_size(sample_sizes[value], totals[value], 0.05)
            for value in totals
        )


def test_hash_sample_is_partition_independent_and_subset_of_larger_sample(
    spark, small_dir
):
    trips = drop_columns(spark, small_dir)
    small_sample, repartitioned_sample, large_sample = (
        Counter(hash_sample(df, TRIP_COLUMNS, fraction).collect())
        for df, fraction in ((trips, 0.1), (trips.repartition(5), 0.1), (trips, 0.3))
    )
    assert small_sample == repartitioned_sample < large_sample


@pytest.mark.parametrize(
    ("query", "keys", "fraction"),
    [
        (samples.sampled_zone_summary, ["pulocationid"], 0.05),
        (samples.sampled_hour_weekday_earnings, ["hour_of_day", "day_of_week"], 0.01),
    ],
)
def test_sampled_aggregates_approximate_full_aggregates(
    spark, medium_dir, query, keys, fraction
):
    trips = run_sql(
        f"WITH {shared_sql.TRIPS_CTE} SELECT * FROM valid", medium_dir
    ).to_pandas()
    rows_by_key = {row[: len(keys)]: row for row in query(spark, medium_dir).collect()}
    assert is_plausible_size(
        sum(row.sample_count for row in rows_by_key.values()), len(trips), fraction
    )
    for key, group in trips.groupby(keys):
        hourly_earnings, row = group.earnings_per_hour, rows_by_key.pop(key, None)
        assert is_plausible_size(
            row.sample_count if row else 0, len(hourly_earnings), fraction
        )
        if row is None:
            continue
        mean = row.avg_earnings_per_hour
        sample_size = row.sample_count
        value_range = hourly_earnings.max() - hourly_earnings.min()
        assert hourly_earnings.min() <= mean <= hourly_earnings.max()
        margin = (
            6 * hourly_earnings.std(ddof=0) / math.sqrt(sample_size)
            + 12 * value_range / sample_size
        )
        assert mean == pytest.approx(hourly_earnings.mean(), abs=margin + 1e-9)
        if query is samples.sampled_zone_summary:
            assert row.log_avg_earnings_per_hour == pytest.approx(math.log1p(mean))
    assert not rows_by_key
