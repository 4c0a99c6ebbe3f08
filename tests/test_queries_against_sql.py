"""Tests that every query with a ``*_SQL`` statement matches DuckDB's result for that statement."""

import inspect

import pytest

from kerbline.cli import discover_queries
from kerbline.queries import jobs, streams
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
FAST_QUERIES = [
    name
    for name in STATEMENTS
    if inspect.getmodule(QUERIES[name]) not in (jobs, streams)
]

# Queries that still return a row, or have an undefined statistic, when the input is empty.
EMPTY_INPUT_QUERIES = [
    "cleaning_funnel",
    "distance_baseline_metrics",
    "fare_leakage_check",
    "outlier_rule_comparison",
    "run_all_stages",
    "saved_run_report",
    "stream_hourly_demand",
    "stream_trips_and_weather",
    "table_shapes",
    "time_split",
    "trip_null_counts",
    "write_trips_by_month",
]

# Queries that divide by a measure of dispersion or encode a categorical column.
CONSTANT_INPUT_QUERIES = [
    "assemble_features",
    "distance_baseline_metrics",
    "earnings_map_layer",
    "fare_leakage_check",
    "one_hot_trips",
    "prepare_weather",
    "run_all_stages",
    "service_box_stats",
    "standardise_trips",
]

CASES = {
    "awkward": STATEMENTS,
    "small": FAST_QUERIES,
    "empty": EMPTY_INPUT_QUERIES,
    "constant": CONSTANT_INPUT_QUERIES,
}


@pytest.mark.parametrize(
    ("data_dir", "name"),
    [(dataset, name) for dataset, names in CASES.items() for name in names],
    indirect=["data_dir"],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)
