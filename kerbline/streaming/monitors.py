"""Streaming aggregations for monitoring incoming trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.analysis.summaries import demand_and_earnings_aggs
from kerbline.functions.clock import day_label
from kerbline.functions.logic import any_of
from kerbline.functions.numbers import finite_or_null
from kerbline.operators.cleaning import (
    TRIP_COLUMNS,
    TRIP_MEASURES,
    is_valid,
    filter_valid_trips,
)
from kerbline.operators.derive import with_earnings, with_time_parts
from kerbline.streaming.sinks import (
    StreamingTable,
    start_snapshot_sink,
    start_changelog_sink,
)
from kerbline.study import DEFAULT_STUDY, Study


def zone_hour_earnings(
    arrivals: DataFrame,
    folder: str,
    study: Study = DEFAULT_STUDY,
    interval: str | None = None,
) -> StreamingTable:
    """Track demand, mean hourly earnings and the latest pickup per zone and hour of day."""
    trips = with_time_parts(with_earnings(filter_valid_trips(arrivals, study)))
    summary = trips.groupBy("pulocationid", "hour_of_day").agg(
        *demand_and_earnings_aggs(), F.max("pickup_datetime").alias("last_pickup")
    )
    return start_snapshot_sink(summary, folder, interval)


def hourly_demand(
    arrivals: DataFrame,
    folder: str,
    study: Study = DEFAULT_STUDY,
    interval: str | None = None,
) -> StreamingTable:
    """Count total and per-service pickups by hour and zone, updating as late trips arrive.

    Rows outside the study are filtered out first, so state is bounded by its hours times its zones.
    """
    group_keys = ["pickup_hour", "pulocationid"]
    service_counts = (
        F.count_if(F.col("hvfhs_license_num") == code).alias(f"{name.lower()}_trips")
        for code, name in study.services.items()
    )
    trips = with_time_parts(filter_valid_trips(arrivals, study))
    counts = trips.groupBy(*group_keys).agg(
        F.count("*").alias("trip_count"), *service_counts
    )
    return start_changelog_sink(counts, group_keys, folder, interval)


def daily_retention(
    arrivals: DataFrame,
    folder: str,
    study: Study = DEFAULT_STUDY,
    interval: str | None = None,
) -> StreamingTable:
    """Count total, incomplete and valid rows per pickup day."""
    required_cols = (
        finite_or_null(F.col(name)) if name in TRIP_MEASURES else name
        for name in TRIP_COLUMNS
    )
    daily_counts = arrivals.groupBy(
        F.to_date("pickup_datetime").alias("pickup_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(any_of(map(F.isnull, required_cols))).alias("incomplete_count"),
        F.count_if(is_valid(study)).alias("valid_count"),
    )
    valid_ratio = F.col("valid_count") / F.col("row_count")
    report = daily_counts.withColumns(
        {"pickup_day": day_label("pickup_day"), "valid_share": valid_ratio}
    )
    return start_changelog_sink(report, ["pickup_day"], folder, interval)
