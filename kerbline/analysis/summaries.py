"""Aggregations shared by most reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import mean_amount, to_integer_cents
from kerbline.operators.derive import with_log_scale

AVG_HOURLY = "avg_earnings_per_hour"
LOG_AVG_HOURLY = f"log_{AVG_HOURLY}"
SUBTOTAL_COLUMNS = ("trip_count", "rated_trips", "hourly_cents")
# Ordered to match Spark's dayofweek numbering, 1 to 7.
WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def demand_and_earnings_aggs() -> list[Column]:
    """Return aggregate expressions for ``trip_count`` and mean hourly earnings.

    Trips are weighted equally; this is not total pay divided by total time.
    """
    return [
        F.count("*").alias("trip_count"),
        mean_amount("earnings_per_hour").alias(AVG_HOURLY),
    ]


def earnings_subtotal_aggs() -> list[Column]:
    """Return additive subtotal expressions for reports that aggregate in two stages."""
    aggs = (
        F.count("*"),
        F.count("earnings_per_hour"),
        F.sum(to_integer_cents("earnings_per_hour")),
    )
    return [agg.alias(name) for name, agg in zip(SUBTOTAL_COLUMNS, aggs)]


def mean_from_subtotals(hourly_cents: Column, non_null_count: Column) -> Column:
    return (F.try_divide(hourly_cents, non_null_count) / 100).alias(AVG_HOURLY)


def demand_and_earnings_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the output of ``earnings_subtotal_aggs``.

    The result matches applying ``demand_and_earnings_aggs`` directly to the trips.
    """
    avg_hourly = mean_from_subtotals(F.sum("hourly_cents"), F.sum("rated_trips"))
    return [F.sum("trip_count").alias("trip_count"), avg_hourly]


def zone_rank(metric_col: str, *partition_cols: str) -> Column:
    """Rank zones from 1 by descending metric value, breaking ties by the lower zone id.

    Use on summaries with one row per zone in each window partition, not on trip-level data.
    """
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc(metric_col), "pulocationid")
    )


def summarise_by_zone(
    trips: DataFrame, amount_cols: Sequence[str] = ("earnings_per_hour",)
) -> DataFrame:
    """Aggregate demand and mean dollar amounts by pickup zone, adding log values for map scales."""
    means = {f"avg_{name}": mean_amount(name) for name in amount_cols}
    trips_by_zone = trips.dropna(subset="pulocationid").groupBy("pulocationid")
    summary = trips_by_zone.agg(
        F.count("*").alias("trip_count"), *(means[name].alias(name) for name in means)
    )
    return reduce(with_log_scale, means, summary)


def summarise_by_hour_and_weekday(trips: DataFrame) -> DataFrame:
    """Aggregate demand and earnings by hour and weekday, omitting combinations with no trips."""
    group_cols = ["hour_of_day", "day_of_week"]
    return (
        trips.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(*demand_and_earnings_aggs())
    )


def pivot_weekdays(summary: DataFrame) -> DataFrame:
    """Pivot ``summarise_by_hour_and_weekday`` output to one row per hour.

    All seven weekday columns are always present.
    """
    means = (
        F.max(F.when(F.col("day_of_week") == day_number, F.col(AVG_HOURLY))).alias(name)
        for day_number, name in enumerate(WEEKDAYS, start=1)
    )
    return summary.groupBy("hour_of_day").agg(*means)
