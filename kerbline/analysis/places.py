"""Earnings and demand by pickup location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analysis import summaries
from kerbline.analysis.summaries import AVG_HOURLY, zone_rank
from kerbline.functions.logic import all_of
from kerbline.functions.numbers import to_integer_cents
from kerbline.operators.derive import SECONDS_PER_HOUR
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.outliers import OutlierFilter
from kerbline.study import DEFAULT_STUDY, Study

TOP_ZONES = 3
UNKNOWN_BOROUGH = "Unknown"
# Up to this many zones, the route table has at most a million rows of three numeric columns.
_MAX_ZONES_FOR_ROUTE_BROADCAST = 1000


def with_borough(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the pickup zone's ``borough``, or ``Unknown`` if it is missing from the lookup table."""
    boroughs = broadcast_if_small(lookup.select("locationid", "borough"))
    return _with_zone_details(trips, boroughs).fillna({"borough": UNKNOWN_BOROUGH})


def get_top_earning_zones(
    trips: DataFrame, lookup: DataFrame, *group_cols: str, top_n: int = TOP_ZONES
) -> DataFrame:
    """Return the top-earning zones with their names, overall or per ``group_cols`` group."""
    summary = trips.groupBy(*group_cols, "pulocationid").agg(
        *summaries.demand_and_earnings_aggs()
    )
    ranked_df = summary.withColumn("zone_rank", zone_rank(AVG_HOURLY, *group_cols))
    top_zones = _with_zone_details(
        ranked_df.filter(F.col("zone_rank") <= top_n), lookup
    )
    return top_zones.select(
        *group_cols, "zone_rank", "pulocationid", "zone_name", "trip_count", AVG_HOURLY
    )


def summarise_by_borough_and_airport(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate demand and earnings by borough, split into airport and non-airport zones."""
    zone_totals = trips.groupBy("pulocationid").agg(
        *summaries.earnings_subtotal_aggs(),
        F.sum(to_integer_cents("earnings")).alias("cents"),
        F.sum("trip_miles").alias("miles"),
    )
    is_airport = F.col("service_zone").eqNullSafe("Airport")
    borough_summary = (
        _with_zone_details(zone_totals, lookup)
        .fillna({"borough": UNKNOWN_BOROUGH})
        .groupBy("borough", is_airport.alias("is_airport"))
        .agg(
            *summaries.demand_and_earnings_rollup_aggs(),
            (F.sum("cents") / 100).alias("total_earnings"),
            (F.sum("miles") / F.sum("trip_count")).alias("avg_trip_miles"),
        )
    )
    trip_share = F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy())
    return borough_summary.select(
        "borough",
        "is_airport",
        "trip_count",
        trip_share.alias("trip_share"),
        "total_earnings",
        "avg_trip_miles",
        AVG_HOURLY,
    )


def compute_monthly_trends(trips: DataFrame) -> DataFrame:
    """Compute each zone's monthly metrics, rank and ratios to the previous calendar month."""
    summary = trips.groupBy("pulocationid", "year", "month").agg(
        *summaries.demand_and_earnings_aggs()
    )
    summary = summary.withColumn("month_no", F.col("year") * 12 + F.col("month"))
    prev_month_window = (
        Window.partitionBy("pulocationid").orderBy("month_no").rangeBetween(-1, -1)
    )

    def month_over_month_ratio(metric_col: str) -> Column:
        return F.try_divide(metric_col, F.max(metric_col).over(prev_month_window))

    return summary.withColumns(
        {
            "zone_rank": zone_rank(AVG_HOURLY, "month_no"),
            "demand_ratio": month_over_month_ratio("trip_count"),
            "earnings_ratio": month_over_month_ratio(AVG_HOURLY),
        }
    ).drop("month_no")


def compute_return_adjusted_earnings(
    trips: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute hourly earnings and rank per zone, with and without an unpaid return trip.

    Return time is the mean duration of trips on the reverse route, falling back to the trip's own
    duration, and is zero for same-zone trips. ``trips`` must contain only the study's valid trips.
    """
    return_times = (
        trips.filter(F.col("dolocationid").between(study.first_zone, study.last_zone))
        .groupBy("dolocationid", "pulocationid")
        .agg(F.avg("trip_time"))
        .toDF("pulocationid", "dolocationid", "seconds_back")
    )
    if study.last_zone - study.first_zone < _MAX_ZONES_FOR_ROUTE_BROADCAST:
        return_times = F.broadcast(return_times)

    is_same_zone = F.col("dolocationid") == F.col("pulocationid")
    return_seconds = F.when(is_same_zone, 0.0).otherwise(
        F.coalesce("seconds_back", "trip_time")
    )
    scaled_earnings = (F.col("driver_pay") + F.col("tips")) * SECONDS_PER_HOUR
    zone_summary = (
        trips.join(return_times, ["pulocationid", "dolocationid"], "left")
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(scaled_earnings / F.col("trip_time")).alias("gross_per_hour"),
            F.avg(scaled_earnings / (F.col("trip_time") + return_seconds)).alias(
                "net_per_hour"
            ),
        )
    )
    return zone_summary.withColumns(
        {
            "gross_rank": zone_rank("gross_per_hour"),
            "net_rank": zone_rank("net_per_hour"),
        }
    )


def summarise_trimming_impact(
    trips: DataFrame, outlier_filter: OutlierFilter
) -> DataFrame:
    """Compare trip counts and mean earnings per zone before and after outlier removal."""
    is_inlier = F.col("kept")
    flagged_df = trips.withColumn(
        "kept", all_of(fence.admits() for fence in outlier_filter.fences)
    )
    return flagged_df.groupBy("pulocationid").agg(
        F.count("*").alias("valid_trips"),
        F.count_if(is_inlier).alias("kept_trips"),
        (F.count_if(is_inlier) / F.count("*")).alias("kept_share"),
        F.avg("earnings").alias("avg_earnings_before"),
        F.avg(F.when(is_inlier, F.col("earnings"))).alias("avg_earnings_after"),
    )


def _with_zone_details(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return df.join(
        lookup.withColumnRenamed("locationid", "pulocationid"), "pulocationid", "left"
    )
