"""Choropleth map layers: a metric value and colour class per zone, plus markers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analysis.places import TOP_ZONES
from kerbline.analysis.summaries import AVG_HOURLY, LOG_AVG_HOURLY, zone_rank
from kerbline.functions.logic import first_match
from kerbline.operators.zones import with_centroid

COLOUR_CLASSES = 6

_MARKER_AND_SHAPE_COLUMNS = (
    "marker_rank",
    "marker_text",
    "latitude",
    "longitude",
    "outline",
)


@dataclass(frozen=True)
class MapValue:
    """The metric shown on a map: the per-zone mean of a dollar ``amount``, or ln(1 + mean)."""

    amount: str = "earnings_per_hour"
    log: bool = False

    @property
    def name(self) -> str:
        """The metric's column name in a zone summary."""
        return f"{'log_' if self.log else ''}avg_{self.amount}"


def colour_class(metric_col: str, num_classes: int = COLOUR_CLASSES) -> Column:
    """Assign each zone to a 1-based, equal-width bin between the metric's minimum and maximum.

    The maximum falls in the last bin. If all values are equal they fall in bin 1. Nulls stay null.
    """
    value = F.col(metric_col)
    global_window = Window.partitionBy()
    min_value = F.min(value).over(global_window)
    max_value = F.max(value).over(global_window)
    bin_index = F.floor(
        F.try_divide(num_classes * (value - min_value), max_value - min_value)
    )
    return F.when(
        value.isNotNull(), F.least(F.zeroifnull(bin_index) + 1, F.lit(num_classes))
    ).cast("int")


def join_zone_metrics(
    zones: DataFrame, summary: DataFrame, how: str = "left"
) -> DataFrame:
    """Join metrics to zones. By default, zones with no trips are kept and flagged ``is_missing``."""
    joined_df = zones.join(summary, F.col("locationid") == F.col("pulocationid"), how)
    return joined_df.withColumn("is_missing", F.col("pulocationid").isNull()).drop(
        "pulocationid"
    )


def build_metric_layer(
    summary: DataFrame, zones: DataFrame, metric: MapValue, num_markers: int = TOP_ZONES
) -> DataFrame:
    """Build the layer for one metric, with markers showing its value on the top drawable zones.

    The colour scale spans all zones with trips, including those that cannot be drawn.
    """
    metric_cols = {
        "zone_value": F.col(metric.name),
        "value_class": colour_class(metric.name),
    }
    layer = _with_markers(summary.withColumns(metric_cols), zones, metric, num_markers)
    return layer.select(
        "locationid", "zone_name", *metric_cols, *_MARKER_AND_SHAPE_COLUMNS
    )


def build_earnings_layer(
    summary: DataFrame, zones: DataFrame, num_markers: int = TOP_ZONES
) -> DataFrame:
    """Build one layer with raw and log-scale hourly earnings. Markers show the log value."""
    class_cols = {
        "raw_class": colour_class(AVG_HOURLY),
        "log_class": colour_class(LOG_AVG_HOURLY),
    }
    layer = _with_markers(
        summary.withColumns(class_cols), zones, MapValue(log=True), num_markers
    )
    metric_cols = (AVG_HOURLY, LOG_AVG_HOURLY)
    return layer.select(
        "locationid", "zone_name", *metric_cols, *class_cols, *_MARKER_AND_SHAPE_COLUMNS
    )


def build_demand_layer(summary: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the demand layer. The colour scale spans all zones with trips, drawable or not."""
    binned_df = summary.withColumn("demand_class", colour_class("trip_count"))
    return join_zone_metrics(zones, binned_df).select(
        "locationid", "shape_id", "trip_count", "demand_class", "is_missing", "outline"
    )


def check_zone_coverage(
    trips: DataFrame, lookup: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Return the map coverage status of every zone id found in any of the three tables."""
    trips_by_zone = trips.groupBy(F.col("pulocationid").alias("locationid"))
    shape_counts = shapes.groupBy("locationid").agg(F.count("*").alias("shape_count"))
    coverage = (
        trips_by_zone.agg(F.count("*").alias("trip_count"))
        .join(shape_counts, "locationid", "full")
        .join(
            lookup.select("locationid", F.lit(True).alias("in_lookup")),
            "locationid",
            "full",
        )
        .dropna(subset="locationid")
        .fillna({"trip_count": 0, "shape_count": 0, "in_lookup": False})
    )
    status_conditions = {
        "unmapped": ~F.col("in_lookup") | (F.col("shape_count") == 0),
        "no_data": F.col("trip_count") == 0,
    }
    return coverage.withColumn(
        "map_status", first_match(status_conditions, otherwise="mapped")
    )


def _with_markers(
    summary: DataFrame, zones: DataFrame, metric: MapValue, num_markers: int
) -> DataFrame:
    drawable_zones = zones.select(
        F.col("locationid").alias("pulocationid"), F.lit(True).alias("is_drawn")
    )
    mean_col = MapValue(metric.amount).name
    rank = zone_rank(mean_col, "is_drawn")
    marker_rank = F.when(F.col(mean_col).isNotNull() & (rank <= num_markers), rank)
    ranked_df = summary.join(drawable_zones, "pulocationid", "left").withColumn(
        "marker_rank", marker_rank
    )
    has_marker = F.col("marker_rank").isNotNull()
    marker_text = F.concat(
        "zone_name", F.format_string(" -> %.2f", F.round(metric.name, 2))
    )
    layer = with_centroid(join_zone_metrics(zones, ranked_df), only_if=has_marker)
    return layer.withColumn("marker_text", F.when(has_marker, marker_text))
