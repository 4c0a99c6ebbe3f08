"""Analysis job: build the map and chart datasets from the curated table and zone data."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.analysis import maps, services, summaries
from kerbline.concurrency import run_concurrently
from kerbline.operators.zones import (
    to_geojson_features,
    build_zone_layer,
    write_geojson,
)
from kerbline.sources.curated import CuratedChunks, CuratedTable
from kerbline.sources.folder import DataFolder
from kerbline.sources.results import ResultFolder
from kerbline.study import DEFAULT_STUDY, Study


def analyse(
    table: CuratedTable | CuratedChunks,
    results: ResultFolder,
    inputs: DataFolder,
    study: Study = DEFAULT_STUDY,
    map_values: Sequence[maps.MapValue] = (),
) -> dict[str, DataFrame]:
    """Write the map and chart tables, then read them back and return them keyed by name.

    Each metric in ``map_values`` adds a ``<metric name>_map`` layer. Trips are scanned three times,
    reading two or three columns each time. Only the zone tables are read from ``inputs``.
    """
    trips_df = table.read()
    outputs: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        outputs[name] = results.save(name, df)
        return outputs[name]

    def write_maps() -> None:
        amounts = ["earnings_per_hour", *(metric.amount for metric in map_values)]
        zones_df, summary_df = run_concurrently(
            table.spark,
            lambda: write(
                "zones", build_zone_layer(inputs.zone_lookup(), inputs.zone_shapes())
            ),
            lambda: write(
                "zone_summary", summaries.summarise_by_zone(trips_df, amounts)
            ),
        )
        layers = {
            metric.name: maps.build_metric_layer(summary_df, zones_df, metric)
            for metric in map_values
        }
        run_concurrently(
            table.spark,
            lambda: write(
                "earnings_map", maps.build_earnings_layer(summary_df, zones_df)
            ),
            lambda: write("demand_map", maps.build_demand_layer(summary_df, zones_df)),
            lambda: write_geojson(to_geojson_features(zones_df), results),
            *(partial(write, f"{name}_map", layer) for name, layer in layers.items()),
        )

    def write_hourly_chart() -> None:
        hour_weekday_df = write(
            "hour_weekday", summaries.summarise_by_hour_and_weekday(trips_df)
        )
        write("hourly_chart", summaries.pivot_weekdays(hour_weekday_df))

    def write_box_plot() -> None:
        write("service_box", services.compute_box_plot_stats(trips_df, study))

    run_concurrently(table.spark, write_maps, write_hourly_chart, write_box_plot)
    return outputs


def summarise_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the job's outputs in long format, with the trip count and main metric per chart item."""
    zone_key = F.col("pulocationid").cast("string")
    hour_weekday_key = F.concat_ws(":", "hour_of_day", "day_of_week")

    def select_metrics(
        chart: str, output_name: str, item: Column, metric_column: str
    ) -> DataFrame:
        return outputs[output_name].select(
            F.lit(chart).alias("chart"),
            item.alias("item"),
            "trip_count",
            F.col(metric_column).cast("double").alias("measure"),
        )

    chart_dfs = [
        select_metrics(
            "zone_earnings", "zone_summary", zone_key, summaries.LOG_AVG_HOURLY
        ),
        select_metrics("zone_demand", "zone_summary", zone_key, "trip_count"),
        select_metrics(
            "service_median", "service_box", F.col("service_name"), "median"
        ),
        select_metrics(
            "hour_weekday", "hour_weekday", hour_weekday_key, summaries.AVG_HOURLY
        ),
    ]
    return reduce(DataFrame.union, chart_dfs)
