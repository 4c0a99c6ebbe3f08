"""Test rankings, trends and return-adjusted earnings against hand-calculated results."""

from datetime import datetime

import pytest

from kerbline.analysis import maps, places, summaries
from kerbline.operators.derive import with_earnings, with_time_parts
from kerbline.operators.zones import build_zone_layer
from kerbline.schemas import RAW_TRIPS, ZONE_LOOKUP, ZONE_SHAPES
from tests.made_up import make_df, make_square, make_trip


def make_one_hour_trip(zone, hourly_pay, **overrides):
    """Return a one-hour trip record with the given pickup zone and pay."""
    return (
        make_trip(pulocationid=zone, driver_pay=hourly_pay, tips=0.0, trip_time=3600)
        | overrides
    )


def make_trips_df(spark, *trips):
    return with_time_parts(with_earnings(make_df(spark, list(trips), RAW_TRIPS)))


def test_ranking_breaks_ties_by_lowest_zone_id_and_keeps_unmatched_zones(spark):
    trips_df = make_trips_df(
        spark,
        make_one_hour_trip(9, 10.1),
        make_one_hour_trip(9, 10.3),
        make_one_hour_trip(4, 10.2),
        make_one_hour_trip(7, 10.2),
        make_one_hour_trip(8, 50),
    )
    lookup_df = make_df(spark, [(4, "North", "Quay", "Core")], ZONE_LOOKUP)
    top_zones_df = places.get_top_earning_zones(trips_df, lookup_df).select(
        "zone_rank", "pulocationid", "zone_name"
    )
    assert sorted(top_zones_df.collect()) == [
        (1, 8, None),
        (2, 4, "Quay"),
        (3, 7, None),
    ]


def test_zone_without_geometry_affects_colour_scale_but_has_no_marker(spark):
    summary_df = summaries.summarise_by_zone(
        make_trips_df(
            spark,
            make_one_hour_trip(1, 10),
            make_one_hour_trip(2, 40),
            make_one_hour_trip(3, 70),
        )
    )
    lookup_df = make_df(
        spark, [(zone, "North", f"Zone {zone}") for zone in (1, 2, 3, 4)], ZONE_LOOKUP
    )
    shapes = [
        (shape_id, zone, [[make_square(1e6, 2e5, 100)]])
        for shape_id, zone in enumerate([1, 2, 2, 4])
    ]
    layer_df = maps.build_earnings_layer(
        summary_df, build_zone_layer(lookup_df, make_df(spark, shapes, ZONE_SHAPES))
    )
    assert sorted(
        layer_df.select("locationid", "raw_class", "marker_text").collect()
    ) == [
        (1, 1, "Zone 1 -> 2.40"),
        (2, 4, "Zone 2 -> 3.71"),
        (4, None, None),
    ]


def test_monthly_trends_cross_year_boundary_and_are_null_after_gap(spark):
    pay_records = [(2023, 12, 10), (2024, 1, 15), (2024, 1, 25), (2024, 3, 30)]
    trips = (
        make_one_hour_trip(1, pay, pickup_datetime=datetime(year, month, 5))
        for year, month, pay in pay_records
    )
    trends_df = places.compute_monthly_trends(make_trips_df(spark, *trips))
    assert sorted(
        trends_df.select("month", "demand_ratio", "earnings_ratio").collect()
    ) == [
        (1, 2.0, 2.0),
        (3, None, None),
        (12, None, None),
    ]


def test_return_time_is_estimated_from_reverse_route_trips(spark):
    trips_df = make_trips_df(
        spark,
        make_one_hour_trip(1, 60, dolocationid=2),
        make_one_hour_trip(2, 60, dolocationid=1, trip_time=7200),
        make_one_hour_trip(3, 40, dolocationid=3),
        make_one_hour_trip(4, 50, dolocationid=None),
    )
    zones = sorted(places.compute_return_adjusted_earnings(trips_df).collect())
    assert [zone.net_per_hour for zone in zones] == pytest.approx([20, 20, 40, 25])
    assert [(zone.gross_rank, zone.net_rank) for zone in zones] == [
        (1, 3),
        (4, 4),
        (3, 1),
        (2, 2),
    ]


def test_pivot_includes_columns_for_weekdays_without_trips(spark):
    monday_df = make_trips_df(
        spark, make_one_hour_trip(1, 30, pickup_datetime=datetime(2023, 5, 1, 8))
    )
    (row,) = summaries.pivot_weekdays(
        summaries.summarise_by_hour_and_weekday(monday_df)
    ).collect()
    assert row.asDict() == dict.fromkeys(summaries.WEEKDAYS) | {
        "hour_of_day": 8,
        "monday": 30.0,
    }
