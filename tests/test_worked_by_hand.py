"""End-to-end query tests on eleven synthetic trips, checked against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from kerbline.cli import discover_queries
from kerbline.sources.reports import read_report
from tests.comparison import assert_same_rows
from tests.made_up import make_square, make_trip, write_data_folder

QUERIES = discover_queries()
# A dry hour on a holiday, an hour with two rain readings, and a November hour with no matching one.
DRY = datetime(2023, 7, 4, 8)
WET = datetime(2023, 7, 5, 8)
GAP = datetime(2023, 11, 6, 9)


def make_one_hour_trip(pickup_hour, zone_id, pay, **overrides):
    fields = {
        "pickup_datetime": pickup_hour.replace(minute=59),
        "pulocationid": zone_id,
        "driver_pay": pay,
    }
    return (
        make_trip(trip_time=3600, tips=0.0, base_passenger_fare=2 * pay, **fields)
        | overrides
    )


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    """Write a dataset whose seven valid trips earn 10, 12, ..., 20 and 1000 (Q1 = 12, Q3 = 20)."""
    return write_data_folder(
        tmp_path_factory.mktemp("city"),
        raw_trips=[
            make_one_hour_trip(DRY, 1, 10.0),
            make_one_hour_trip(DRY, 1, 12.0),
            make_one_hour_trip(WET, 1, 14.0),
            make_one_hour_trip(WET, 2, 16.0),
            make_one_hour_trip(GAP, 2, 18.0),
            make_one_hour_trip(GAP, 3, 20.0),
            make_one_hour_trip(GAP, 3, 1000.0),
            make_trip(hvfhs_license_num="HV0004"),
            make_trip(pickup_datetime=None),
            make_trip(pulocationid=264),
            make_trip(trip_time=60),
        ],
        hourly_weather=[
            {"datetime": DRY, "feelslike": 70.0, "precip": 0.0},
            {"datetime": WET, "feelslike": 60.0, "precip": 0.3, "preciptype": "rain"},
            {"datetime": WET, "feelslike": 65.0, "precip": 0.3, "preciptype": "rain"},
            {"datetime": GAP.replace(minute=30), "preciptype": "snow"},
        ],
        public_holidays=[
            (DRY.date(), "One name"),
            (DRY.date(), "Another"),
            (None, "Undated"),
        ],
        zone_lookup=[
            (1, "North", "Field", "Airport"),
            (2, "North", "Quay", "Core"),
            (4, "South"),
        ],
        zone_shapes=[
            (i, zone_id, [[make_square(1e6, 2e5, 9)]])
            for i, zone_id in enumerate([1, 1, 2, 4])
        ],
    )


IQR_MULTIPLIER = math.sqrt(math.log(7)) - 0.5

# Query name -> (filter condition, selected columns, expected rows).
EXPECTED_RESULTS = {
    "join_hourly_weather": (
        "minute(pickup_datetime) = 59 AND pulocationid < 3",
        "pulocationid, datetime, feelslike, preciptype",
        [
            *[(1, DRY, 70.0, "None")] * 2,
            *(
                (zone_id, WET, feelslike, "rain")
                for zone_id in (1, 2)
                for feelslike in (60.0, 65.0)
            ),
            (2, None, None, None),
        ],
    ),
    "flag_holidays": (
        "pickup_date IS NULL OR month(pickup_date) = 7",
        "pickup_date, is_public_holiday",
        [(None, None), *[(date(2023, 7, 4), 1), (date(2023, 7, 5), 0)] * 2],
    ),
    "weather_join_audit": (
        "trip_count > 0",
        "*",
        [(WET, "repeated", 2, 2, 2, 2), (GAP, "missing", 0, 0, 3, 0)],
    ),
    "earnings_by_weather": (
        "true",
        "*",
        [("None", 70, 2, 1, 11.0), ("rain", 60, 4, 1, 15.0)],
    ),
    "rain_effect_by_zone_hour": (
        "true",
        "*",
        [(1, 8, 2, 2, 14.0, 11.0, 14 / 11), (2, 8, 2, 0, 16.0, None, None)],
    ),
    "holiday_effect_by_hour": (
        "true",
        "*",
        [(1, 8, 2, 2.0, 11.0), (0, 8, 2, 2 / 213, 15.0), (0, 9, 3, 3 / 213, 346.0)],
    ),
    "borough_airport_earnings": (
        "true",
        "borough, is_airport, trip_share, total_earnings, avg_earnings_per_hour",
        [
            ("North", True, 3 / 7, 36.0, 12.0),
            ("North", False, 2 / 7, 34.0, 17.0),
            ("Unknown", False, 2 / 7, 1020.0, 510.0),
        ],
    ),
    "zone_coverage_audit": (
        "locationid < 5",
        "locationid, shape_count, map_status",
        [(1, 2, "mapped"), (2, 1, "mapped"), (3, 0, "unmapped"), (4, 1, "no_data")],
    ),
    "fare_leakage_check": (
        "column_name IN ('base_passenger_fare', 'trip_miles', 'tolls')",
        "column_name, trip_count, correlation",
        [("base_passenger_fare", 7, 1.0), ("trip_miles", 7, None), ("tolls", 0, None)],
    ),
    "cleaning_funnel": (
        "true",
        "stage_no, rows_left, share_left",
        [
            (i, count, count / 11)
            for i, count in enumerate([11, 10, 9, 8, 7, 7, 7, 7, 6, 6, 6])
        ],
    ),
    "outlier_rule_comparison": (
        "column_name = 'driver_pay'",
        "rule_name, lower_fence, upper_fence, rows_below, rows_above",
        [
            ("textbook", 0.0, 32.0, 0, 1),
            ("scaled", 12 - 8 * IQR_MULTIPLIER, 20 + 8 * IQR_MULTIPLIER, 0, 1),
        ],
    ),
    "outlier_loss_by_zone": (
        "true",
        "*",
        [
            (1, 3, 3, 1.0, 12.0, 12.0),
            (2, 2, 2, 1.0, 17.0, 17.0),
            (3, 2, 1, 0.5, 510.0, 20.0),
        ],
    ),
    "service_box_outliers": ("true", "earnings_per_hour, side", [(1000.0, "high")]),
    "curate_trips": (
        "true",
        "earnings, pulocation_index, feelslike_standardised, preciptype_index, is_public_holiday",
        [
            (10.0, 0, 1.0, 1, 1),
            (12.0, 0, 1.0, 1, 1),
            *((14.0, 0, z_score, 0, 0) for z_score in (-1.0, 0.0)),
            *((16.0, 1, z_score, 0, 0) for z_score in (-1.0, 0.0)),
            (18.0, 1, None, None, 0),
            (20.0, 2, None, None, 0),
        ],
    ),
    "analyse_curated_trips": (
        "chart != 'zone_demand'",
        "*",
        [
            ("zone_earnings", "1", 4, math.log(13.5)),
            ("zone_earnings", "2", 3, math.log(1 + 50 / 3)),
            ("zone_earnings", "3", 1, math.log(21)),
            ("service_median", "Uber", 8, (math.log(15) + math.log(17)) / 2),
            ("hour_weekday", "8:3", 2, 11.0),
            ("hour_weekday", "8:4", 4, 15.0),
            ("hour_weekday", "9:2", 2, 19.0),
        ],
    ),
    # July's quartiles of 10 and 14 give an upper fence of 16.7, which excludes all November trips.
    "append_new_month": (
        "true",
        "month, earnings, pulocation_index",
        [(7, 10.0, 0), (7, 12.0, 0), (7, 14.0, 0), (7, 16.0, 1)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, city, name):
    condition, columns, expected = EXPECTED_RESULTS[name]
    actual_df = (
        QUERIES[name](spark, city).filter(condition).select(*columns.split(", "))
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize(
    ("name", "subject", "figures"),
    [
        ("iqr_filter", "driver_pay", {"rows_in": 11, "q1": 10, "q3": 18}),
        (
            "trim_outliers",
            "driver_pay",
            {"upper_fence": 20 + 8 * IQR_MULTIPLIER, "rows_removed": 1},
        ),
        ("prepare_weather", "preciptype", {"nulls": 1}),
        ("prepare_weather", "prepared", {"rows": 4, "columns": 8}),
        ("scan_trips", "raw_trips", {"columns": 24}),
        ("scan_holiday_csvs", "public_holidays", {"dates": 0}),
    ],
)
def test_report_contains_expected_metrics(
    spark, city, tmp_path, name, subject, figures
):
    QUERIES[name](spark, city, report_folder=str(tmp_path))
    assert (
        figures.items() <= read_report(spark, str(tmp_path))["figures"][subject].items()
    )
