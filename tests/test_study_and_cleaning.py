"""Tests for study configuration, cleaning rules and derived columns."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from kerbline import DEFAULT_STUDY, Month, Period, Study
from kerbline.operators import cleaning, derive
from kerbline.plans.quarantine import quarantine
from kerbline.schemas import RAW_TRIPS
from kerbline.sources.folder import DataFolder
from kerbline.sources.results import ResultFolder
from tests.comparison import assert_same_rows
from tests.made_up import NULL_AND_NON_FINITE, make_df, make_trip, write_data_folder


def test_last_month_is_holdout_period():
    assert DEFAULT_STUDY.training.months == Month(2023, 5).through(
        Month.parse("2023-10")
    )
    assert DEFAULT_STUDY.holdout == Period.of_month(2023, 11)
    winter_study = Study(period=Period(date(2023, 11, 15), date(2024, 2, 10)))
    assert winter_study.period.months == [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]
    assert winter_study.holdout == Period(date(2024, 2, 1), date(2024, 2, 10))


@pytest.mark.parametrize("end", [date(2023, 5, 1), date(2023, 6, 1)])
def test_study_with_too_few_months_is_rejected(end):
    with pytest.raises(ValueError):
        Study(period=Period(date(2023, 5, 1), end))


def test_cleaning_rules_handle_boundary_values(spark):
    cases = [
        ({}, None),
        ({"hvfhs_license_num": "HV0005"}, None),
        ({"hvfhs_license_num": "hv0003"}, "service"),
        ({"pickup_datetime": datetime(2023, 4, 30, 23, 59, 59)}, "period"),
        ({"pickup_datetime": datetime(2023, 5, 1)}, None),
        ({"pickup_datetime": datetime(2023, 11, 30, 23, 59, 59)}, None),
        ({"pickup_datetime": datetime(2023, 12, 1)}, "period"),
        ({"pulocationid": 0}, "zone"),
        ({"pulocationid": 263}, None),
        ({"pulocationid": 264, "driver_pay": 0.0}, "zone"),
        ({"trip_miles": 0.15}, "miles"),
        ({"trip_time": 60}, "time"),
        ({"tips": 0.0}, None),
        ({"driver_pay": 3.0}, "pay"),
        *(({"tips": value}, "tips") for value in NULL_AND_NON_FINITE),
    ]
    trips = make_df(
        spark, [make_trip(**overrides) for overrides, _ in cases], RAW_TRIPS
    )
    reasons = [row.reason for row in cleaning.with_rule_violations(trips).collect()]
    assert reasons == [reason for _, reason in cases]
    assert cleaning.filter_valid_trips(trips).count() == reasons.count(None)


def test_cleaning_rules_use_study_config(spark):
    study = Study(services={"HV0004": "Other"}, last_zone=300, pay_above=0.0)
    trips = [
        make_trip(),
        make_trip(hvfhs_license_num="HV0004", pulocationid=300, driver_pay=1.0),
    ]
    (valid_trip,) = cleaning.filter_valid_trips(
        make_df(spark, trips, RAW_TRIPS), study
    ).collect()
    assert valid_trip.pulocationid == 300


def test_drop_unused_columns_is_case_insensitive_and_keeps_extra_columns(spark):
    trips = make_df(spark, [], "DropOff_datetime date, tips double, trip_id long")
    assert cleaning.drop_unused_columns(trips).columns == ["tips", "trip_id"]


def test_derived_columns_for_single_trip(spark):
    trips = make_df(
        spark, [make_trip(pickup_datetime=datetime(2023, 5, 1, 8, 30))], RAW_TRIPS
    )
    row = derive.with_service_name(
        derive.with_time_parts(derive.with_earnings(trips))
    ).first()
    assert (row.earnings, row.earnings_per_hour, row.service_name) == (
        12.5,
        50.0,
        "Uber",
    )
    assert (row.day_of_week, row.hour_of_day, row.month) == (2, 8, 5)


def test_union_of_accepted_and_rejected_rows_equals_input(spark, awkward_dir, tmp_path):
    raw_df = DataFolder(spark, awkward_dir).trips()
    for _ in range(2):
        accepted_df, rejected_df = quarantine(
            raw_df, ResultFolder(spark, str(tmp_path))
        )
    assert rejected_df.filter(F.isnull("reason")).isEmpty()
    assert_same_rows(
        accepted_df.union(rejected_df.select(raw_df.columns)).collect(),
        raw_df.collect(),
    )


def test_quarantine_writes_partitions_in_one_pass_without_sorting(
    spark, tmp_path, stages_of
):
    trips = [
        make_trip(),
        make_trip(driver_pay=0.0),
        make_trip(),
        make_trip(tips=None),
    ] * 50
    raw_df = DataFolder(
        spark, write_data_folder(tmp_path / "in", raw_trips=trips)
    ).trips()
    results = ResultFolder(spark, f"{tmp_path}/out")
    output_dfs = []
    stages = stages_of(lambda: output_dfs.extend(quarantine(raw_df, results)))
    assert sum(stage.inputRecords() for stage in stages) == len(trips)
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    accepted_df, rejected_df = output_dfs
    assert accepted_df.count() == 100
    assert dict(rejected_df.groupBy("reason").count().collect()) == {
        "pay": 50,
        "tips": 50,
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
