"""Tests for multi-year studies, stores and archives, and for file pruning by period."""

from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbline import DEFAULT_STUDY, Month, Period, Study
from kerbline.models import studies
from kerbline.models.design import Design
from kerbline.plans import stages
from kerbline.plans.increments import IncrementalTripStore, ZoneSummaryStore
from kerbline.queries.inputs import model_rows
from kerbline.schemas import RAW_TRIPS
from kerbline.sources import monthly
from kerbline.sources.archive import TripArchive
from kerbline.sources.folder import DataFolder
from tests.comparison import assert_same_rows
from tests.made_up import SCHEMAS, make_df, make_trip, write_data_folder, write_table

EIGHTEEN_MONTHS = Period(date(2022, 12, 1), date(2024, 6, 1))
# Four trips per month, with distance and pay linear in the day of the month.
TRIPS = [
    make_trip(
        pickup_datetime=datetime(*month, day, 8),
        trip_miles=1.0 * day,
        driver_pay=5.0 + day,
    )
    for month in EIGHTEEN_MONTHS.months
    for day in (1, 10, 20, 28)
]


@pytest.fixture
def trips(spark):
    return make_df(spark, TRIPS, RAW_TRIPS)


def collect_pickup_times(df):
    return sorted(row.pickup_datetime for row in df.collect())


def glob_files(folder, pattern="**/*.parquet"):
    return set(Path(folder).glob(pattern))


def test_multi_year_study_partitions_by_year_and_month(spark, tmp_path):
    weather = [
        {"datetime": row["pickup_datetime"], "feelslike": 50, "precip": 0}
        for row in TRIPS
    ]
    input_dir = write_data_folder(
        tmp_path / "in", raw_trips=TRIPS, hourly_weather=weather
    )
    output_dir = f"{tmp_path}/out"
    study = Study(period=EIGHTEEN_MONTHS)
    stages.run_stages(spark, input_dir, output_dir, ["preprocess", "model"], study)

    assert len(glob_files(output_dir, "curated/year=*/month=*")) == 18
    metrics = (
        spark.read.parquet(f"{output_dir}/models/metrics")
        .filter("model = 'linear'")
        .first()
    )
    assert (metrics.train_rows, metrics.test_rows) == (17 * 4, 4)
    assert (metrics.intercept, metrics.rmse) == pytest.approx((7.5, 0), abs=1e-6)
    # Precipitation is constant here and month is a partition column, leaving 18 columns per file.
    assert {
        len(pq.read_schema(file)) for file in glob_files(f"{output_dir}/curated")
    } == {18}


def test_stores_distinguish_same_month_across_years(spark, trips, tmp_path):
    initial_period = Period.of_year(2023)
    next_period = Period(date(2024, 1, 1), date(2024, 6, 1))
    store = IncrementalTripStore(spark, f"{tmp_path}/trips")
    store.start(trips, initial_period)
    store.append(trips, next_period)
    may_counts_df = store.read().filter("month = 5").groupBy("year").count()
    assert sorted(may_counts_df.collect()) == [(2023, 4), (2024, 4)]

    summary = ZoneSummaryStore(spark, f"{tmp_path}/summary")
    for batch_id, condition in (
        ("early", "day(pickup_datetime) < 15"),
        ("late", "trip_miles > 15"),
    ):
        summary.merge(batch_id, trips.filter(condition))
    assert summary.read().select("trip_count", "months_merged").collect() == [(72, 18)]


def test_backtest_spans_multiple_years(trips):
    design = Design("driver_pay", ("trip_miles",))
    scores_df = studies.run_backtest(
        monthly.with_month_columns(trips), EIGHTEEN_MONTHS.months, design
    )
    may_scores_df = scores_df.filter("month = 5").select(
        "year", "train_rows", "test_rows"
    )
    assert sorted(may_scores_df.collect()) == [(2023, 20, 4), (2024, 68, 4)]


def test_partial_overwrite_preserves_other_days_and_their_columns(trips, tmp_path):
    monthly.overwrite_trips_for_period(trips, str(tmp_path), EIGHTEEN_MONTHS)
    period = Period(date(2023, 8, 20), date(2023, 9, 2))
    replacement_df = trips.filter("trip_miles = 28").select(
        "pickup_datetime", "trip_miles"
    )
    stored_df = monthly.overwrite_trips_for_period(
        replacement_df, str(tmp_path), period
    )
    deleted_times = {datetime(2023, 8, 20, 8), datetime(2023, 9, 1, 8)}
    assert collect_pickup_times(stored_df) == sorted(
        {row["pickup_datetime"] for row in TRIPS} - deleted_times
    )
    assert collect_pickup_times(stored_df.filter("tips IS NULL")) == [
        datetime(2023, 8, 28, 8)
    ]


def test_archive_handles_late_arriving_rows_and_corrections(spark, trips, tmp_path):
    late_trips = [
        make_trip(pickup_datetime=datetime(2023, 5, 20, 23, 59)),
        make_trip(pickup_datetime=None),
    ]
    archive = TripArchive(spark, str(tmp_path))
    late_trips = make_df(spark, late_trips, RAW_TRIPS)
    assert [archive.add("a/1", trips), archive.add("a/2", late_trips)] == [True, True]
    unaffected_files = glob_files(tmp_path) - glob_files(tmp_path / "year=2023/month=5")

    period = Period(date(2023, 5, 10), date(2023, 5, 21))
    corrected_trip = make_trip(pickup_datetime=datetime(2023, 5, 11), tips=9.0)
    for _ in range(2):
        archive.correct(
            period,
            make_df(spark, [corrected_trip, corrected_trip, make_trip()], RAW_TRIPS),
        )
    assert not archive.add("a/2", late_trips)

    unaffected_trips = [
        row
        for row in TRIPS
        if not period.start <= row["pickup_datetime"].date() < period.end
    ]
    expected_df = make_df(
        spark, [*unaffected_trips, corrected_trip, corrected_trip], RAW_TRIPS
    )
    assert_same_rows(archive.read().collect(), expected_df.collect())
    assert unaffected_files < glob_files(tmp_path)
    assert (
        collect_pickup_times(archive.read(period))
        == [corrected_trip["pickup_datetime"]] * 2
    )
    assert all(
        "year=2023/month=5" in file for file in archive.read(period).inputFiles()
    )


def test_interrupted_correction_recovers_without_data_loss(
    spark, trips, tmp_path, monkeypatch
):
    archive = TripArchive(spark, str(tmp_path))
    period = Period(date(2023, 5, 10), date(2023, 5, 21))
    archive.add(
        "first", trips.filter(Period.of_month(2023, 5).contains("pickup_datetime"))
    )
    original_replace_parts = monthly._replace_parts

    def fail_after_partial_write(df, folder, partition_columns):
        original_replace_parts(
            df.filter("day(pickup_datetime) = 1"), folder, partition_columns
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "_replace_parts", fail_after_partial_write)
        archive.correct(period, trips.filter("day(pickup_datetime) = 20"))
    with pytest.raises(RuntimeError, match="finish_rewrite"):
        archive.read()

    archive.add(
        "late",
        make_df(spark, [make_trip(pickup_datetime=datetime(2023, 5, 2))], RAW_TRIPS),
    )
    assert [
        pickup_time.day for pickup_time in collect_pickup_times(archive.read())
    ] == [1, 2, 20, 28]

    leftover_staging_files = glob_files(tmp_path / "_rewrites")
    archive.correct(Period(date(2023, 5, 1), date(2023, 5, 30)), trips.limit(0))
    assert (
        archive.read().isEmpty()
        and glob_files(tmp_path / "_rewrites") == leftover_staging_files
    )


@pytest.mark.parametrize("listed_without_a_job", ["32", "2"])
def test_period_read_prunes_files_by_pickup_time_range(
    spark, tmp_path, set_conf, listed_without_a_job
):
    set_conf(
        "spark.sql.sources.parallelPartitionDiscovery.threshold", listed_without_a_job
    )
    raw_trips_dir = tmp_path / "raw_trips.parquet"
    for name in ("hourly_weather", "public_holidays"):
        write_table(tmp_path / f"{name}.parquet", [], SCHEMAS[name])
    late_trip = make_trip(
        pickup_datetime=datetime(2023, 12, 1) - timedelta(microseconds=1)
    )
    for i, month in enumerate(EIGHTEEN_MONTHS.months):
        rows = TRIPS[4 * i : 4 * i + 4] + [late_trip] * (month == Month(2024, 1))
        write_table(raw_trips_dir / f"[{month}] 100%.parquet", rows)
    write_table(raw_trips_dir / "undated.parquet", [make_trip(pickup_datetime=None)])
    no_stats_table = pq.read_table(raw_trips_dir / "[2023-01] 100%.parquet")
    pq.write_table(
        no_stats_table, raw_trips_dir / "unknown.parquet", write_statistics=False
    )
    invalid_timestamp_table = pa.table(
        {"pickup_datetime": pa.array([2**62], pa.timestamp("us"))}
    )
    pq.write_table(invalid_timestamp_table, raw_trips_dir / "unreadable.parquet")

    holdout_df = DataFolder(spark, str(tmp_path)).trips(DEFAULT_STUDY.holdout)
    model_input_df = model_rows(spark, str(tmp_path), DEFAULT_STUDY.holdout)
    assert holdout_df.count() == 5
    for rows in (holdout_df, model_input_df):
        scanned_files = {
            Path(unquote(file)).stem
            for file in rows.inputFiles()
            if "raw_trips" in file
        }
        assert scanned_files == {
            "[2023-11] 100%",
            "[2024-01] 100%",
            "unknown",
            "unreadable",
        }
