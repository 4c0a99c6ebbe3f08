"""Tests that streams match batch results with late data, small batches, restarts and replays."""

import shutil
from datetime import datetime
from itertools import count

import pytest

from kerbline.models import scoring
from kerbline.models.design import EARNINGS_DESIGN, Design
from kerbline.models.linear import LinearModel, fit
from kerbline.models.moments import measure
from kerbline.models.split import split_by_pickup
from kerbline.operators.outliers import EXACT_RANK_ERROR
from kerbline.queries import streams
from kerbline.queries.inputs import model_rows
from kerbline.sources.folder import DataFolder
from kerbline.sources.trips import stream_trips
from kerbline.streaming import curation, monitors, sinks
from kerbline.streaming.scoring import read_daily_error, score_stream
from kerbline.streaming.weather_join import join_trip_weather_streams
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows


def run_with_restart(spark, tmp_path, start):
    """Stream the edge-case trips in three files, restarting after the first, and return the result.

    The first file contains the far-future timestamps, so most later rows arrive months late.
    Deleting its checkpoint commit simulates a failure after the batch is written but before it is
    committed, so Spark replays the batch.
    """
    trips = made_up.make_edge_case_tables()["raw_trips"]
    trips.sort(
        key=lambda trip: trip.get("pickup_datetime") or datetime.min, reverse=True
    )
    landing = tmp_path / "landing"
    folder = tmp_path / "live"

    made_up.write_table(landing / "0.parquet", trips[0::3])
    start(stream_trips(spark, str(landing)), str(folder)).finish()
    for commit in folder.glob("checkpoint/commits/*0*"):
        commit.unlink()

    for part in (1, 2):
        made_up.write_table(landing / f"{part}.parquet", trips[part::3])
    stream = start(stream_trips(spark, str(landing), files_per_batch=1), str(folder))
    result_df = stream.finish()
    assert [progress.batchId for progress in stream.query.recentProgress] == [0, 1, 2]
    return result_df


@pytest.mark.parametrize(
    ("start", "statement"),
    [
        (monitors.zone_hour_earnings, streams.STREAM_ZONE_HOUR_EARNINGS_SQL),
        (monitors.hourly_demand, streams.STREAM_HOURLY_DEMAND_SQL),
        (monitors.daily_retention, streams.STREAM_RETENTION_MONITOR_SQL),
    ],
    ids=["earnings", "demand", "retention"],
)
def test_monitors_match_reference_sql_after_restart(
    spark, awkward_dir, tmp_path, start, statement
):
    assert_matches_sql(run_with_restart(spark, tmp_path, start), statement, awkward_dir)


@pytest.mark.parametrize("ring", [1, 2])
def test_corrections_are_preserved_across_folder_rotation(
    spark, awkward_dir, tmp_path, monkeypatch, ring
):
    monkeypatch.setattr(sinks, "CORRECTION_FOLDERS", ring)
    result_df = run_with_restart(spark, tmp_path, monitors.hourly_demand)
    assert_matches_sql(result_df, streams.STREAM_HOURLY_DEMAND_SQL, awkward_dir)
    assert len(list(tmp_path.glob("live/data/recent/slot_*"))) == ring


def test_curation_reuses_outlier_bounds_when_historical_data_changes(
    spark, awkward_dir, tmp_path
):
    input_dir = shutil.copytree(awkward_dir, tmp_path / "inputs")

    def start(trip_stream, folder):
        inputs = DataFolder(spark, str(input_dir))
        stream = curation.curate_stream(
            trip_stream, inputs, folder, rank_error=EXACT_RANK_ERROR
        )
        made_up.write_table(input_dir / "raw_trips.parquet", [made_up.make_trip()])
        return stream

    result_df = run_with_restart(spark, tmp_path, start)
    assert_matches_sql(
        result_df.drop("year"), streams.STREAM_CURATE_TRIPS_SQL, awkward_dir
    )
    assert len(list(tmp_path.glob("live/data/year=2023/month=*"))) == 7


def test_stream_scoring_matches_batch_scoring(spark, awkward_dir, tmp_path):
    train, test = split_by_pickup(model_rows(spark, awkward_dir))
    model = fit(measure(train, EARNINGS_DESIGN))
    model_file = f"{tmp_path}/model.json"
    model.save(spark, model_file)

    def start(trip_stream, folder):
        return score_stream(
            trip_stream, DataFolder(spark, awkward_dir), model_file, folder
        )

    result_df = run_with_restart(spark, tmp_path, start)
    batch_df = scoring.predict(test, model, seen_only=True)
    assert_same_rows(result_df.collect(), batch_df.select(result_df.columns).collect())
    metric_aggs = [
        *scoring.actual_and_predicted_aggs("earnings"),
        scoring.rmse("earnings"),
    ]
    daily_errors = (
        read_daily_error(spark, f"{tmp_path}/live")
        .filter("trip_count > 0")
        .drop("unscored_count")
    )
    assert_same_rows(
        daily_errors.collect(),
        batch_df.groupBy("pickup_date").agg(*metric_aggs).collect(),
    )


class LandingZone:
    """An input folder to which trip and weather files are added atomically."""

    def __init__(self, spark, folder):
        self.inputs = DataFolder(spark, str(folder))
        self._folder = folder
        self._numbers = count()
        for table in ("raw_trips", "hourly_weather", "public_holidays"):
            (folder / f"{table}.parquet").mkdir(parents=True)

    def deliver(self, *active_streams, trips=(), weather=()):
        """Add weather, then trips, for the given November days and wait for streams to catch up."""
        weather_rows = [
            {"datetime": november_timestamp(day), "feelslike": day, "precip": 0}
            for day in weather
        ]
        trip_rows = [
            made_up.make_trip(pickup_datetime=november_timestamp(day)) for day in trips
        ]
        for table, rows in (("hourly_weather", weather_rows), ("raw_trips", trip_rows)):
            if rows:
                self.add(table, rows)
        for stream in active_streams * 2:
            stream.query.processAllAvailable()

    def add(self, table, rows):
        made_up.write_table(self._folder / "upload", rows, made_up.SCHEMAS[table])
        (self._folder / "upload").rename(
            self._folder / f"{table}.parquet/{next(self._numbers)}"
        )


def november_timestamp(day):
    return datetime(2023, 11, day, 8)


def test_running_streams_read_weather_added_after_startup(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "in")
    model_file = f"{tmp_path}/model.json"
    landing.add("raw_trips", [made_up.make_trip()])
    weights = {"intercept": 0.0, "feelslike": 2.0}
    LinearModel(Design("earnings", ("feelslike",)), 1, weights).save(spark, model_file)

    def start(**trigger_options):
        inputs = landing.inputs
        scores_dir = f"{tmp_path}/scores"
        curation_stream = curation.curate_stream(
            inputs.trip_stream(), inputs, f"{tmp_path}/live", **trigger_options
        )
        return curation_stream, score_stream(
            inputs.trip_stream(), inputs, model_file, scores_dir, **trigger_options
        )

    active_streams = start(interval="200 milliseconds")
    try:
        landing.deliver(*active_streams, trips=[3, 4], weather=[3])
    finally:
        for stream in active_streams:
            stream.query.stop()

    curated_df, scores_df = (stream.finish() for stream in start())
    feelslike_df = curated_df.filter("month = 11").select(
        "pickup_datetime", "feelslike"
    )
    assert sorted(feelslike_df.collect()) == [
        (november_timestamp(3), 3),
        (november_timestamp(4), None),
    ]
    assert scores_df.select("prediction").collect() == [(6,)]
    daily_errors = read_daily_error(spark, f"{tmp_path}/scores").orderBy("pickup_date")
    assert daily_errors.select("rmse", "unscored_count").collect() == [
        (6.5, 0),
        (None, 1),
    ]


def test_late_arriving_weather_updates_joined_trips(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "in")
    folder = tmp_path / "live"

    def start(**trigger_options):
        trips = landing.inputs.trip_stream()
        weather = landing.inputs.weather_stream()
        return join_trip_weather_streams(trips, weather, str(folder), **trigger_options)

    def assert_output_matches(df, expected):
        assert_same_rows(
            df.selectExpr("day(pickup_datetime)", "feelslike").collect(), expected
        )

    stream = start(interval="200 milliseconds")
    try:
        landing.deliver(stream, trips=[1, 2, 2, 3], weather=[1])
        assert_output_matches(
            stream.read(), [(1, 1.0), (2, None), (2, None), (3, None)]
        )
        unaffected_files = sorted(folder.glob("data/day=2023-11-03/*/*"))
        landing.deliver(stream, weather=[1, 2])
    finally:
        stream.query.stop()

    last_batch_id = max(
        int(commit.name) for commit in folder.glob("checkpoint/commits/[0-9]*")
    )
    for commit in folder.glob(f"checkpoint/commits/*{last_batch_id}*"):
        commit.unlink()
    landing.deliver(trips=[2])
    assert_output_matches(
        start().finish(), [*[(1, 1.0)] * 2, *[(2, 2.0)] * 3, (3, None)]
    )
    assert sorted(folder.glob("data/day=2023-11-03/*/*")) == unaffected_files != []


def test_processing_time_trigger_keeps_output_table_up_to_date(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    trip_stream = stream_trips(spark, str(landing))
    stream = monitors.zone_hour_earnings(
        trip_stream, f"{tmp_path}/live", interval="200 milliseconds"
    )
    try:
        assert stream.read().isEmpty()
        made_up.write_table(tmp_path / "upload.parquet", [made_up.make_trip()] * 2)
        (tmp_path / "upload.parquet").rename(landing / "0.parquet")
        for _ in range(2):
            stream.query.processAllAvailable()
        assert stream.read().collect() == [(1, 8, 2, 50.0, datetime(2023, 6, 1, 8, 30))]
    finally:
        stream.query.stop()
