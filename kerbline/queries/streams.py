"""Queries that run streaming jobs until all trip files are processed, then read their output."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.models.design import EARNINGS_DESIGN
from kerbline.models.linear import fit
from kerbline.models.moments import measure
from kerbline.operators.outliers import EXACT_RANK_ERROR
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import model_rows
from kerbline.sources.folder import DataFolder
from kerbline.sources.storage import new_scratch_path
from kerbline.streaming import curation, monitors, scoring, weather_join
from kerbline.study import DEFAULT_STUDY


def stream_curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the trip stream using outlier bounds pre-fitted on May to October."""
    inputs = DataFolder(spark, data_dir)
    folder = new_scratch_path(spark, "live-trips")
    job = curation.curate_stream(
        inputs.trip_stream(), inputs, folder, rank_error=EXACT_RANK_ERROR
    )
    return job.finish().drop("year")


STREAM_CURATE_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.WEATHER_CTE},
history AS (SELECT * FROM valid WHERE month < 11), {sql.trim_steps("history")}
SELECT hvfhs_license_num, pickup_datetime, pulocationid, month, trip_miles, earnings,
       earnings_per_hour, feelslike, precip, preciptype, {sql.IS_HOLIDAY} AS is_public_holiday
FROM valid LEFT JOIN weather ON datetime = pickup_hour WHERE {sql.WITHIN_ALL_BOUNDS}"""


def stream_trips_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trip and weather streams, updating results when weather data arrives late."""
    inputs = DataFolder(spark, data_dir)
    folder = new_scratch_path(spark, "live-weather")
    job = weather_join.join_trip_weather_streams(
        inputs.trip_stream(), inputs.weather_stream(), folder
    )
    return job.finish()


STREAM_TRIPS_AND_WEATHER_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.WEATHER_CTE}
SELECT {sql.TRIP_COLUMNS}, weather.* FROM valid LEFT JOIN weather ON datetime = pickup_hour"""


def stream_zone_hour_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trip stream into mean hourly earnings per pickup zone and hour of day."""
    trip_stream = DataFolder(spark, data_dir).trip_stream()
    return monitors.zone_hour_earnings(
        trip_stream, new_scratch_path(spark, "live-earnings")
    ).finish()


STREAM_ZONE_HOUR_EARNINGS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT pulocationid, hour_of_day, count(*) AS trip_count,
       avg(earnings_per_hour) AS avg_earnings_per_hour, max(pickup_datetime) AS last_pickup
FROM valid GROUP BY 1, 2"""


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed pickups per zone and hourly window, updating counts as late trips arrive."""
    trip_stream = DataFolder(spark, data_dir).trip_stream()
    return monitors.hourly_demand(
        trip_stream, new_scratch_path(spark, "live-demand")
    ).finish()


STREAM_HOURLY_DEMAND_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT pickup_hour, pulocationid, count(*) AS trip_count,
       count(*) FILTER (hvfhs_license_num = 'HV0003') AS uber_trips,
       count(*) FILTER (hvfhs_license_num = 'HV0005') AS lyft_trips
FROM valid GROUP BY 1, 2"""


def stream_retention_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor stream data quality with total, incomplete and valid row counts per pickup day."""
    trip_stream = DataFolder(spark, data_dir).trip_stream()
    return monitors.daily_retention(
        trip_stream, new_scratch_path(spark, "live-retention")
    ).finish()


STREAM_RETENTION_MONITOR_SQL = f"""
SELECT coalesce(strftime(pickup_datetime, '%Y-%m-%d'), 'unknown') AS pickup_day,
       count(*) AS row_count,
       count(*) FILTER (
           hvfhs_license_num IS NULL OR pickup_datetime IS NULL OR pulocationid IS NULL
           OR trip_time IS NULL
           OR (isfinite(trip_miles) AND isfinite(tips) AND isfinite(driver_pay)) IS NOT TRUE
       ) AS incomplete_count,
       count(*) FILTER ({sql.IS_VALID}) AS valid_count, valid_count / row_count AS valid_share
FROM raw_trips GROUP BY 1"""


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model trained on May to October, score November's stream, and return daily errors."""
    inputs = DataFolder(spark, data_dir)
    folder = new_scratch_path(spark, "live-scores")
    model_file = f"{folder}/model.json"
    train_df = model_rows(spark, data_dir, DEFAULT_STUDY.training)
    fit(measure(train_df, EARNINGS_DESIGN)).save(spark, model_file)
    scoring.score_stream(inputs.trip_stream(), inputs, model_file, folder).finish()
    return (
        scoring.read_daily_error(spark, folder)
        .filter("trip_count > 0")
        .drop("unscored_count")
    )
