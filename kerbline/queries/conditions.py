"""Queries that prepare weather and holiday data, join it to trips and measure its effect."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis import conditions
from kerbline.concurrency import run_concurrently
from kerbline.operators import profiling, weather
from kerbline.operators.derive import with_time_parts
from kerbline.operators.holidays import with_holiday_flag
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import PERIOD, load_study_trips, load_study_weather
from kerbline.sources.folder import DataFolder
from kerbline.sources.reports import save_report

_PICKUP = ("hvfhs_license_num", "pickup_datetime", "pulocationid")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count of each raw weather column."""
    return profiling.count_nulls(DataFolder(spark, data_dir).weather())


NULL_COUNTS_SQL = (
    r"""SELECT count(*) - count(COLUMNS('(.*)')) AS "\1_count" FROM hourly_weather"""
)


def fill_weather_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw weather columns in use, filling null ``preciptype`` with ``"None"``."""
    return weather.fill_dry_precip_type(DataFolder(spark, data_dir).weather())


FILL_WEATHER_NULLS_SQL = """
SELECT datetime, feelslike, precip, coalesce(preciptype, 'None') AS preciptype
FROM hourly_weather"""


def prepare_weather(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Return the study period's weather, standardised and encoded as for the join to trips.

    The report records the raw null counts and the input and output shapes.
    """
    raw_weather = DataFolder(spark, data_dir).weather()
    readings = weather.clean_weather_for_period(raw_weather, PERIOD)
    metrics, encoding, row_count = run_concurrently(
        spark,
        lambda: weather.profile_export(raw_weather),
        lambda: weather.fit_weather_encoding(readings),
        readings.count,
    )
    prepared = encoding.apply(readings)
    metrics["prepared"] = {"rows": row_count, "columns": len(prepared.columns)}
    save_report(spark, report_folder, metrics)
    return prepared.withColumn("preciptype_vec", vector_to_array("preciptype_vec"))


PREPARE_WEATHER_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT weather.*, {sql.z_score("feelslike", "feelslike", "weather")} AS feelslike_standardised,
       {sql.z_score("precip", "precip", "weather")} AS precip_standardised,
       rank AS preciptype_index,
       [CAST(slot = rank AS DOUBLE) FOR slot IN range(width)] AS preciptype_vec
FROM weather JOIN {sql.levels("preciptype", "weather")} ON level = preciptype"""


def join_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each raw trip to all weather readings timestamped at its pickup hour's start."""
    inputs = DataFolder(spark, data_dir)
    pickups = with_time_parts(inputs.trips()).select(*_PICKUP, "pickup_hour")
    return weather.join_weather(pickups, weather.fill_dry_precip_type(inputs.weather()))


JOIN_HOURLY_WEATHER_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT hvfhs_license_num, pickup_datetime, pulocationid, pickup_hour, readings.*
FROM trips LEFT JOIN ({FILL_WEATHER_NULLS_SQL}) readings ON datetime = pickup_hour"""


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw trip was picked up on a public holiday."""
    inputs = DataFolder(spark, data_dir)
    pickups = with_time_parts(inputs.trips()).select(*_PICKUP, "pickup_date")
    return with_holiday_flag(pickups, inputs.holidays())


FLAG_HOLIDAYS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT hvfhs_license_num, pickup_datetime, pulocationid, pickup_date,
       CASE WHEN pickup_date IS NOT NULL THEN {sql.IS_HOLIDAY} END AS is_public_holiday
FROM trips"""


def weather_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours where the weather join would produce null features or duplicate trips."""
    trips = load_study_trips(spark, data_dir)
    return conditions.find_weather_gaps(
        trips, load_study_weather(spark, data_dir), PERIOD
    )


WEATHER_JOIN_AUDIT_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.WEATHER_CTE},
hours AS (
    SELECT hour_start,
           (SELECT count(*) FROM weather WHERE datetime = hour_start) AS weather_rows,
           (SELECT count(feelslike + precip) FROM weather WHERE datetime = hour_start)
               AS complete_rows,
           (SELECT count(*) FROM valid WHERE pickup_hour = hour_start) AS trip_count
    FROM range(TIMESTAMP '2023-05-01', TIMESTAMP '2023-12-01', INTERVAL 1 HOUR) t(hour_start))
SELECT hour_start,
       CASE weather_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'incomplete' ELSE 'repeated' END
           AS problem,
       weather_rows, complete_rows, trip_count,
       trip_count * greatest(weather_rows - 1, 0) AS extra_rows
FROM hours WHERE weather_rows <> 1 OR complete_rows <> 1"""


def earnings_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and hourly earnings by precipitation type and 10-degree feels-like band."""
    return conditions.summarise_by_weather(
        load_study_trips(spark, data_dir), load_study_weather(spark, data_dir)
    )


EARNINGS_BY_WEATHER_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.WEATHER_CTE}
SELECT preciptype, CAST(10 * floor(feelslike / 10) AS BIGINT) AS feelslike_band,
       count(*) AS trip_count, count(DISTINCT pickup_hour) AS hour_count,
       avg(earnings_per_hour) AS avg_earnings_per_hour
FROM valid JOIN weather ON datetime = pickup_hour WHERE feelslike IS NOT NULL GROUP BY 1, 2"""


def rain_effect_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly earnings in wet and dry weather by zone and hour.

    A linear model averages out this interaction.
    """
    return conditions.summarise_rain_effect(
        load_study_trips(spark, data_dir), load_study_weather(spark, data_dir)
    )


RAIN_EFFECT_BY_ZONE_HOUR_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.WEATHER_CTE}
SELECT pulocationid, hour_of_day,
       count(*) FILTER (precip > 0) AS wet_trips, count(*) FILTER (precip <= 0) AS dry_trips,
       avg(earnings_per_hour) FILTER (precip > 0) AS wet_per_hour,
       avg(earnings_per_hour) FILTER (precip <= 0) AS dry_per_hour,
       wet_per_hour / nullif(dry_per_hour, 0) AS wet_ratio
FROM valid JOIN weather ON datetime = pickup_hour WHERE precip IS NOT NULL GROUP BY 1, 2"""


def holiday_effect_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips per day and hourly earnings on holidays and non-holidays, by hour of day."""
    holidays = DataFolder(spark, data_dir).holidays()
    return conditions.summarise_holiday_effect(
        load_study_trips(spark, data_dir), holidays, PERIOD
    )


HOLIDAY_EFFECT_BY_HOUR_SQL = f"""
WITH {sql.TRIPS_CTE},
days AS (
    SELECT {sql.IS_HOLIDAY} AS is_public_holiday, count(*) AS day_count
    FROM range(DATE '2023-05-01', DATE '2023-12-01', INTERVAL 1 DAY) t(pickup_date) GROUP BY 1)
SELECT is_public_holiday, hour_of_day, count(*) AS trip_count,
       count(*) / max(day_count) AS trips_per_day, avg(earnings_per_hour) AS avg_earnings_per_hour
FROM (SELECT *, {sql.IS_HOLIDAY} AS is_public_holiday FROM valid)
JOIN days USING (is_public_holiday) GROUP BY 1, 2"""
