"""Queries that read source files and write trips partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import month_label
from kerbline.functions.polygons import vertex_count
from kerbline.operators.cleaning import drop_unused_columns
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import PERIOD, raw_trips
from kerbline.sources import side_files, storage
from kerbline.sources.folder import DataFolder
from kerbline.sources.monthly import overwrite_trips_for_period
from kerbline.sources.reports import save_report
from kerbline.sources.trips import read_trips


def scan_trips(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Profile the trip files by pickup month, to detect missing months or incorrect timestamps.

    The inferred schema is saved in a report.
    """
    trips = read_trips(spark, DataFolder(spark, data_dir).trips_path, schema=None)
    metrics = {"raw_trips": {"columns": len(trips.columns)}}
    save_report(
        spark,
        report_folder,
        metrics,
        schemas={"raw_trips": trips.schema.simpleString()},
    )
    month_start = F.trunc(F.to_date("pickup_datetime"), "month")
    monthly_stats = trips.groupBy(month_start.alias("pickup_month")).agg(
        F.count("*").alias("row_count"),
        F.lit(len(trips.columns)).alias("column_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.sum("trip_time").alias("total_trip_time"),
    )
    return monthly_stats.withColumn("pickup_month", month_label("pickup_month"))


SCAN_TRIPS_SQL = """
SELECT coalesce(strftime(pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month,
       count(*) AS row_count,
       (SELECT CAST(count(*) AS INT) FROM (DESCRIBE raw_trips)) AS column_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       CAST(sum(trip_time) AS BIGINT) AS total_trip_time
FROM raw_trips GROUP BY 1"""


def scan_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``weather_*`` CSV files as typed rows, each with its source file name."""
    return side_files.read_weather_csv(
        spark, _unpack_side_files(spark, data_dir, "weather_")
    )


def scan_holiday_csvs(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Union the ``holidays_*`` CSV files by column position and report the number of dates."""
    folder = _unpack_side_files(spark, data_dir, "holidays_")
    paths = storage.glob_paths(spark, f"{folder}/*") or [folder]
    holidays = side_files.read_holiday_csvs(spark, paths)
    (date_count,) = holidays.agg(F.count("holiday_date")).first()
    save_report(spark, report_folder, {"public_holidays": {"dates": date_count}})
    return holidays


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone names from the ``lookup_*`` CSV files."""
    return side_files.read_zone_lookup_csv(
        spark, _unpack_side_files(spark, data_dir, "lookup_")
    )


def scan_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``shapes_*`` features into a common polygon schema, without reprojecting them."""
    shapes = side_files.read_zone_features(
        spark, _unpack_side_files(spark, data_dir, "shapes_")
    )
    return shapes.withColumn("vertex_count", vertex_count(F.col("polygons")))


def write_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study period's uncleaned trips partitioned by month, and return the stored rows.

    The write runs twice to simulate a retry. It must be idempotent, storing each row exactly once.
    """
    trips = drop_unused_columns(raw_trips(spark, data_dir))
    folder = storage.new_scratch_path(spark, "monthly-trips")
    overwrite_trips_for_period(trips, folder, PERIOD)
    return overwrite_trips_for_period(trips, folder, PERIOD).drop("year")


WRITE_TRIPS_BY_MONTH_SQL = f"""
WITH {sql.TRIPS_CTE} SELECT {sql.TRIP_COLUMNS}, month FROM trips WHERE {sql.RULES["period"]}"""


def _unpack_side_files(spark: SparkSession, data_dir: str, name_start: str) -> str:
    """Unpack source files prefixed with ``name_start`` into a new folder and return its path."""
    folder = storage.new_scratch_path(spark, "delivery")
    source_files = DataFolder(spark, data_dir).delivered_files()
    side_files.unpack_files(
        source_files.filter(F.col("file_name").startswith(name_start)), folder
    )
    return folder
