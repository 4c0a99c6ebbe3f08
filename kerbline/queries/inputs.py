"""Loaders for the input DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.models.features import build_trip_features, build_trip_vectors
from kerbline.operators.cleaning import filter_valid_trips
from kerbline.operators.derive import with_earnings, with_time_parts
from kerbline.operators.weather import clean_weather_for_period
from kerbline.operators.zones import build_zone_layer
from kerbline.sources.folder import DataFolder
from kerbline.study import DEFAULT_STUDY, Period

PERIOD = DEFAULT_STUDY.period


def raw_trips(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return DataFolder(spark, data_dir).trips(period)


def load_study_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips with earnings and time columns. Spark prunes any unused columns."""
    return with_time_parts(
        with_earnings(filter_valid_trips(raw_trips(spark, data_dir, PERIOD)))
    )


def load_study_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weather_for_period(DataFolder(spark, data_dir).weather(), PERIOD)


def load_study_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = DataFolder(spark, data_dir)
    return build_zone_layer(inputs.zone_lookup(), inputs.zone_shapes())


def model_rows(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Load a period's valid trips with complete weather and the holiday flag, keeping outliers."""
    inputs = DataFolder(spark, data_dir)
    weather_df = clean_weather_for_period(inputs.weather(), period)
    return build_trip_features(
        filter_valid_trips(inputs.trips(period)), weather_df, inputs.holidays(), period
    )


def load_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same trips as ``model_rows``, with their features assembled into a vector."""
    inputs = DataFolder(spark, data_dir)
    weather_df = load_study_weather(spark, data_dir)
    return build_trip_vectors(
        filter_valid_trips(inputs.trips(PERIOD)), weather_df, inputs.holidays(), PERIOD
    )
