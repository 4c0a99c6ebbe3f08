"""Exploratory queries on sampled trips. Counts are not scaled up to the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis import summaries
from kerbline.operators.cleaning import (
    TRIP_COLUMNS,
    drop_unused_columns,
    filter_valid_trips,
)
from kerbline.operators.derive import with_earnings, with_time_parts
from kerbline.operators.sampling import hash_sample, random_sample
from kerbline.queries.inputs import raw_trips


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 5% random sample of the raw trips."""
    return random_sample(drop_unused_columns(raw_trips(spark, data_dir)))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% hash sample of the raw trips, independent of file layout."""
    return hash_sample(drop_unused_columns(raw_trips(spark, data_dir)), TRIP_COLUMNS)


def sampled_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and mean hourly earnings per pickup zone for a 5% sample of valid trips."""
    summary_df = summaries.summarise_by_zone(_load_sampled_trips(spark, data_dir, 0.05))
    return summary_df.withColumnRenamed("trip_count", "sample_count")


def sampled_hour_weekday_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean hourly earnings per hour of day and weekday for a 1% sample of valid trips."""
    summary_df = summaries.summarise_by_hour_and_weekday(
        _load_sampled_trips(spark, data_dir, 0.01)
    )
    return summary_df.withColumnRenamed("trip_count", "sample_count")


def _load_sampled_trips(
    spark: SparkSession, data_dir: str, fraction: float
) -> DataFrame:
    """Sample trips before cleaning to save work. This is safe as rows are sampled independently."""
    sample_df = random_sample(drop_unused_columns(raw_trips(spark, data_dir)), fraction)
    return with_time_parts(with_earnings(filter_valid_trips(sample_df)))
