"""Queries that encode trips as model features and split them by time."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions import vectors
from kerbline.models.features import preview_vectors, to_readable_vectors
from kerbline.models.split import summarise_split
from kerbline.operators import encoding
from kerbline.operators.cleaning import filter_in_scope_trips
from kerbline.operators.derive import with_time_parts
from kerbline.operators.encoding import TRIP_CATEGORIES
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import PERIOD, load_feature_vectors, raw_trips
from kerbline.study import DEFAULT_STUDY, Period

_SHOWN = ("pickup_datetime", "pulocationid", "month", "earnings")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category index and in-scope trip count of each service, weekday, hour and zone."""
    ranks = encoding.rank_categories(
        _load_scoped_trips(spark, data_dir), list(TRIP_CATEGORIES)
    )
    return ranks.withColumnRenamed("row_count", "trip_count")


INDEX_CATEGORIES_SQL = f"WITH {sql.TRIPS_CTE}" + " UNION ALL".join(f"""
SELECT '{name}' AS column_name, CAST(level AS VARCHAR) AS category, n AS trip_count,
       rank AS category_index
FROM {sql.levels(name, "scoped")}""" for name in TRIP_CATEGORIES)


def one_hot_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active index and size of the four one-hot vectors for each in-scope trip."""
    trips = _load_scoped_trips(spark, data_dir)
    encoded = encoding.with_one_hot(
        trips, encoding.fit_levels(trips, list(TRIP_CATEGORIES))
    )
    summary_columns = (
        extract(f"{prefix}_vec").alias(f"{prefix}_{suffix}")
        for prefix in TRIP_CATEGORIES.values()
        for suffix, extract in (
            ("slot", vectors.hot_slot),
            ("width", vectors.vector_width),
        )
    )
    return encoded.select(
        "hvfhs_license_num", "pickup_datetime", "pulocationid", *summary_columns
    )


ONE_HOT_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT hvfhs_license_num, pickup_datetime, pulocationid,
       nullif(s.rank, s.width) AS license_slot, s.width AS license_width,
       nullif(d.rank, d.width) AS day_slot, d.width AS day_width,
       nullif(h.rank, h.width) AS hour_slot, h.width AS hour_width,
       nullif(z.rank, z.width) AS pulocation_slot, z.width AS pulocation_width
FROM scoped {sql.join_trip_levels("scoped")}"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero feature vector entries for each valid trip with weather data."""
    return to_readable_vectors(load_feature_vectors(spark, data_dir), *_SHOWN)


ASSEMBLE_FEATURES_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.WEATHER_CTE},
dense AS (
    SELECT pickup_datetime, pulocationid, month, earnings, flatten([
        [CAST(slot = s.rank AS DOUBLE) FOR slot IN range(s.width)],
        [coalesce({sql.z_score("trip_miles", "trip_miles", "valid")}, 0)],
        [CAST(slot = d.rank AS DOUBLE) FOR slot IN range(d.width)],
        [CAST(slot = h.rank AS DOUBLE) FOR slot IN range(h.width)],
        [CAST(slot = z.rank AS DOUBLE) FOR slot IN range(z.width)],
        [coalesce({sql.z_score("feelslike", "feelslike", "weather")}, 0)],
        [coalesce({sql.z_score("precip", "precip", "weather")}, 0)],
        [CAST(slot = p.rank AS DOUBLE) FOR slot IN range(p.width)],
        [CAST({sql.IS_HOLIDAY} AS DOUBLE)]]) AS entries
    FROM valid {sql.join_trip_levels("valid")}
    JOIN weather ON datetime = pickup_hour AND feelslike IS NOT NULL AND precip IS NOT NULL
    JOIN {sql.levels("preciptype", "weather")} p ON p.level = preciptype)
SELECT * EXCLUDE (entries), CAST(len(entries) AS INT) AS feature_count,
       [CAST(slot - 1 AS INT) FOR entry, slot IN entries IF entry <> 0] AS positions,
       [entry FOR entry IN entries IF entry <> 0] AS amounts
FROM dense"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary model input rows, to inspect the feature vectors before training."""
    return preview_vectors(load_feature_vectors(spark, data_dir), *_SHOWN)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and time span of the training months, the held-out month and the rest of the year."""
    trips = with_time_parts(
        raw_trips(spark, data_dir, Period.of_year(PERIOD.start.year))
    )
    return summarise_split(trips, DEFAULT_STUDY.training.months, PERIOD.months[-1])


_SPLIT_MONTHS = {
    "train": "BETWEEN 5 AND 10",
    "test": "= 11",
    "unused": "NOT BETWEEN 5 AND 11",
}
TIME_SPLIT_SQL = " UNION ALL".join(
    f"""
SELECT '{name}' AS split_name, count(*) AS trip_count, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM raw_trips WHERE year(pickup_datetime) = 2023 AND month(pickup_datetime) {month_filter}"""
    for name, month_filter in _SPLIT_MONTHS.items()
)


def _load_scoped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_time_parts(filter_in_scope_trips(raw_trips(spark, data_dir)))
