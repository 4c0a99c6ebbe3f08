"""Model input: trips enriched with weather and holiday features, as columns or a feature vector."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.concurrency import run_concurrently
from kerbline.functions import vectors
from kerbline.functions.logic import all_of
from kerbline.operators.derive import with_earnings, with_time_parts
from kerbline.operators.encoding import TRIP_CATEGORIES
from kerbline.operators.fitted import fit_encoding
from kerbline.operators.holidays import with_holiday_flag
from kerbline.operators.weather import (
    WEATHER_MEASURES,
    fit_weather_encoding,
    join_weather,
)
from kerbline.study import Period

PREVIEW_ROWS = 5

# Maps the short feature names used in model terms to their source trip columns.
FEATURE_SOURCE_COLUMNS = {
    "service": "hvfhs_license_num",
    "weekday": "day_of_week",
    "hour": "hour_of_day",
    "holiday": "is_public_holiday",
}

# Input columns of the feature vector, in order.
VECTOR_INPUT_COLUMNS = (
    "license_vec",
    "trip_miles_standardised",
    "day_vec",
    "hour_vec",
    "pulocation_vec",
    "feelslike_standardised",
    "precip_standardised",
    "preciptype_vec",
    "is_public_holiday",
)


def with_feature_names(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: F.col(source) for name, source in FEATURE_SOURCE_COLUMNS.items()}
    )


def require_weather(trips: DataFrame, fail_on_missing: bool = False) -> DataFrame:
    """Drop trips with a null weather measure, or raise at execution time if ``fail_on_missing``."""
    has_weather = all_of(map(F.isnotnull, WEATHER_MEASURES))
    if fail_on_missing:
        has_weather = F.assert_true(
            has_weather, "a trip has no complete weather reading"
        ).isNull()
    return trips.filter(has_weather)


def with_calendar_and_weather(
    pickups: DataFrame, weather: DataFrame, holidays: DataFrame, period: Period
) -> DataFrame:
    """Add calendar, weather and holiday features. Weather is null if no reading matches."""
    joined_df = join_weather(with_time_parts(pickups), weather)
    return with_feature_names(with_holiday_flag(joined_df, holidays, period))


def build_trip_features(
    trips: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    period: Period,
    refuse_missing_weather: bool = False,
) -> DataFrame:
    """Join a period's valid trips to complete hourly weather readings and add the label columns.

    Nothing is fitted here, so ``trips`` may be a streaming DataFrame.
    """
    features_df = with_calendar_and_weather(
        with_earnings(trips), weather, holidays, period
    )
    return require_weather(features_df, refuse_missing_weather)


def with_feature_vector(
    df: DataFrame, input_cols: Sequence[str] = VECTOR_INPUT_COLUMNS
) -> DataFrame:
    """Assemble encoded columns into a ``features`` vector, filling undefined z-scores with 0."""
    zscore_cols = [name for name in input_cols if name.endswith("_standardised")]
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
    return assembler.transform(df.fillna(0.0, subset=zscore_cols))


def to_readable_vectors(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the size and non-zero entries of the ``features`` vector."""
    return df.select(
        *columns,
        vectors.vector_width("features").alias("feature_count"),
        vectors.nonzero_positions("features").alias("positions"),
        vectors.nonzero_amounts("features").alias("amounts"),
    )


def preview_vectors(
    df: DataFrame, *columns: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Apply ``to_readable_vectors`` to ``count`` arbitrary rows. Tasks stop early at the limit."""
    return to_readable_vectors(df.limit(count), *columns)


def build_trip_vectors(
    trips: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    period: Period,
    refuse_missing_weather: bool = False,
) -> DataFrame:
    """Add a ``features`` vector to ``build_trip_features``, fitting encodings on the input data."""
    encoding, encoded_weather = run_concurrently(
        trips.sparkSession,
        lambda: fit_encoding(
            with_time_parts(trips), ["trip_miles"], list(TRIP_CATEGORIES)
        ),
        lambda: fit_weather_encoding(weather).apply(weather),
    )
    features_df = build_trip_features(
        trips, encoded_weather, holidays, period, refuse_missing_weather
    )
    return with_feature_vector(encoding.apply(features_df))
