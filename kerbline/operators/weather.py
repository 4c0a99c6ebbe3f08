"""Clean hourly weather data and join it to trips.

Weather outliers are never removed: extreme readings are real, and dropping an hour would leave
all of its trips without weather features.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import finite_or_null
from kerbline.operators.fitted import Encoding, fit_encoding
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.profiling import count_nulls
from kerbline.operators.reuse import with_pushdown_barrier
from kerbline.study import Period

log = logging.getLogger(__name__)

WEATHER_MEASURES = ("feelslike", "precip")
# Fill value for the precipitation type, which the export leaves null in dry hours.
DRY_PRECIP_TYPE = "None"


def profile_export(export_df: DataFrame) -> dict[str, dict[str, int]]:
    """Return the weather export's shape and per-column null counts for reporting."""
    # Add an all-null column to get the row count from the same pass.
    ((*counts, row_count),) = count_nulls(
        export_df.withColumn("_row", F.lit(None))
    ).collect()
    null_counts = dict(zip(export_df.columns, counts))
    log.info("nulls in the weather export: %s", null_counts)
    shape = {"hourly_weather": {"rows": row_count, "columns": len(null_counts)}}
    return shape | {name: {"nulls": count} for name, count in null_counts.items()}


def fill_dry_precip_type(export_df: DataFrame) -> DataFrame:
    """Select the timestamp and the three weather features, filling ``preciptype`` for dry hours."""
    precip_type = F.coalesce("preciptype", F.lit(DRY_PRECIP_TYPE)).alias("preciptype")
    return export_df.select("datetime", *WEATHER_MEASURES, precip_type)


def clean_weather_for_period(export_df: DataFrame, period: Period) -> DataFrame:
    """Filter to a period and set non-finite values to null. Duplicate rows and hours are kept."""
    readings_df = fill_dry_precip_type(export_df).filter(period.contains("datetime"))
    return readings_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in WEATHER_MEASURES}
    )


def fit_weather_encoding(weather: DataFrame) -> Encoding:
    """Fit scalers and category levels on weather rows, so hours are not weighted by trip count."""
    return fit_encoding(weather, WEATHER_MEASURES, ["preciptype"])


def join_weather(
    trips: DataFrame,
    weather: DataFrame,
    how: str = "left",
    weather_bytes: int | None = None,
) -> DataFrame:
    """Join trips to every weather row whose timestamp equals their ``pickup_hour``.

    Duplicate hours duplicate their trips, and missing hours are not filled from adjacent ones. The
    weather's size is computed before broadcasting, unless already supplied as ``weather_bytes``.
    """
    keyed_trips_df = with_pushdown_barrier(trips, ["pickup_hour"])
    lookup_df = broadcast_if_small(weather, weather_bytes)
    return keyed_trips_df.join(
        lookup_df, F.col("pickup_hour") == F.col("datetime"), how
    )
