"""Streaming curation of incoming trips."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from kerbline import schemas
from kerbline.operators.cleaning import TRIP_COLUMNS, filter_valid_trips
from kerbline.operators.derive import with_earnings, with_time_parts
from kerbline.operators.holidays import with_holiday_flag
from kerbline.operators.outliers import (
    DEFAULT_RANK_ERROR,
    OutlierFilter,
    fit_outlier_filter,
)
from kerbline.operators.weather import join_weather, clean_weather_for_period
from kerbline.sources import storage
from kerbline.sources.folder import DataFolder
from kerbline.streaming.sinks import (
    BatchStore,
    StreamingTable,
    sink_data_path,
    start_foreach_batch,
)
from kerbline.study import DEFAULT_STUDY, Study

LIVE_TRIPS_SCHEMA = schemas.build_schema(
    hvfhs_license_num=schemas.STRING,
    pickup_datetime=schemas.TIMESTAMP_NTZ,
    pulocationid=schemas.LONG,
    year=schemas.INT,
    month=schemas.INT,
    trip_miles=schemas.DOUBLE,
    earnings=schemas.DOUBLE,
    earnings_per_hour=schemas.DOUBLE,
    feelslike=schemas.DOUBLE,
    precip=schemas.DOUBLE,
    preciptype=schemas.STRING,
    is_public_holiday=schemas.INT,
)


def curate_stream(
    trip_stream: DataFrame,
    inputs: DataFolder,
    folder: str,
    study: Study = DEFAULT_STUDY,
    rank_error: float = DEFAULT_RANK_ERROR,
    interval: str | None = None,
) -> StreamingTable:
    """Enrich valid, non-outlier trips with weather and holidays and append them to a monthly table.

    The first run fits outlier bounds on the training months of ``inputs`` and saves them. Restarts
    reload them, so all stored rows are filtered by the same bounds. Weather and holidays are
    reloaded for each micro-batch; for late-arriving weather, see ``weather_join``.
    """
    bounds_path = f"{folder}/fences.json"
    if storage.read_json(inputs.spark, bounds_path) is None:
        training_trips = inputs.trips(study.training)
        fitted_filter = fit_outlier_filter(
            with_earnings(filter_valid_trips(training_trips, study)),
            rank_error=rank_error,
        )
        storage.write_json(inputs.spark, bounds_path, asdict(fitted_filter))
    outlier_filter = OutlierFilter.from_dict(
        storage.read_json(inputs.spark, bounds_path)
    )
    store = BatchStore(inputs.spark, sink_data_path(folder), LIVE_TRIPS_SCHEMA)

    def curate_batch(batch_df: DataFrame, batch_id: int) -> None:
        curated_df = (
            outlier_filter.apply(with_earnings(batch_df))
            .transform(with_time_parts)
            .transform(
                join_weather, clean_weather_for_period(inputs.weather(), study.period)
            )
            .transform(with_holiday_flag, inputs.holidays(), study.period)
        )
        store.write(curated_df, batch_id)

    trips = filter_valid_trips(trip_stream, study).select(*TRIP_COLUMNS)
    return StreamingTable(
        start_foreach_batch(trips, curate_batch, folder, interval), store.read
    )
