"""Streaming model scoring and prediction error tracking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.models import scoring
from kerbline.models.features import with_calendar_and_weather
from kerbline.models.linear import LinearModel
from kerbline.operators.cleaning import TRIP_COLUMNS, filter_valid_trips
from kerbline.operators.derive import with_earnings
from kerbline.operators.weather import clean_weather_for_period
from kerbline.sources.folder import DataFolder
from kerbline.sources.monthly import MONTH_COLUMNS
from kerbline.sources.snapshots import SnapshotTable
from kerbline.streaming.sinks import (
    BatchStore,
    StreamingTable,
    sink_data_path,
    start_foreach_batch,
)
from kerbline.study import DEFAULT_STUDY, Study

DAILY_SUMS_SCHEMA = schemas.build_schema(
    pickup_date=schemas.DATE,
    trip_count=schemas.LONG,
    unscored_count=schemas.LONG,
    actual=schemas.DOUBLE,
    predicted=schemas.DOUBLE,
    squared_error=schemas.DOUBLE,
)


def score_stream(
    trip_stream: DataFrame,
    inputs: DataFolder,
    model_path: str,
    folder: str,
    study: Study = DEFAULT_STUDY,
    interval: str | None = None,
) -> StreamingTable:
    """Score incoming holdout-month trips with a saved model, appending labels and predictions.

    Each micro-batch reloads weather and holidays from ``inputs``. Trips with incomplete weather at
    that point, or with an unseen category, are not scored; ``read_daily_error`` counts them.
    """
    spark, period = inputs.spark, study.holdout
    model = LinearModel.load(spark, model_path)
    label = model.design.label
    score_fields = dict.fromkeys((label, "prediction"), schemas.DOUBLE)
    partition_fields = dict.fromkeys(MONTH_COLUMNS, schemas.INT)
    output_schema = schemas.build_schema(
        pickup_date=schemas.DATE, **score_fields, **partition_fields
    )
    score_store = BatchStore(spark, sink_data_path(folder), output_schema)
    daily_sums = _daily_sums_table(spark, folder)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Daily sums are committed last, so any batch recorded there is already fully written.
        if batch_id <= daily_sums.notes().get("batch_no", -1):
            return
        weather = clean_weather_for_period(inputs.weather(), period)
        features_df = with_calendar_and_weather(
            with_earnings(batch_df), weather, inputs.holidays(), period
        )
        score_store.write(scoring.predict_if_seen(features_df, model), batch_id)

        error = F.col(label) - F.col("prediction")
        is_scored = error.isNotNull()
        count_cols = is_scored.cast("long"), (~is_scored).cast("long")
        metric_cols = (
            F.when(is_scored, F.col(label)),
            F.col("prediction"),
            error * error,
        )
        increments_df = score_store.read(batch_no=[batch_id]).select(
            "pickup_date", *count_cols, *metric_cols
        )
        sum_exprs = (F.sum(name).alias(name) for name in DAILY_SUMS_SCHEMA.names[1:])
        daily_sums.publish(
            daily_sums.read()
            .union(increments_df)
            .groupBy("pickup_date")
            .agg(*sum_exprs),
            batch_no=batch_id,
        )

    trips = filter_valid_trips(trip_stream, study).filter(
        period.contains("pickup_datetime")
    )
    query = start_foreach_batch(
        trips.select(*TRIP_COLUMNS), score_batch, folder, interval
    )
    return StreamingTable(query, lambda: score_store.read().dropna(subset="prediction"))


def read_daily_error(
    spark: SparkSession, folder: str, label: str = "earnings"
) -> DataFrame:
    """Read running error metrics and unscored counts per pickup day from ``score_stream`` output."""

    def mean_per_trip(sum_col: str) -> Column:
        return F.try_divide(sum_col, "trip_count")

    return (
        _daily_sums_table(spark, folder)
        .read()
        .select(
            "pickup_date",
            "trip_count",
            mean_per_trip("actual").alias(f"avg_{label}"),
            mean_per_trip("predicted").alias("avg_prediction"),
            F.sqrt(mean_per_trip("squared_error")).alias("rmse"),
            "unscored_count",
        )
    )


def _daily_sums_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/daily", DAILY_SUMS_SCHEMA)
