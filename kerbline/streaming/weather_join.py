"""Join a trip stream to a weather stream that may have late-arriving readings.

Spark's stream-stream outer join requires a watermark, buffers every trip in state until the
watermark passes, and cannot retract a row emitted without weather. Instead, both streams are logged
to tables and the output is partitioned by day, so a late reading rewrites only its own day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline import schemas
from kerbline.functions.clock import truncate_to_hour
from kerbline.operators.cleaning import TRIP_COLUMNS, filter_valid_trips
from kerbline.operators.weather import join_weather, clean_weather_for_period
from kerbline.sources.monthly import MONTH_COLUMNS, with_month_columns
from kerbline.streaming.sinks import (
    BatchStore,
    StreamingTable,
    sink_data_path,
    start_foreach_batch,
)
from kerbline.study import DEFAULT_STUDY, Study


def join_trip_weather_streams(
    trip_stream: DataFrame,
    weather_stream: DataFrame,
    folder: str,
    study: Study = DEFAULT_STUDY,
    interval: str | None = None,
) -> StreamingTable:
    """Join valid trips to all readings for their pickup hour, regardless of arrival order.

    A trip's weather columns are null until a reading arrives for its hour. Each batch's output is
    derived only from the log, so replays are idempotent.
    """
    spark = trip_stream.sparkSession
    trips = filter_valid_trips(trip_stream, study).select(*TRIP_COLUMNS)
    weather = clean_weather_for_period(weather_stream, study.period)
    events = trips.unionByName(weather, allowMissingColumns=True).withColumns(
        {
            "is_trip": F.isnull("datetime"),
            "day": F.to_date(F.coalesce("pickup_datetime", "datetime")),
        }
    )
    events = with_month_columns(events, "day")
    event_log = BatchStore(
        spark, f"{folder}/log", events.schema, ("is_trip", *MONTH_COLUMNS)
    )
    schema = StructType(
        [*trips.schema, *weather.schema, *schemas.build_schema(day=schemas.DATE)]
    )
    joined_store = BatchStore(spark, sink_data_path(folder), schema, ["day"])

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Sort by day so that later backfills can skip the row groups of other days.
        event_log.write(
            batch_df.sortWithinPartitions("is_trip", *MONTH_COLUMNS, "day"), batch_no
        )
        new_readings = event_log.read(is_trip=[False], batch_no=[batch_no])
        days = [row.day for row in new_readings.select("day").distinct().collect()]
        month_filters = {
            "year": {day.year for day in days},
            "month": {day.month for day in days},
        }
        stale_trips = event_log.read_numbered(is_trip=[True], **month_filters)
        stale_trips = stale_trips.filter(
            F.col("day").isin(days) & (F.col("batch_no") < batch_no)
        )

        new_trips = event_log.read_numbered(is_trip=[True], batch_no=[batch_no])
        trips_to_join = new_trips.union(stale_trips).drop(*weather.columns)
        readings = event_log.read(is_trip=[False])
        trips_to_join = trips_to_join.withColumn(
            "pickup_hour", truncate_to_hour("pickup_datetime")
        )
        joined_store.rewrite(
            join_weather(trips_to_join, readings.select(weather.columns))
        )

    query = start_foreach_batch(events, process_batch, folder, interval)
    return StreamingTable(query, lambda: joined_store.read().drop("day"))
