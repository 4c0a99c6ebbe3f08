"""Effects of weather and holidays on demand and earnings.

``weather`` holds a period's readings as returned by ``clean_weather_for_period``. A trip counts
once per reading at its pickup hour. One side is pre-aggregated by hour to avoid a many-to-many
join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analysis import summaries
from kerbline.functions.logic import all_of, first_match
from kerbline.functions.numbers import to_integer_cents
from kerbline.operators.holidays import with_holiday_flag
from kerbline.operators.weather import WEATHER_MEASURES, join_weather
from kerbline.study import Period

TEMPERATURE_BAND_WIDTH = 10


def summarise_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate demand and earnings by precipitation type and feels-like temperature band."""
    hourly_totals = trips.groupBy("pickup_hour").agg(
        *summaries.earnings_subtotal_aggs()
    )
    band = F.try_multiply(
        F.floor(F.col("feelslike") / TEMPERATURE_BAND_WIDTH),
        F.lit(TEMPERATURE_BAND_WIDTH),
    )
    trip_count, avg_hourly = summaries.demand_and_earnings_rollup_aggs()
    return (
        hourly_totals.join(
            weather.dropna(subset="feelslike"),
            F.col("pickup_hour") == F.col("datetime"),
        )
        .groupBy("preciptype", band.alias("feelslike_band"))
        .agg(
            trip_count, F.count_distinct("pickup_hour").alias("hour_count"), avg_hourly
        )
    )


def summarise_rain_effect(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare demand and earnings with and without precipitation, by zone and hour of day."""
    precip = F.col("precip")
    reading_counts = weather.groupBy("datetime").agg(
        F.count_if(precip > 0).alias("wet"), F.count_if(precip <= 0).alias("dry")
    )

    def weighted_mean(weight_col: str) -> Column:
        cents = to_integer_cents("earnings_per_hour")
        valid_weight = F.when(cents.isNotNull(), F.col(weight_col))
        return F.try_divide(F.sum(cents * F.col(weight_col)), F.sum(valid_weight)) / 100

    return (
        join_weather(
            trips, reading_counts.filter(F.col("wet") + F.col("dry") > 0), "inner"
        )
        .groupBy("pulocationid", "hour_of_day")
        .agg(
            F.sum("wet").alias("wet_trips"),
            F.sum("dry").alias("dry_trips"),
            weighted_mean("wet").alias("wet_per_hour"),
            weighted_mean("dry").alias("dry_per_hour"),
        )
        .withColumn("wet_ratio", F.try_divide("wet_per_hour", "dry_per_hour"))
    )


def summarise_holiday_effect(
    trips: DataFrame, holidays: DataFrame, period: Period
) -> DataFrame:
    """Compare holidays with other days by hour of day. Daily averages include days with no trips."""
    pickup_date = F.date_add(F.lit(period.start), F.col("id").cast("int")).alias(
        "pickup_date"
    )
    date_spine = trips.sparkSession.range(period.days, numPartitions=1).select(
        pickup_date
    )
    calendar = with_holiday_flag(date_spine, holidays, period).withColumn(
        "days_of_kind", F.count("*").over(Window.partitionBy("is_public_holiday"))
    )
    hourly_totals = trips.groupBy("pickup_date", "hour_of_day").agg(
        *summaries.earnings_subtotal_aggs()
    )
    trip_count, avg_hourly = summaries.demand_and_earnings_rollup_aggs()
    trips_per_day = (F.sum("trip_count") / F.max("days_of_kind")).alias("trips_per_day")
    grouped = hourly_totals.join(calendar, "pickup_date").groupBy(
        "is_public_holiday", "hour_of_day"
    )
    return grouped.agg(trip_count, trips_per_day, avg_hourly)


def find_weather_gaps(
    trips: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Return hours with missing, duplicate or incomplete readings, with affected trip counts."""
    first_hour = F.lit(period.start).cast("timestamp_ntz")
    hour_spine = trips.sparkSession.range(period.days * 24, numPartitions=1).select(
        F.timestamp_add("HOUR", "id", first_hour).alias("hour_start")
    )
    reading_counts = weather.groupBy(F.col("datetime").alias("hour_start")).agg(
        F.count("*").alias("weather_rows"),
        F.count_if(all_of(map(F.isnotnull, WEATHER_MEASURES))).alias("complete_rows"),
    )
    trip_counts = trips.groupBy(F.col("pickup_hour").alias("hour_start")).count()

    row_count = F.col("weather_rows")
    problem = first_match(
        {
            "missing": row_count == 0,
            "repeated": row_count > 1,
            "incomplete": F.col("complete_rows") == 0,
        }
    )
    hourly_counts = hour_spine.join(reading_counts, "hour_start", "left").join(
        trip_counts, "hour_start", "left"
    )
    return (
        hourly_counts.fillna(0)
        .select(
            "hour_start",
            problem.alias("problem"),
            "weather_rows",
            "complete_rows",
            F.col("count").alias("trip_count"),
            (F.col("count") * F.greatest(row_count - 1, F.lit(0))).alias("extra_rows"),
        )
        .dropna(subset="problem")
    )
