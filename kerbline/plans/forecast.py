"""Forecast hourly earnings for every zone and hour of a future period."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.concurrency import run_concurrently
from kerbline.models import scoring
from kerbline.models.design import EARNINGS_DESIGN
from kerbline.models.features import require_weather, with_calendar_and_weather
from kerbline.models.linear import LinearModel, fit
from kerbline.models.moments import measure
from kerbline.operators.weather import clean_weather_for_period
from kerbline.sources.results import ResultFolder
from kerbline.study import Period

HOURLY_DESIGN = replace(EARNINGS_DESIGN, label="earnings_per_hour")


class ZoneHourForecast:
    """A forecaster that stores its model, zone profiles and latest ``estimates`` in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._results = ResultFolder(spark, folder)

    def train(self, features_df: DataFrame) -> None:
        """Fit and save the model, along with each zone's mean distance and service mix.

        Expects the output of ``build_trip_features``.
        """
        service_totals_df = features_df.groupBy(
            "pulocationid", "hvfhs_license_num"
        ).agg(F.count("*").alias("trips"), F.sum("trip_miles").alias("miles"))
        zone_window = Window.partitionBy("pulocationid")
        profiles_df = service_totals_df.select(
            "pulocationid",
            "hvfhs_license_num",
            (F.sum("miles").over(zone_window) / F.sum("trips").over(zone_window)).alias(
                "trip_miles"
            ),
            (F.col("trips") / F.sum("trips").over(zone_window)).alias("service_share"),
        )
        model, _ = run_concurrently(
            self._spark,
            lambda: fit(measure(features_df, HOURLY_DESIGN)),
            lambda: self._results.save("zone_profiles", profiles_df),
        )
        model.save(self._spark, self._results.path("model.json"))

    def estimate(
        self, weather_df: DataFrame, holidays_df: DataFrame, period: Period
    ) -> DataFrame:
        """Forecast a period, overwrite the saved estimates and return them. No trips are read.

        Each estimate is averaged over the hour's complete readings in ``weather_df``. Hours with no
        complete reading, or a weekday, hour or precipitation type unseen in training, get no estimate.
        """
        model = LinearModel.load(self._spark, self._results.path("model.json"))
        profiles_df = self._spark.read.parquet(self._results.path("zone_profiles"))
        hour_offset = F.explode(F.sequence(F.lit(0), F.lit(24 * period.days - 1)))
        hour_start = F.timestamp_add(
            "HOUR", "hour_no", F.lit(period.start).cast("timestamp_ntz")
        )
        pickups_df = profiles_df.withColumn("hour_no", hour_offset).withColumn(
            "pickup_datetime", hour_start
        )

        features_df = with_calendar_and_weather(
            pickups_df,
            clean_weather_for_period(weather_df, period),
            holidays_df,
            period,
        )
        scored_df = scoring.predict(require_weather(features_df), model, seen_only=True)
        weighted_mean = F.sum(F.col("prediction") * F.col("service_share")) / F.sum(
            "service_share"
        )
        by_zone_hour = scored_df.groupBy(
            "pulocationid", F.col("pickup_hour").alias("hour_start")
        )
        return self._results.save(
            "estimates", by_zone_hour.agg(weighted_mean.alias("estimate"))
        )
