"""Row-level derived columns for trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import truncate_to_hour
from kerbline.functions.logic import first_match
from kerbline.functions.numbers import round_to_cents
from kerbline.study import DEFAULT_STUDY, Study

SECONDS_PER_HOUR = 3600


def with_earnings(trips: DataFrame) -> DataFrame:
    """Add ``earnings`` (pay plus tips) and ``earnings_per_hour``, both rounded to cents.

    The hourly rate is computed from unrounded earnings and is null for zero-duration trips.
    """
    earnings = F.col("driver_pay") + F.col("tips")
    hourly_rate = F.try_divide(earnings, F.col("trip_time") / SECONDS_PER_HOUR)
    amounts = {"earnings": earnings, "earnings_per_hour": hourly_rate}
    return trips.withColumns(amounts).withColumns(
        {name: round_to_cents(name) for name in amounts}
    )


def with_time_parts(trips: DataFrame, moment: str = "pickup_datetime") -> DataFrame:
    """Add calendar features (Sunday is day 1) and the weather and holiday join keys."""
    return trips.withColumns(
        {
            "day_of_week": F.dayofweek(moment),
            "hour_of_day": F.hour(moment),
            "year": F.year(moment),
            "month": F.month(moment),
            "pickup_hour": truncate_to_hour(moment),
            "pickup_date": F.to_date(moment),
        }
    )


def with_log_scale(rows: DataFrame, column: str) -> DataFrame:
    """Add ``log_<column>`` as ln(1 + x), which is null for x <= -1."""
    return rows.withColumn(f"log_{column}", F.log1p(column))


def with_service_name(rows: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Filter to the study's services and add ``service_name``."""
    license_num = F.col("hvfhs_license_num")
    service_name = first_match(
        {name: license_num == code for code, name in study.services.items()}
    )
    return rows.filter(license_num.isin(list(study.services))).withColumn(
        "service_name", service_name
    )
