"""Trip validation rules. A null or non-finite value fails its rule."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.logic import all_of, first_match
from kerbline.schemas import RAW_TRIPS
from kerbline.study import DEFAULT_STUDY, Study

TRIP_MEASURES = ("trip_miles", "trip_time", "tips", "driver_pay")
TRIP_COLUMNS = ("hvfhs_license_num", "pickup_datetime", "pulocationid", *TRIP_MEASURES)

# Rider charges. These are known only after the trip, and their sum would leak the label.
FARE_COLUMNS = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
)


def scope_rules(study: Study = DEFAULT_STUDY) -> dict[str, Column]:
    """Return the predicates that define the study's scope, keyed by rule name."""
    return {
        "service": F.col("hvfhs_license_num").isin(list(study.services)),
        "period": study.period.contains("pickup_datetime"),
        "zone": F.col("pulocationid").between(study.first_zone, study.last_zone),
    }


def plausibility_rules(study: Study = DEFAULT_STUDY) -> dict[str, Column]:
    """Return the range checks for a trip's numeric columns, keyed by rule name.

    All are simple comparisons, so they support Parquet predicate pushdown. Spark orders NaN
    above infinity, so one upper bound rejects both.
    """
    miles, seconds, tips, pay = map(F.col, TRIP_MEASURES)
    return {
        "miles": (miles > study.miles_above) & (miles < math.inf),
        "time": seconds > study.seconds_above,
        "tips": (tips >= study.tips_at_least) & (tips < math.inf),
        "pay": (pay > study.pay_above) & (pay < math.inf),
    }


def trip_rules(study: Study = DEFAULT_STUDY) -> dict[str, Column]:
    """Return all rules in the priority order used to assign a rejection reason."""
    return scope_rules(study) | plausibility_rules(study)


def is_valid(study: Study = DEFAULT_STUDY) -> Column:
    """Return a predicate that is true if a trip passes every rule, and false or null otherwise."""
    return all_of(trip_rules(study).values())


def filter_in_scope_trips(trips: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    return trips.filter(all_of(scope_rules(study).values()))


def plausible_trips(trips: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    return trips.filter(all_of(plausibility_rules(study).values()))


def filter_valid_trips(trips: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the trips that pass every rule, retaining all columns and any duplicates."""
    return trips.filter(is_valid(study))


def drop_unused_columns(trips: DataFrame) -> DataFrame:
    """Drop the source columns that the study does not use, including the fare columns.

    Matching is case-insensitive, missing columns are ignored, and caller-added columns are kept.
    """
    return trips.drop(*(name for name in RAW_TRIPS.names if name not in TRIP_COLUMNS))


def with_rule_violations(trips: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add the first failed rule as ``reason`` (null if valid) and a ``rules_broken`` count."""
    violations = {
        name: ~rule.eqNullSafe(True) for name, rule in trip_rules(study).items()
    }
    return trips.withColumns(
        {
            "reason": first_match(violations),
            "rules_broken": sum(
                violation.cast("int") for violation in violations.values()
            ),
        }
    )


def cleaning_stages(study: Study = DEFAULT_STUDY) -> dict[str, Column]:
    """Return the filter stages used to report dropped rows, ordered from raw to valid."""
    is_plausible = all_of(plausibility_rules(study).values())
    return {"raw": F.lit(True), **scope_rules(study), "plausible": is_plausible}


def summarise_validity_by_month(
    trips: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return row count, valid count and total duration per ``month`` to reconcile redelivered data."""
    return trips.groupBy("month").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_valid(study)).alias("valid_count"),
        F.sum("trip_time").alias("total_trip_time"),
    )
