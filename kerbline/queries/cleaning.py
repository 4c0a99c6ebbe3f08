"""Profiling and cleaning raw trips, and the columns derived from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.constants import create_literal_df
from kerbline.functions.numbers import finite_or_null
from kerbline.operators import cleaning, derive, profiling
from kerbline.operators.cleaning import FARE_COLUMNS, TRIP_COLUMNS
from kerbline.operators.outliers import EXACT_RANK_ERROR, fit_outlier_filter
from kerbline.operators.scaling import fit_scales, standardise
from kerbline.plans.preprocess import STANDARDISED_COLUMNS
from kerbline.plans.quarantine import quarantine
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import raw_trips, load_study_trips
from kerbline.sources.folder import DataFolder
from kerbline.sources.results import scratch_results

INPUT_TABLES = (
    "raw_trips",
    "hourly_weather",
    "public_holidays",
    "zone_lookup",
    "zone_shapes",
)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows and columns of each Parquet input table as stored, to check a delivery."""
    inputs = DataFolder(spark, data_dir)
    return profiling.get_table_shapes(
        {name: inputs.parquet(name) for name in INPUT_TABLES}
    )


TABLE_SHAPES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
       (SELECT CAST(count(*) AS INT) FROM (DESCRIBE {name})) AS column_count
FROM {name}""" for name in INPUT_TABLES)


def trip_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the number of nulls in each column of the raw trips."""
    return profiling.count_nulls(raw_trips(spark, data_dir))


TRIP_NULL_COUNTS_SQL = (
    r"""SELECT count(*) - count(COLUMNS('(.*)')) AS "\1_count" FROM raw_trips"""
)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trips without the unused columns and those that would leak the label."""
    return cleaning.drop_unused_columns(raw_trips(spark, data_dir))


DROP_COLUMNS_SQL = f"SELECT {sql.TRIP_COLUMNS} FROM raw_trips"


def filter_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of the two services, otherwise uncleaned."""
    return drop_columns(spark, data_dir).filter(cleaning.scope_rules()["service"])


FILTER_SERVICES_SQL = f"{DROP_COLUMNS_SQL} WHERE {sql.RULES['service']}"


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips picked up in the study period, otherwise uncleaned."""
    return drop_columns(spark, data_dir).filter(cleaning.scope_rules()["period"])


FILTER_TIME_RANGE_SQL = f"{DROP_COLUMNS_SQL} WHERE {sql.RULES['period']}"


def filter_valid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips picked up in a real zone of the city, otherwise uncleaned."""
    return drop_columns(spark, data_dir).filter(cleaning.scope_rules()["zone"])


FILTER_VALID_ZONES_SQL = f"{DROP_COLUMNS_SQL} WHERE {sql.RULES['zone']}"


def filter_plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of any service, time and zone whose distance, duration and pay can be believed."""
    return cleaning.plausible_trips(drop_columns(spark, data_dir))


FILTER_PLAUSIBLE_TRIPS_SQL = f"{DROP_COLUMNS_SQL} WHERE {sql.IS_PLAUSIBLE}"


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid trips with the seven columns in use, values unchanged."""
    return cleaning.filter_valid_trips(drop_columns(spark, data_dir))


CLEAN_TRIPS_SQL = f"{DROP_COLUMNS_SQL} WHERE {sql.IS_VALID}"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows left, and their share of the raw rows, after each cleaning and outlier stage."""
    stages = cleaning.cleaning_stages()
    cleaned = profiling.build_filter_funnel(raw_trips(spark, data_dir), stages)
    steps = fit_outlier_filter(
        load_study_trips(spark, data_dir), rank_error=EXACT_RANK_ERROR
    ).steps()
    trimmed = create_literal_df(
        spark, steps, "step_no int, column_name string, rows_out bigint"
    )
    all_stages = cleaned.union(
        trimmed.withColumn("step_no", F.col("step_no") + len(stages) - 1)
    )
    raw_rows = F.first("rows_left").over(Window.orderBy("stage_no"))
    return all_stages.withColumn("share_left", F.try_divide("rows_left", raw_rows))


_FUNNEL_STAGES = {
    "raw": "trips",
    "service": f"trips WHERE {sql.RULES['service']}",
    "period": f"trips WHERE {sql.RULES['service']} AND {sql.RULES['period']}",
    "zone": "scoped",
    "plausible": "valid",
    **{measure: f"after_{measure}" for measure in sql.MEASURES},
}
CLEANING_FUNNEL_SQL = f"WITH {sql.TRIPS_CTE}, {sql.trim_steps('valid')}" + " UNION ALL".join(
    f"""
SELECT {number} AS stage_no, '{stage}' AS stage, count(*) AS rows_left,
       count(*) / (SELECT nullif(count(*), 0) FROM raw_trips) AS share_left
FROM {rows}""" for number, (stage, rows) in enumerate(_FUNNEL_STAGES.items())
)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted and rejected rows apart; return the rejected, each with its reason."""
    _, rejected = quarantine(
        raw_trips(spark, data_dir), scratch_results(spark, "quarantine")
    )
    return rejected.select(*TRIP_COLUMNS, "reason", "rules_broken")


_BREACHES = ", ".join(
    f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
    for name, rule in sql.RULES.items()
)
QUARANTINE_REJECTED_TRIPS_SQL = f"""
SELECT {sql.TRIP_COLUMNS}, coalesce({_BREACHES}) AS reason,
       CAST(list_count([{_BREACHES}]) AS INT) AS rules_broken
FROM raw_trips WHERE ({sql.IS_VALID}) IS NOT TRUE"""


def derive_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip's earnings, hourly earnings and their log, beside what they come from."""
    money = (finite_or_null(F.col(name)).alias(name) for name in ("tips", "driver_pay"))
    raw = raw_trips(spark, data_dir)
    trips = raw.select("pickup_datetime", "pulocationid", "trip_time", *money)
    return derive.with_log_scale(derive.with_earnings(trips), "earnings_per_hour")


DERIVE_EARNINGS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT pickup_datetime, pulocationid, trip_time, {sql.finite("tips")} AS tips,
       {sql.finite("driver_pay")} AS driver_pay, earnings, earnings_per_hour,
       CASE WHEN earnings_per_hour > -1 THEN ln(1 + earnings_per_hour) END AS log_earnings_per_hour
FROM trips"""


def derive_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar features and join keys of every raw trip's pickup."""
    pickups = raw_trips(spark, data_dir).select("pickup_datetime", "pulocationid")
    return derive.with_time_parts(pickups).drop("year")


DERIVE_TIME_PARTS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT pickup_datetime, pulocationid, day_of_week, hour_of_day, month, pickup_hour, pickup_date
FROM trips"""


def standardise_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid trips with z-scores of distance and duration."""
    trips = clean_trips(spark, data_dir)
    measures = trips.select("pickup_datetime", "pulocationid", *STANDARDISED_COLUMNS)
    return standardise(measures, fit_scales(measures, STANDARDISED_COLUMNS))


STANDARDISE_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT pickup_datetime, pulocationid, trip_miles, trip_time,
       {sql.z_score("trip_miles", "trip_miles", "valid")} AS trip_miles_standardised,
       {sql.z_score("trip_time", "trip_time", "valid")} AS trip_time_standardised
FROM valid"""

_LEAKAGE_COLUMNS = (*FARE_COLUMNS, "trip_miles", "trip_time")


def fare_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each fare column follows earnings, beside distance and duration.

    This is the evidence for keeping the fare columns out of the models.
    """
    measured = profiling.compute_correlations(
        load_study_trips(spark, data_dir), _LEAKAGE_COLUMNS, "earnings"
    )
    return measured.withColumnRenamed("row_count", "trip_count")


FARE_LEAKAGE_CHECK_SQL = f"WITH {sql.TRIPS_CTE}" + " UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS trip_count,
       CASE WHEN min({name}) < max({name}) AND min(earnings) < max(earnings)
            THEN corr({name}, earnings) END AS correlation
FROM valid WHERE isfinite(CAST({name} AS DOUBLE))""" for name in _LEAKAGE_COLUMNS)
