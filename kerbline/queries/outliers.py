"""Queries for quartiles, outlier bounds and the impact of outlier removal."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis.places import summarise_trimming_impact
from kerbline.functions.constants import create_literal_df
from kerbline.operators import outliers
from kerbline.operators.cleaning import TRIP_COLUMNS, TRIP_MEASURES, drop_unused_columns
from kerbline.operators.outliers import EXACT_RANK_ERROR
from kerbline.operators.profiling import profile_quartiles
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import raw_trips, load_study_trips
from kerbline.sources.reports import save_report
from kerbline.sources.results import scratch_results

_TRIMMED_TRIP = (*TRIP_COLUMNS, "earnings", "earnings_per_hour")
_STEP_REPORT = (
    "step_no int, column_name string, rows_in bigint, q1 double, q3 double, "
    "lower_fence double, upper_fence double, rows_out bigint"
)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles (1% rank error) of the raw trip measures in a single pass."""
    return profile_quartiles(raw_trips(spark, data_dir), TRIP_MEASURES)


def iqr_filter(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Keep raw trips with pay inside IQR bounds scaled by row count, and report the bounds."""
    trips_df = drop_unused_columns(raw_trips(spark, data_dir))
    bounds = outliers.fit_bounds(trips_df, "driver_pay", EXACT_RANK_ERROR)
    save_report(spark, report_folder, {bounds.column_name: bounds.figures()})
    return trips_df.filter(bounds.admits())


IQR_FILTER_SQL = f"""
WITH fence AS (
    SELECT quantile_disc({sql.finite("driver_pay")}, 0.25) AS q1,
           quantile_disc({sql.finite("driver_pay")}, 0.75) AS q3,
           (sqrt(ln(nullif(count(*), 0))) - 0.5) * (q3 - q1) AS reach
    FROM raw_trips)
SELECT {sql.TRIP_COLUMNS} FROM raw_trips
WHERE driver_pay BETWEEN (SELECT greatest(q1 - reach, 0) FROM fence)
                     AND (SELECT q3 + reach FROM fence)"""


def trim_outliers(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Remove outliers from valid trips on six measures in sequence and report per-step metrics."""
    trips_df = load_study_trips(spark, data_dir).select(*_TRIMMED_TRIP)
    outlier_filter = outliers.fit_outlier_filter(trips_df, rank_error=EXACT_RANK_ERROR)
    save_report(spark, report_folder, outlier_filter.figures())
    return outlier_filter.apply(trips_df)


TRIM_OUTLIERS_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.trim_steps("valid")}
SELECT {sql.TRIP_COLUMNS}, earnings, earnings_per_hour FROM trimmed"""


def trim_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers using quartiles with 1% rank error, save the trips, return step metrics."""
    trips_df = load_study_trips(spark, data_dir).select(*_TRIMMED_TRIP)
    outlier_filter = outliers.fit_outlier_filter(trips_df)
    scratch_results(spark, "trim").save("trimmed_trips", outlier_filter.apply(trips_df))
    return create_literal_df(spark, outlier_filter.steps(), _STEP_REPORT)


def outlier_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips that the scaled and standard 1.5 * IQR rules would remove, per measure."""
    return outliers.compare_outlier_rules(
        load_study_trips(spark, data_dir), rank_error=EXACT_RANK_ERROR
    )


_MULTIPLIERS = {"textbook": "1.5e0", "scaled": "sqrt(ln(nullif(count(*), 0))) - 0.5"}
OUTLIER_RULE_COMPARISON_SQL = f"WITH {sql.TRIPS_CTE}" + " UNION ALL".join(
    f"""
SELECT '{measure}' AS column_name, '{rule}' AS rule_name, multiplier, lower_fence, upper_fence,
       (SELECT count(*) FROM valid WHERE {measure} < lower_fence) AS rows_below,
       (SELECT count(*) FROM valid WHERE {measure} > upper_fence) AS rows_above
FROM (SELECT quantile_disc({measure}, 0.25) AS q1, quantile_disc({measure}, 0.75) AS q3,
             {multiplier} AS multiplier, multiplier * (q3 - q1) AS reach,
             CASE WHEN q1 < reach THEN 0 ELSE q1 - reach END AS lower_fence,
             q3 + reach AS upper_fence
      FROM valid)"""
    for measure in sql.MEASURES
    for rule, multiplier in _MULTIPLIERS.items()
)


def outlier_loss_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outlier removal per zone to check for bias against zones with long trips."""
    trips_df = load_study_trips(spark, data_dir)
    return summarise_trimming_impact(
        trips_df, outliers.fit_outlier_filter(trips_df, rank_error=EXACT_RANK_ERROR)
    )


OUTLIER_LOSS_BY_ZONE_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.trim_steps("valid")}
SELECT pulocationid, b.n AS valid_trips, coalesce(a.n, 0) AS kept_trips,
       kept_trips / valid_trips AS kept_share,
       b.mean AS avg_earnings_before, a.mean AS avg_earnings_after
FROM (SELECT pulocationid, count(*) AS n, avg(earnings) AS mean FROM valid GROUP BY 1) b
LEFT JOIN (SELECT pulocationid, count(*) AS n, avg(earnings) AS mean FROM trimmed GROUP BY 1) a
    USING (pulocationid)"""
