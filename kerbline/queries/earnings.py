"""Queries that analyse hourly earnings by location, time and service across all valid trips."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis import places, services, summaries
from kerbline.operators.derive import with_log_scale, with_service_name
from kerbline.operators.outliers import DEFAULT_RANK_ERROR
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import load_study_trips
from kerbline.sources.folder import DataFolder


def zone_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean hourly earnings per pickup zone."""
    return summaries.summarise_by_zone(load_study_trips(spark, data_dir))


ZONE_EARNINGS_SQL = (
    f"WITH {sql.TRIPS_CTE}, {sql.ZONE_SUMMARY_CTE} SELECT * FROM zone_summary"
)


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by mean hourly earnings."""
    lookup = DataFolder(spark, data_dir).zone_lookup()
    return places.get_top_earning_zones(load_study_trips(spark, data_dir), lookup)


TOP_ZONES_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.ZONE_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_earnings_per_hour DESC, pulocationid) AS INT)
           AS zone_rank,
       pulocationid, zone_name, trip_count, avg_earnings_per_hour
FROM zone_summary LEFT JOIN zone_lookup ON locationid = pulocationid QUALIFY zone_rank <= 3"""


def best_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by mean hourly earnings for each weekday and hour."""
    lookup = DataFolder(spark, data_dir).zone_lookup()
    return places.get_top_earning_zones(
        load_study_trips(spark, data_dir), lookup, "day_of_week", "hour_of_day"
    )


BEST_ZONES_BY_HOUR_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT day_of_week, hour_of_day,
       CAST(row_number() OVER (PARTITION BY day_of_week, hour_of_day
                               ORDER BY {sql.MEAN_HOURLY_EARNINGS} DESC, pulocationid) AS INT) AS zone_rank,
       pulocationid, zone_name, count(*) AS trip_count, {sql.MEAN_HOURLY_EARNINGS} AS avg_earnings_per_hour
FROM valid LEFT JOIN zone_lookup ON locationid = pulocationid
GROUP BY day_of_week, hour_of_day, pulocationid, zone_name QUALIFY zone_rank <= 3"""


def borough_airport_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport and non-airport pickups in each borough."""
    lookup = DataFolder(spark, data_dir).zone_lookup()
    return places.summarise_by_borough_and_airport(
        load_study_trips(spark, data_dir), lookup
    )


BOROUGH_AIRPORT_EARNINGS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT coalesce(borough, 'Unknown') AS borough,
       coalesce(service_zone = 'Airport', false) AS is_airport, count(*) AS trip_count,
       count(*) / (SELECT count(*) FROM valid) AS trip_share, sum(earnings) AS total_earnings,
       avg(trip_miles) AS avg_trip_miles, avg(earnings_per_hour) AS avg_earnings_per_hour
FROM valid LEFT JOIN zone_lookup ON locationid = pulocationid GROUP BY 1, 2"""


def monthly_zone_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly trip count, earnings and rank, with month-over-month ratios."""
    return places.compute_monthly_trends(load_study_trips(spark, data_dir)).drop("year")


MONTHLY_ZONE_TRENDS_SQL = f"""
WITH {sql.TRIPS_CTE},
months AS (
    SELECT pulocationid, month, count(*) AS trip_count, {sql.MEAN_HOURLY_EARNINGS} AS avg_earnings_per_hour
    FROM valid GROUP BY 1, 2)
SELECT m.*,
       CAST(row_number() OVER (PARTITION BY m.month
                               ORDER BY m.avg_earnings_per_hour DESC, m.pulocationid) AS INT)
           AS zone_rank,
       m.trip_count / p.trip_count AS demand_ratio,
       m.avg_earnings_per_hour / nullif(p.avg_earnings_per_hour, 0) AS earnings_ratio
FROM months m LEFT JOIN months p ON p.pulocationid = m.pulocationid AND p.month = m.month - 1"""


def net_zone_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by hourly earnings before and after adjusting for unpaid return time."""
    return places.compute_return_adjusted_earnings(load_study_trips(spark, data_dir))


NET_ZONE_EARNINGS_SQL = f"""
WITH {sql.TRIPS_CTE},
routes AS (
    SELECT pulocationid AS origin, dolocationid AS goal, avg(trip_time) AS usual_time
    FROM valid GROUP BY 1, 2),
zones AS (
    SELECT pulocationid, count(*) AS trip_count,
           avg((driver_pay + tips) * 3600 / trip_time) AS gross_per_hour,
           avg((driver_pay + tips) * 3600 / (trip_time + CASE WHEN dolocationid = pulocationid
               THEN 0 ELSE coalesce(usual_time, trip_time) END)) AS net_per_hour
    FROM valid LEFT JOIN routes ON origin = dolocationid AND goal = pulocationid GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY gross_per_hour DESC, pulocationid) AS INT) AS gross_rank,
       CAST(row_number() OVER (ORDER BY net_per_hour DESC, pulocationid) AS INT) AS net_rank
FROM zones"""


def hour_weekday_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean hourly earnings by hour of day and weekday."""
    return summaries.summarise_by_hour_and_weekday(load_study_trips(spark, data_dir))


HOUR_WEEKDAY_EARNINGS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT hour_of_day, day_of_week, count(*) AS trip_count,
       avg(earnings_per_hour) AS avg_earnings_per_hour
FROM valid GROUP BY 1, 2"""


def hour_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean hourly earnings for the hourly chart: one row per hour, one column per weekday."""
    return summaries.pivot_weekdays(hour_weekday_earnings(spark, data_dir))


_WEEKDAY_MEANS = ", ".join(
    f"avg(earnings_per_hour) FILTER (lower(dayname(pickup_datetime)) = '{day}') AS {day}"
    for day in summaries.WEEKDAYS
)
HOUR_WEEKDAY_PIVOT_SQL = f"""
WITH {sql.TRIPS_CTE} SELECT hour_of_day, {_WEEKDAY_MEANS} FROM valid GROUP BY 1"""

_BOXED_TRIPS = f"""
logs AS (
    SELECT *, {sql.SERVICE_NAME} AS service_name, ln(1 + earnings_per_hour) AS y FROM valid),
boxed AS (
    SELECT *, CASE WHEN y < q1 - 1.5 * (q3 - q1) THEN 'low'
                   WHEN y > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM logs JOIN (
        SELECT service_name, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
               quantile_cont(y, 0.75) AS q3
        FROM logs GROUP BY 1) USING (service_name))"""


def label_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's service name and log hourly earnings, the input to the box plot."""
    trips = with_log_scale(
        with_service_name(load_study_trips(spark, data_dir)), "earnings_per_hour"
    )
    return trips.select("service_name", "earnings_per_hour", "log_earnings_per_hour")


LABEL_SERVICES_SQL = f"""
WITH {sql.TRIPS_CTE}, {_BOXED_TRIPS}
SELECT service_name, earnings_per_hour, y AS log_earnings_per_hour FROM logs"""


def service_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log hourly earnings per service, using exact quartiles."""
    return services.compute_box_plot_stats(load_study_trips(spark, data_dir))


SERVICE_BOX_STATS_SQL = f"""
WITH {sql.TRIPS_CTE}, {_BOXED_TRIPS}
SELECT service_name, count(*) AS trip_count, q1, median, q3,
       least(min(y) FILTER (side IS DISTINCT FROM 'low'), q1) AS whisker_low,
       greatest(max(y) FILTER (side IS DISTINCT FROM 'high'), q3) AS whisker_high,
       count(*) FILTER (side = 'low') AS outliers_low,
       count(*) FILTER (side = 'high') AS outliers_high
FROM boxed GROUP BY service_name, q1, median, q3"""


def service_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per service, using approximate quartiles with 1% rank error."""
    return services.compute_box_plot_stats(
        load_study_trips(spark, data_dir), rank_error=DEFAULT_RANK_ERROR
    )


def service_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier trips that fall outside the box plot whiskers."""
    return services.find_box_plot_outliers(load_study_trips(spark, data_dir)).select(
        "service_name",
        "pickup_datetime",
        "pulocationid",
        "earnings_per_hour",
        "log_earnings_per_hour",
        "side",
    )


SERVICE_BOX_OUTLIERS_SQL = f"""
WITH {sql.TRIPS_CTE}, {_BOXED_TRIPS}
SELECT service_name, pickup_datetime, pulocationid, earnings_per_hour, y AS log_earnings_per_hour,
       side
FROM boxed WHERE side IS NOT NULL"""


def service_gap_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the services' median and 10th percentile hourly earnings in each zone."""
    return services.compare_services_by_zone(load_study_trips(spark, data_dir))


SERVICE_GAP_BY_ZONE_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT pulocationid, count(uber) AS uber_trips, count(lyft) AS lyft_trips,
       quantile_cont(uber, 0.1) AS uber_p10, quantile_cont(lyft, 0.1) AS lyft_p10,
       median(uber) AS uber_median, median(lyft) AS lyft_median,
       uber_median / nullif(lyft_median, 0) AS median_ratio
FROM (SELECT pulocationid, if(hvfhs_license_num = 'HV0003', earnings_per_hour, NULL) AS uber,
             if(hvfhs_license_num = 'HV0005', earnings_per_hour, NULL) AS lyft
      FROM valid)
GROUP BY 1"""
