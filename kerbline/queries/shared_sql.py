"""DuckDB expressions and common table expressions shared by the ``*_SQL`` statements."""


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def round_to_cents(amount: str) -> str:
    """Round to cents via a string cast, as DuckDB would round the binary value of 1.005 down."""
    decimal_expr = f"TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL(38, 20))"
    return f"coalesce(CAST(round({decimal_expr}, 2) AS DOUBLE), {finite(amount)})"


def in_period(timestamp: str) -> str:
    return f"({timestamp} >= TIMESTAMP '2023-05-01' AND {timestamp} < TIMESTAMP '2023-12-01')"


def z_score(value: str, column: str, table: str) -> str:
    stddev_query = f"SELECT stddev_samp({column}) FROM {table} HAVING min({column}) < max({column})"
    return f"({value} - (SELECT avg({column}) FROM {table})) / ({stddev_query})"


def levels(column: str, table: str) -> str:
    """Build a subquery of each ``level``, its frequency ``rank`` and the one-hot ``width``."""
    return f"""(
    SELECT {column} AS level, count(*) AS n, CAST(count(*) OVER () - 1 AS INT) AS width,
           CAST(row_number() OVER (ORDER BY count(*) DESC, CAST({column} AS VARCHAR)) - 1 AS INT)
               AS rank
    FROM {table} GROUP BY {column})"""


def join_trip_levels(table: str) -> str:
    """Build joins to the service (``s``), weekday (``d``), hour (``h``) and zone (``z``) levels."""
    columns_by_alias = {
        "s": "hvfhs_license_num",
        "d": "day_of_week",
        "h": "hour_of_day",
        "z": "pulocationid",
    }
    return "".join(
        f"\nJOIN {levels(column, table)} {alias} ON {alias}.level = {column}"
        for alias, column in columns_by_alias.items()
    )


def trim_steps(source: str) -> str:
    """Chain CTEs of outlier bounds (``<measure>_fence``) and kept rows (``after_<measure>``)."""
    ctes = []
    for measure in MEASURES:
        ctes.append(
            f"""
{measure}_fence AS MATERIALIZED (
    SELECT quantile_disc({measure}, 0.25) AS q1, quantile_disc({measure}, 0.75) AS q3,
           (sqrt(ln(nullif(count(*), 0))) - 0.5) * (q3 - q1) AS reach,
           greatest(q1 - reach, 0) AS low, q3 + reach AS high
    FROM {source}),
after_{measure} AS MATERIALIZED (SELECT * FROM {source} WHERE {within_fence(measure)})"""
        )
        source = f"after_{measure}"
    return ",".join(ctes) + f",\ntrimmed AS (SELECT * FROM {source})"


def within_fence(measure: str) -> str:
    low, high = (f"(SELECT {bound} FROM {measure}_fence)" for bound in ("low", "high"))
    return f"{measure} BETWEEN {low} AND {high}"


MEASURES = (
    "trip_miles",
    "trip_time",
    "tips",
    "driver_pay",
    "earnings",
    "earnings_per_hour",
)
WITHIN_ALL_BOUNDS = " AND ".join(map(within_fence, MEASURES))

TRIP_COLUMNS = "hvfhs_license_num, pickup_datetime, pulocationid, trip_miles, trip_time, tips, driver_pay"

RULES = {
    "service": "hvfhs_license_num IN ('HV0003', 'HV0005')",
    "period": in_period("pickup_datetime"),
    "zone": "pulocationid BETWEEN 1 AND 263",
    "miles": "trip_miles > 0.15 AND isfinite(trip_miles)",
    "time": "trip_time > 60",
    "tips": "tips >= 0 AND isfinite(tips)",
    "pay": "driver_pay > 3 AND isfinite(driver_pay)",
}
IN_SCOPE = " AND ".join(RULES[name] for name in ("service", "period", "zone"))
IS_PLAUSIBLE = " AND ".join(RULES[name] for name in ("miles", "time", "tips", "pay"))
IS_VALID = f"{IN_SCOPE} AND {IS_PLAUSIBLE}"

SERVICE_NAME = (
    "CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' END"
)
# Sum in whole cents so that equal means produce identical doubles.
MEAN_HOURLY_EARNINGS = "avg(round(earnings_per_hour * 100)) / 100"

# CTEs for all rows with derived columns (trips), in-scope rows (scoped) and valid rows (valid).
TRIPS_CTE = f"""
trips AS (
    SELECT *, {round_to_cents("driver_pay + tips")} AS earnings,
           {round_to_cents("(driver_pay + tips) / (nullif(trip_time, 0) / 3600)")} AS earnings_per_hour,
           CAST(dayofweek(pickup_datetime) + 1 AS INT) AS day_of_week,
           CAST(hour(pickup_datetime) AS INT) AS hour_of_day,
           CAST(month(pickup_datetime) AS INT) AS month,
           date_trunc('hour', pickup_datetime) AS pickup_hour,
           CAST(pickup_datetime AS DATE) AS pickup_date
    FROM raw_trips),
scoped AS (SELECT * FROM trips WHERE {IN_SCOPE}),
valid AS (SELECT * FROM scoped WHERE {IS_PLAUSIBLE})"""

WEATHER_CTE = f"""
weather AS (
    SELECT datetime, {finite("feelslike")} AS feelslike, {finite("precip")} AS precip,
           coalesce(preciptype, 'None') AS preciptype
    FROM hourly_weather WHERE {in_period("datetime")})"""

IS_HOLIDAY = """CAST(pickup_date IN (
    SELECT holiday_date FROM public_holidays WHERE holiday_date IS NOT NULL) AS INT)"""

ZONE_SUMMARY_CTE = f"""
zone_summary AS (
    SELECT pulocationid, count(*) AS trip_count, {MEAN_HOURLY_EARNINGS} AS avg_earnings_per_hour,
           ln(1 + avg_earnings_per_hour) AS log_avg_earnings_per_hour
    FROM valid GROUP BY pulocationid)"""
