"""Queries that run end-to-end jobs in a new directory and read back the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.cleaning import filter_valid_trips
from kerbline.operators.outliers import DEFAULT_RANK_ERROR, EXACT_RANK_ERROR
from kerbline.plans import modelling, stages
from kerbline.plans.analyse import analyse, summarise_outputs
from kerbline.plans.increments import IncrementalTripStore
from kerbline.plans.preprocess import preprocess, decode_one_hot_vectors
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import raw_trips
from kerbline.schemas import HOURLY_WEATHER
from kerbline.sources.curated import CuratedTable
from kerbline.sources.folder import DataFolder
from kerbline.sources.results import scratch_results
from kerbline.sources.storage import new_scratch_path, temporary_folder
from kerbline.study import DEFAULT_STUDY

_CURATED = f"""{sql.TRIPS_CTE}, {sql.WEATHER_CTE}, {sql.trim_steps("valid")},
curated AS (SELECT * FROM trimmed LEFT JOIN weather ON datetime = pickup_hour)"""


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess with exact quartiles and return curated rows with vectors decoded to indexes."""
    return _build_curated_rows(spark, data_dir, EXACT_RANK_ERROR)


CURATE_TRIPS_SQL = f"""
WITH {_CURATED}
SELECT hvfhs_license_num, CAST(pulocationid AS INT) AS pulocationid, trip_miles,
       s.rank AS license_index, day_of_week, hour_of_day, month, d.rank AS day_index,
       h.rank AS hour_index, z.rank AS pulocation_index,
       {sql.z_score("trip_miles", "trip_miles", "after_driver_pay")} AS trip_miles_standardised,
       {sql.z_score("trip_time", "trip_time", "after_driver_pay")} AS trip_time_standardised,
       earnings_per_hour, earnings, feelslike,
       {sql.z_score("feelslike", "feelslike", "weather")} AS feelslike_standardised,
       {sql.z_score("precip", "precip", "weather")} AS precip_standardised,
       p.rank AS preciptype_index, {sql.IS_HOLIDAY} AS is_public_holiday
FROM curated {sql.join_trip_levels("scoped")}
LEFT JOIN {sql.levels("preciptype", "weather")} p ON p.level = preciptype"""


def curate_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``curate_trips``, but with the job's default approximate quartiles (1% rank error)."""
    return _build_curated_rows(spark, data_dir, DEFAULT_RANK_ERROR)


def analyse_curated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing and analysis, and return the main metric for each item in each chart."""
    with temporary_folder(spark, "curated") as folder:
        table = _build_curated_table(spark, data_dir, folder)
        outputs = analyse(
            table, scratch_results(spark, "analysis"), DataFolder(spark, data_dir)
        )
    return summarise_outputs(outputs)


ANALYSE_CURATED_TRIPS_SQL = f"""
WITH {_CURATED}
SELECT 'zone_earnings' AS chart, CAST(pulocationid AS VARCHAR) AS item, count(*) AS trip_count,
       ln(1 + avg(earnings_per_hour)) AS measure
FROM curated GROUP BY 2
UNION ALL
SELECT 'zone_demand', CAST(pulocationid AS VARCHAR), count(*), count(*) FROM curated GROUP BY 2
UNION ALL
SELECT 'service_median', {sql.SERVICE_NAME}, count(*), median(ln(1 + earnings_per_hour))
FROM curated GROUP BY 2
UNION ALL
SELECT 'hour_weekday', hour_of_day || ':' || day_of_week, count(*), avg(earnings_per_hour)
FROM curated GROUP BY 2"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing and modelling, and return the linear and lasso models' holdout metrics."""
    with temporary_folder(spark, "curated") as folder:
        table = _build_curated_table(spark, data_dir, folder)
        return modelling.compare_models(table, scratch_results(spark, "models")).drop(
            "objective"
        )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing alone, resume with all stages, and return each output's row count."""
    folder = new_scratch_path(spark, "stages")
    stages.run_stages(
        spark, data_dir, folder, ["preprocess"], rank_error=EXACT_RANK_ERROR
    )
    stages.run_stages(spark, data_dir, folder, rank_error=EXACT_RANK_ERROR)
    return stages.count_output_rows(spark, folder)


RUN_ALL_STAGES_SQL = f"""
WITH {_CURATED}
SELECT 'curated' AS output_name, count(*) AS row_count FROM curated
UNION ALL
SELECT unnest(['earnings_map', 'demand_map']), count(DISTINCT locationid)
FROM zone_lookup JOIN zone_shapes USING (locationid)
UNION ALL SELECT 'service_box', count(DISTINCT hvfhs_license_num) FROM curated
UNION ALL SELECT 'hourly_chart', count(DISTINCT hour_of_day) FROM curated
UNION ALL
SELECT unnest(['linear_predictions', 'lasso_predictions', 'actuals']), count(feelslike + precip)
FROM curated WHERE month = 11"""


def saved_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing and modelling, and return saved row and null counts and outlier bounds."""
    with temporary_folder(spark, "stages") as folder:
        stages.run_stages(
            spark,
            data_dir,
            folder,
            ["preprocess", "model"],
            rank_error=EXACT_RANK_ERROR,
        )
        report_df = stages.read_run_report(spark, folder)
    is_detail = F.col("measure").isin("columns", "rows_in", "share_kept")
    return report_df.filter(~is_detail & ~F.col("subject").startswith("after_"))


_COUNTED = {
    **{
        name: name
        for name in ("raw_trips", "hourly_weather", "public_holidays", "valid")
    },
    "survivors": "trimmed",
    "curated": "curated",
    "train": "curated WHERE month < 11 AND feelslike + precip IS NOT NULL",
    "test": "curated WHERE month = 11 AND feelslike + precip IS NOT NULL",
    "left_out": "curated WHERE feelslike + precip IS NULL",
}
_FIGURES = [
    *(
        f"SELECT '{subject}', 'rows', count(*) FROM {source}"
        for subject, source in _COUNTED.items()
    ),
    *(
        f"SELECT '{name}', 'nulls', count(*) - count({name}) FROM hourly_weather"
        for name in HOURLY_WEATHER.names
    ),
    *(
        f"""SELECT '{name}', unnest(['q1', 'q3', 'lower_fence', 'upper_fence', 'rows_removed']),
                   unnest([q1, q3, if(q1 IS NULL, NULL, low), high,
                           (SELECT count(*) FROM {source}) - (SELECT count(*) FROM after_{name})])
            FROM {name}_fence"""
        for name, source in zip(
            sql.MEASURES, ["valid", *(f"after_{m}" for m in sql.MEASURES)]
        )
    ),
]
SAVED_RUN_REPORT_SQL = f"""
WITH {_CURATED}
SELECT * FROM ({" UNION ALL ".join(_FIGURES)}) report (subject, measure, figure)"""


def append_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a store on May to October, append November without refitting, return all rows."""
    history = DEFAULT_STUDY.training
    new_month = DEFAULT_STUDY.holdout
    store = IncrementalTripStore(spark, new_scratch_path(spark, "growing-store"))
    store.start(
        filter_valid_trips(raw_trips(spark, data_dir, history)),
        history,
        EXACT_RANK_ERROR,
    )
    store.append(filter_valid_trips(raw_trips(spark, data_dir, new_month)), new_month)
    return store.read().drop("year")


APPEND_NEW_MONTH_SQL = f"""
WITH {sql.TRIPS_CTE}, history AS (SELECT * FROM valid WHERE month < 11), {sql.trim_steps("history")}
SELECT hvfhs_license_num, pickup_datetime, pulocationid, month,
       {sql.z_score("trip_miles", "trip_miles", "trimmed")} AS trip_miles_standardised,
       rank AS pulocation_index, earnings, earnings_per_hour
FROM valid LEFT JOIN {sql.levels("pulocationid", "trimmed")} ON level = pulocationid
WHERE {sql.WITHIN_ALL_BOUNDS}"""


def _build_curated_rows(
    spark: SparkSession, data_dir: str, rank_error: float
) -> DataFrame:
    table = _build_curated_table(
        spark, data_dir, new_scratch_path(spark, "curated"), rank_error
    )
    return decode_one_hot_vectors(table.read())


def _build_curated_table(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    rank_error: float = EXACT_RANK_ERROR,
) -> CuratedTable:
    table = CuratedTable(spark, folder)
    preprocess(DataFolder(spark, data_dir), table, rank_error=rank_error)
    return table
