"""Earnings models, trained on May to October and evaluated on November.

They use valid trips with complete weather data, without outlier removal.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis.places import with_borough
from kerbline.models import scoring, studies
from kerbline.models.design import EARNINGS_DESIGN
from kerbline.models.linear import ELASTIC_NET, LASSO, RIDGE, fit
from kerbline.models.mllib import evaluate_vector_model
from kerbline.models.moments import measure
from kerbline.models.split import TrainTestSplit, read_split, split_by_pickup
from kerbline.plans import modelling
from kerbline.plans.forecast import ZoneHourForecast
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import load_feature_vectors, model_rows, load_study_trips
from kerbline.sources.folder import DataFolder
from kerbline.sources.results import scratch_results
from kerbline.sources.storage import new_scratch_path
from kerbline.study import DEFAULT_STUDY, Period

_FIT_AND_ERROR = ("train_rows", "test_rows", "train_rmse", "rmse", "r2")


def distance_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear regression of earnings on distance as a baseline for the other models."""
    return studies.evaluate_linear_baseline(
        load_study_trips(spark, data_dir), "trip_miles", "earnings"
    )


DISTANCE_BASELINE_METRICS_SQL = f"""
WITH {sql.TRIPS_CTE},
line AS (
    SELECT regr_intercept(earnings, trip_miles) AS intercept,
           regr_slope(earnings, trip_miles) AS slope
    FROM valid WHERE month < 11 HAVING min(trip_miles) < max(trip_miles)),
sets AS (
    SELECT unnest(['train', 'test']) AS split_name, (SELECT intercept FROM line) AS intercept,
           (SELECT slope FROM line) AS slope)
SELECT split_name, count(earnings) AS trip_count, intercept, slope,
       sqrt(avg(pow(earnings - intercept - slope * trip_miles, 2))) AS rmse,
       CASE WHEN min(earnings) < max(earnings) THEN 1 - rmse * rmse / var_pop(earnings) END AS r2
FROM sets LEFT JOIN valid ON split_name = if(month < 11, 'train', 'test')
GROUP BY split_name, intercept, slope"""


def fit_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model of trip earnings and return each term's training mean and coefficient."""
    return fit(
        measure(_load_train_test_split(spark, data_dir).train, EARNINGS_DESIGN)
    ).terms(spark)


def fit_lasso_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso at regularisation strength 1. Dropped terms have a coefficient of exactly 0."""
    return fit(
        measure(_load_train_test_split(spark, data_dir).train, EARNINGS_DESIGN), LASSO
    ).terms(spark)


def fit_ridge_and_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective and holdout metrics for ridge and elastic net (equal L1/L2 mix)."""
    penalties = {"ridge": RIDGE, "elastic_net": ELASTIC_NET}
    metrics_df = studies.compare_penalties(
        _load_train_test_split(spark, data_dir), penalties
    )
    return metrics_df.select(
        "model", "train_rows", "test_rows", "objective", "rmse", "r2"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for MLlib's OLS estimator on the assembled feature vectors."""
    return evaluate_vector_model(split_by_pickup(load_feature_vectors(spark, data_dir)))


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the linear and lasso predictions for every holdout trip."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    models = studies.fit_penalised_models(train_df, modelling.COMPARED_PENALTIES)
    trip_cols = ("hvfhs_license_num", "pickup_datetime", "pulocationid", "trip_miles")
    return modelling.write_holdout(
        test_df, models, scratch_results(spark, "holdout"), keep=trip_cols
    )


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected features and holdout metrics as lasso regularisation decreases."""
    metrics_df = studies.evaluate_lasso_path(_load_train_test_split(spark, data_dir))
    return metrics_df.select(
        "step_no", "strength", "objective", "kept_features", "rmse", "r2"
    )


def rolling_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each month with a model trained on earlier months, to check accuracy over time."""
    metrics_df = studies.run_backtest(
        model_rows(spark, data_dir), DEFAULT_STUDY.period.months
    )
    return metrics_df.withColumnRenamed("month", "test_month").select(
        "test_month", *_FIT_AND_ERROR
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model with each of the nine features removed in turn."""
    metrics_df = studies.run_ablation(_load_train_test_split(spark, data_dir))
    return metrics_df.select("left_out", "test_rows", "train_rmse", "rmse", "r2")


def holdout_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's holdout error for each level of each categorical feature."""
    return studies.summarise_errors_by_level(
        studies.holdout_predictions(_load_train_test_split(spark, data_dir))
    )


def hourly_earnings_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model hourly earnings and return actual and predicted holdout means per zone and hour."""
    design = replace(EARNINGS_DESIGN, label="earnings_per_hour")
    predictions_df = studies.holdout_predictions(
        _load_train_test_split(spark, data_dir), design
    )
    by_zone_hour = predictions_df.groupBy("pulocationid", "hour_of_day")
    return by_zone_hour.agg(*scoring.actual_and_predicted_aggs(design.label))


def regime_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate separate models for the commuter peak, the late-evening peak and off-peak hours."""
    splits = (
        df.withColumn("regime", studies.peak_period())
        for df in _load_train_test_split(spark, data_dir)
    )
    metrics_df = studies.evaluate_segment_models(TrainTestSplit(*splits), "regime")
    return metrics_df.select("regime", *_FIT_AND_ERROR)


def borough_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate one model per borough to capture local effects that a global model averages out."""
    lookup_df = DataFolder(spark, data_dir).zone_lookup()
    splits = (
        with_borough(df, lookup_df) for df in _load_train_test_split(spark, data_dir)
    )
    metrics_df = studies.evaluate_segment_models(TrainTestSplit(*splits), "borough")
    return metrics_df.select("borough", *_FIT_AND_ERROR)


def boosted_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees with the linear model to estimate error due to feature interactions."""
    return modelling.benchmark_trees(
        _load_train_test_split(spark, data_dir), scratch_results(spark, "trees")
    )


def forecast_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all study months and forecast December's hourly earnings per zone and hour."""
    inputs = DataFolder(spark, data_dir)
    study_end = DEFAULT_STUDY.period.end
    forecast = ZoneHourForecast(spark, new_scratch_path(spark, "forecast"))
    forecast.train(model_rows(spark, data_dir))
    forecast_period = Period.of_month(study_end.year, study_end.month)
    return forecast.estimate(inputs.weather(), inputs.holidays(), forecast_period)


def _load_train_test_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return read_split(partial(model_rows, spark, data_dir))
