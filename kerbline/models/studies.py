"""Model comparisons. Each scans the training data once and the evaluation data once."""

from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.constants import create_literal_df
from kerbline.functions.logic import first_match
from kerbline.functions.numbers import finite_or_null, has_multiple_values
from kerbline.models import scoring
from kerbline.models.design import EARNINGS_DESIGN, Design
from kerbline.models.linear import LinearModel, Penalty, fit
from kerbline.models.moments import Moments, measure, compute_segment_moments
from kerbline.models.split import TrainTestSplit
from kerbline.study import DEFAULT_STUDY, Month, Study, in_months, month_key

LASSO_STRENGTHS = (3.0, 1.0, 0.3, 0.1, 0.03, 0.01)
# Pickup hour ranges of the two daily peaks in hourly earnings.
PEAK_HOURS = {"commuter": (5, 7), "nightlife": (22, 23)}

_FIT_SCHEMA = "train_rows bigint, train_rmse double, objective double, intercept double, kept_features int"


def peak_period() -> Column:
    """Return the name of the peak period containing ``hour``, or ``other``."""
    conditions = {
        name: F.col("hour").between(*hours) for name, hours in PEAK_HOURS.items()
    }
    return first_match(conditions, otherwise="other")


def build_scorecard(
    models: Mapping[Hashable, LinearModel],
    scored_df: DataFrame,
    key_col: str,
    label: str,
) -> DataFrame:
    """Return training metrics, ``test_rows``, ``rmse`` and ``r2`` per model, even if unscored."""
    train_metrics_df = create_literal_df(
        scored_df.sparkSession,
        [{key_col: name, **model.figures()} for name, model in models.items()],
        f"{key_col} {dict(scored_df.dtypes)[key_col]}, {_FIT_SCHEMA}",
    )
    test_metrics_df = scored_df.groupBy(key_col).agg(
        F.count("*").alias("test_rows"), scoring.rmse(label), scoring.r2(label)
    )
    return train_metrics_df.join(test_metrics_df, key_col, "left").fillna(
        {"test_rows": 0}
    )


def fit_penalised_models(
    train_df: DataFrame,
    penalties: Mapping[Hashable, Penalty],
    design: Design = EARNINGS_DESIGN,
) -> dict[Hashable, LinearModel]:
    """Fit one model per penalty in a single pass over the training data."""
    moments = measure(train_df, design)
    return {name: fit(moments, penalty) for name, penalty in penalties.items()}


def compare_penalties(
    split: TrainTestSplit,
    penalties: Mapping[Hashable, Penalty],
    design: Design = EARNINGS_DESIGN,
) -> DataFrame:
    """Return a scorecard with one ``model`` per penalty, evaluated on all test rows."""
    models = fit_penalised_models(split.train, penalties, design)
    return build_scorecard(
        models,
        scoring.predict_with_each_model(split.test, models),
        "model",
        design.label,
    )


def evaluate_lasso_path(
    split: TrainTestSplit,
    strengths: Sequence[float] = LASSO_STRENGTHS,
    design: Design = EARNINGS_DESIGN,
) -> DataFrame:
    """Return a scorecard with one lasso model per ``strength``, numbered by a 1-based ``step_no``."""
    penalties = {
        step: Penalty(strength, l1_share=1.0)
        for step, strength in enumerate(strengths, start=1)
    }
    scorecard_df = compare_penalties(split, penalties, design).withColumnRenamed(
        "model", "step_no"
    )
    return scorecard_df.withColumn(
        "strength", F.element_at(F.lit(list(strengths)), F.col("step_no"))
    )


def run_ablation(split: TrainTestSplit, design: Design = EARNINGS_DESIGN) -> DataFrame:
    """Evaluate the full model (``none``) and one model per ``left_out`` feature on the same rows."""
    moments = measure(split.train, design)
    models = {"none": fit(moments)}
    models |= {name: fit(moments, without=[name]) for name in design.features}
    scored_df = scoring.predict_with_each_model(split.test, models, seen_only=True)
    return build_scorecard(models, scored_df, "model", design.label).withColumnRenamed(
        "model", "left_out"
    )


def run_backtest(
    df: DataFrame, months: Sequence[Month], design: Design = EARNINGS_DESIGN
) -> DataFrame:
    """Run an expanding-window backtest, scoring each ``year`` and ``month`` after the first."""
    keys = [month.key for month in months]
    moments_by_month = compute_segment_moments(
        df.filter(in_months(months[:-1])), design, month_key()
    )
    cumulative_moments = accumulate(
        moments_by_month.get(key, Moments(design)) for key in keys
    )
    models = {
        key: fit(train_moments)
        for key, train_moments in zip(keys[1:], cumulative_moments)
    }
    keyed_df = df.withColumn("month_key", month_key())
    scored_df = scoring.predict_by_segment(
        keyed_df, models, "month_key", seen_only=True
    )
    key = F.col("month_key")
    date_parts = {"year": (key / 100).cast("int"), "month": key % 100}
    return (
        build_scorecard(models, scored_df, "month_key", design.label)
        .withColumns(date_parts)
        .drop(key)
    )


def evaluate_segment_models(
    split: TrainTestSplit, segment_col: str, design: Design = EARNINGS_DESIGN
) -> DataFrame:
    """Fit and evaluate a separate model for each value of ``segment_col`` in the training data."""
    moments_by_segment = compute_segment_moments(
        split.train, design, F.col(segment_col)
    )
    models = {key: fit(moments) for key, moments in moments_by_segment.items()}
    scored_df = scoring.predict_by_segment(
        split.test, models, segment_col, seen_only=True
    )
    return build_scorecard(models, scored_df, segment_col, design.label)


def holdout_predictions(
    split: TrainTestSplit, design: Design = EARNINGS_DESIGN
) -> DataFrame:
    """Add a least-squares ``prediction`` to the test rows, dropping those with unseen levels."""
    return scoring.predict(
        split.test, fit(measure(split.train, design)), seen_only=True
    )


def summarise_errors_by_level(
    scored_df: DataFrame, design: Design = EARNINGS_DESIGN
) -> DataFrame:
    """Return means and RMSE per ``segment`` (level) of each ``dimension`` (categorical column)."""
    label = design.label
    categories = design.categories
    grouped = scored_df.groupingSets([[name] for name in categories], *categories)
    metrics_df = grouped.agg(
        *scoring.actual_and_predicted_aggs(label), scoring.rmse(label)
    )
    return metrics_df.select(
        first_match({name: F.isnotnull(name) for name in categories}).alias(
            "dimension"
        ),
        F.coalesce(*(F.col(name).cast("string") for name in categories)).alias(
            "segment"
        ),
        *metrics_df.drop(*categories).columns,
    )


def evaluate_linear_baseline(
    df: DataFrame, feature: str, label: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit a straight line on the training months, and give its errors there and on the holdout.

    A line's error on any rows follows from their means and covariances, so one scan does both.
    """
    periods = {"train": study.training, "test": study.holdout}
    split_name = first_match(
        {name: period.contains("pickup_datetime") for name, period in periods.items()}
    )
    stats_df = (
        df.dropna(subset=[feature, label])
        .groupBy(split_name.alias("split_name"))
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(feature).alias("mean_x"),
            F.avg(label).alias("mean_y"),
            F.when(has_multiple_values(feature), finite_or_null(F.var_pop(feature)))
            .otherwise(0.0)
            .alias("var_x"),
            F.when(has_multiple_values(label), finite_or_null(F.var_pop(label)))
            .otherwise(0.0)
            .alias("var_y"),
            F.covar_pop(feature, label).alias("cov"),
        )
    )
    mean_x, mean_y, var_x, var_y, cov = map(
        F.col, ("mean_x", "mean_y", "var_x", "var_y", "cov")
    )

    def get_train_value(stat: Column) -> Column:
        return F.max(F.when(F.col("split_name") == "train", stat)).over(
            Window.partitionBy()
        )

    split_slope = F.try_divide(cov, var_x)
    coefficients = {
        "intercept": get_train_value(mean_y - split_slope * mean_x),
        "slope": get_train_value(split_slope),
    }
    intercept, slope = map(F.col, coefficients)
    bias = mean_y - intercept - slope * mean_x
    mse = F.abs(var_y - 2 * slope * cov + slope * slope * var_x) + bias * bias

    split_names_df = df.sparkSession.tvf.explode(F.lit(list(periods))).toDF(
        "split_name"
    )
    split_stats_df = split_names_df.join(stats_df, "split_name", "left")
    return split_stats_df.withColumns(coefficients).select(
        "split_name",
        F.zeroifnull("trip_count").alias("trip_count"),
        intercept,
        slope,
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, var_y)).alias("r2"),
    )
