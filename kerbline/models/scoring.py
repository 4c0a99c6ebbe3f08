"""Predictions and error metrics for linear models.

Model weights are embedded in the query plan as literal arrays indexed by model and level. The plan
is as small for a hundred models as for one, and runs unchanged on a streaming DataFrame.
"""

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.constants import array_literal, level_index
from kerbline.functions.numbers import has_multiple_values
from kerbline.models.design import INTERCEPT
from kerbline.models.linear import LinearModel
from kerbline.operators.reuse import with_pushdown_barrier

_MODEL_NO = "_model_no"


def predict(df: DataFrame, model: LinearModel, seen_only: bool = False) -> DataFrame:
    """Add a ``prediction`` column.

    A level unseen in training is treated as the feature's least frequent level. With
    ``seen_only``, rows with unseen levels are dropped instead.
    """
    return _predict(df.withColumn(_MODEL_NO, F.lit(0)), [model], seen_only)


def predict_if_seen(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``prediction`` column that is null for rows with a null feature or an unseen level."""
    return _with_prediction(df.withColumn(_MODEL_NO, F.lit(0)), [model], seen_only=True)


def predict_with_each_model(
    df: DataFrame, models: Mapping[Hashable, LinearModel], seen_only: bool = False
) -> DataFrame:
    """Return one ``prediction`` row per input row and ``model``, using a single scan."""
    exploded_df = df.select(
        "*", F.posexplode(F.lit(list(models))).alias(_MODEL_NO, "model")
    )
    return _predict(exploded_df, list(models.values()), seen_only)


def predict_by_segment(
    df: DataFrame,
    models: Mapping[Hashable, LinearModel],
    segment_col: str,
    seen_only: bool = False,
) -> DataFrame:
    """Add a ``prediction`` from the model keyed by each row's string or integer ``segment_col``."""
    model_index = level_index(df.schema[segment_col], [str(key) for key in models])
    return _predict(
        df.withColumn(_MODEL_NO, model_index), list(models.values()), seen_only
    )


def rmse(label: str) -> Column:
    """Return an aggregate expression for the root mean squared error of ``prediction``."""
    return F.sqrt(_mean_squared_error(label)).alias("rmse")


def r2(label: str) -> Column:
    """Return an aggregate expression for R-squared on the scored rows; null for a constant label."""
    unexplained_ratio = F.try_divide(_mean_squared_error(label), F.var_pop(label))
    return F.when(has_multiple_values(label), 1 - unexplained_ratio).alias("r2")


def actual_and_predicted_aggs(label: str) -> list[Column]:
    """Return aggregate expressions for the trip count, mean label and mean prediction."""
    return [
        F.count("*").alias("trip_count"),
        F.avg(label).alias(f"avg_{label}"),
        F.avg("prediction").alias("avg_prediction"),
    ]


def _mean_squared_error(label: str) -> Column:
    error = F.col(label) - F.col("prediction")
    return F.avg(error * error)


def _predict(
    df: DataFrame, models: Sequence[LinearModel], seen_only: bool
) -> DataFrame:
    scored_df = _with_prediction(df, models, seen_only)
    if seen_only:
        return with_pushdown_barrier(scored_df, ["prediction"]).filter(
            F.isnotnull("prediction")
        )
    return scored_df


def _with_prediction(
    df: DataFrame, models: Sequence[LinearModel], seen_only: bool
) -> DataFrame:
    model_index = F.col(_MODEL_NO)
    designs = {model.design for model in models}
    if len(designs) > 1:
        raise ValueError("models that score the same rows must share one design")

    def get_term_weight(term: str) -> Column:
        weights = [model.weights.get(term) for model in models]
        return F.get(array_literal(weights, "array<double>"), model_index)

    def get_level_weight(category: str) -> Column:
        weights_by_model = [model.level_weights(category) for model in models]
        levels = sorted(set().union(*weights_by_model))
        weight_matrix = [
            [weights.get(level) for level in levels] for weights in weights_by_model
        ]
        model_weights = F.get(
            array_literal(weight_matrix, "array<array<double>>"), model_index
        )
        weight = F.get(model_weights, level_index(df.schema[category], levels))
        return weight if seen_only else F.coalesce(weight, F.lit(0.0))

    prediction = get_term_weight(INTERCEPT)
    for design in designs:
        prediction = sum(
            (get_term_weight(name) * F.col(name) for name in design.measures),
            prediction,
        )
        prediction = sum(map(get_level_weight, design.categories), prediction)
    return df.withColumn("prediction", prediction).drop(_MODEL_NO)
