"""Modelling jobs: train on selected months, score a holdout month and write the predictions."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbline.concurrency import run_concurrently
from kerbline.functions import vectors
from kerbline.functions.constants import array_literal
from kerbline.models import features, scoring, studies
from kerbline.models.design import EARNINGS_DESIGN, LEVEL_SEPARATOR, Design
from kerbline.models.linear import LASSO, LEAST_SQUARES, LinearModel, Penalty, fit
from kerbline.models.mllib import fit_boosted_trees
from kerbline.models.moments import measure
from kerbline.models.split import TrainTestSplit, split_by_month
from kerbline.operators.encoding import one_hot_width, get_column_prefix
from kerbline.plans.preprocess import CurationParams
from kerbline.schemas import CURATED_WITH_PARTITIONS
from kerbline.sources.curated import CuratedChunks, CuratedTable
from kerbline.sources.reports import save_report
from kerbline.sources.results import ResultFolder
from kerbline.study import Month, in_months

log = logging.getLogger(__name__)

COMPARED_PENALTIES = {"linear": LEAST_SQUARES, "lasso": LASSO}

# Sentinel index for the reference level, whose one-hot vector is all zeros.
_OMITTED = -1


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the label, features, named penalties (one model each) and train/test months.

    By default, a curated table's last month is the test month and all earlier months are used for
    training.
    """

    design: Design = EARNINGS_DESIGN
    penalties: Mapping[str, Penalty] = field(default_factory=COMPARED_PENALTIES.copy)
    train_months: Sequence[Month] = ()
    test_month: Month | None = None

    def __post_init__(self) -> None:
        if self.test_month in self.train_months:
            raise ValueError(
                f"the test month {self.test_month} is one of the training months"
            )


def prepare_model_input(table: CuratedTable) -> DataFrame:
    """Return curated rows that have weather, with features as both a vector and scalar columns.

    Scalar columns use their original units, so coefficients read as dollars per mile or inch.
    """
    curation = CurationParams.of_table(table)
    df = table.read(CURATED_WITH_PARTITIONS).filter("has_weather")
    for name, levels in (curation.trips.levels | curation.weather.levels).items():
        metadata = vectors.width_metadata(one_hot_width(levels))
        df = df.withMetadata(f"{get_column_prefix(name)}_vec", metadata)

    scale = curation.weather.scales["precip"]
    precip_types = array_literal(curation.weather.levels["preciptype"], "array<string>")
    decoded = {
        "precip": F.zeroifnull(F.col("precip_standardised") * scale.deviation)
        + scale.mean,
        "preciptype": F.get(precip_types, vectors.one_hot_index("preciptype_vec")),
    }
    return features.with_feature_vector(
        features.with_feature_names(df.withColumns(decoded))
    )


def compare_models(
    table: CuratedTable,
    results: ResultFolder,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit and score models on a curated table (linear and lasso by default).

    Saves the models, their predictions, the actual labels and the returned ``metrics``, along with
    a report of the split sizes and a preview of the model input.
    """
    months = table.months()
    features_df = prepare_model_input(table)
    test_month = settings.test_month or months[-1]
    train_months = settings.train_months or [
        month for month in months if month < test_month
    ]
    settings = ModelSettings(
        settings.design, settings.penalties, train_months, test_month
    )
    preview_df = features.preview_vectors(features_df, "month", settings.design.label)
    return _fit_and_score(
        table.read(CURATED_WITH_PARTITIONS), features_df, results, settings, preview_df
    )


def compare_models_from_chunks(
    chunks: CuratedChunks, results: ResultFolder, settings: ModelSettings
) -> DataFrame:
    """Like ``compare_models``, but using only the chunk files. ``settings`` must specify the months.

    The fitted encoders are unavailable, so precipitation is used as a z-score and each category is
    represented by its one-hot index, with the omitted level as the baseline.
    """
    if not settings.train_months or not settings.test_month:
        raise ValueError(
            "chunks do not list their months; name the training and the test months"
        )
    has_readings = F.isnotnull("feelslike") & F.isnotnull("precip_standardised")
    curated_df = chunks.read(CURATED_WITH_PARTITIONS)
    curated_df = curated_df.withColumn(
        "has_weather", F.coalesce("has_weather", has_readings)
    )

    feature_exprs = {
        "precip": F.zeroifnull("precip_standardised"),
        "holiday": F.col("is_public_holiday"),
    }
    for name in EARNINGS_DESIGN.categories:
        vector_column = (
            f"{get_column_prefix(features.FEATURE_SOURCE_COLUMNS.get(name, name))}_vec"
        )
        feature_exprs[name] = F.coalesce(
            vectors.hot_slot(vector_column), F.lit(_OMITTED)
        )
    features_df = curated_df.filter("has_weather").withColumns(feature_exprs)
    design = settings.design
    preview_df = features_df.select("month", design.label, *design.features).limit(
        features.PREVIEW_ROWS
    )
    baselines = [f"{name}{LEVEL_SEPARATOR}{_OMITTED}" for name in design.categories]
    return _fit_and_score(
        curated_df, features_df, results, settings, preview_df, baselines
    )


def write_holdout(
    test_df: DataFrame,
    models: Mapping[str, LinearModel],
    results: ResultFolder,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Save each model, its predictions and the ``actuals``, and return the saved predictions.

    ``keep`` lists additional ``test_df`` columns to write alongside the predictions.
    """
    for name, model in models.items():
        model.save(results.spark, results.path(f"{name}_model.json"))
    scored_dfs = {
        name: scoring.predict(test_df, model) for name, model in models.items()
    }
    (label,) = {model.design.label for model in models.values()}
    prediction_dfs = _write_predictions(scored_dfs, results, [*keep, label])
    results.save("actuals", prediction_dfs[0].select(label))
    return reduce(DataFrame.union, prediction_dfs)


def benchmark_trees(
    split: TrainTestSplit, results: ResultFolder, **tree_params: float
) -> DataFrame:
    """Score the linear model and boosted trees on the same rows, and save the predictions."""
    moments = measure(split.train, EARNINGS_DESIGN)
    label = EARNINGS_DESIGN.label
    linear_model = fit(moments)
    linear_df = boosted_df = scoring.predict(split.test, linear_model, seen_only=True)
    if linear_model.train_rows:
        boosted_df = fit_boosted_trees(split.train, moments, **tree_params).predict(
            split.test
        )
    scored_dfs = {"linear": linear_df, "boosted": boosted_df}
    predictions_df = reduce(
        DataFrame.union, _write_predictions(scored_dfs, results, [label])
    )
    metrics_df = studies.build_scorecard(
        dict.fromkeys(scored_dfs, linear_model), predictions_df, "model", label
    )
    return metrics_df.select("model", "train_rows", "test_rows", "rmse", "r2")


def _fit_and_score(
    curated_df: DataFrame,
    features_df: DataFrame,
    results: ResultFolder,
    settings: ModelSettings,
    preview_df: DataFrame,
    baselines: Collection[str] | None = None,
) -> DataFrame:
    """Fit and score models on ``features_df``, the rows of ``curated_df`` that have weather."""
    split = split_by_month(features_df, settings.train_months, settings.test_month)
    has_weather = F.col("has_weather")
    count_exprs = F.count_if(
        has_weather & in_months([settings.test_month])
    ), F.count_if(~has_weather)
    moments, preview_rows, (test_count, excluded_count) = run_concurrently(
        results.spark,
        lambda: measure(split.train, settings.design),
        preview_df.collect,
        curated_df.agg(*count_exprs).first,
    )
    log.info("some rows of the model input: %s", preview_rows)
    log.info("%d curated rows are left out for lack of weather", excluded_count)
    split_sizes = {
        "train": moments.rows,
        "test": test_count,
        "left_out": excluded_count,
    }
    stats = {name: {"rows": count} for name, count in split_sizes.items()}
    save_report(
        results.spark,
        results.folder,
        stats,
        preview=list(map(Row.asDict, preview_rows)),
    )

    penalties = settings.penalties.items()
    models = {
        name: fit(moments, penalty, baselines=baselines) for name, penalty in penalties
    }
    predictions_df = write_holdout(split.test, models, results)
    metrics_df = studies.build_scorecard(
        models, predictions_df, "model", settings.design.label
    )
    columns = [
        "model",
        "train_rows",
        "test_rows",
        "intercept",
        "objective",
        "rmse",
        "r2",
    ]
    return results.save("metrics", metrics_df.select(columns))


def _write_predictions(
    scored_dfs: Mapping[str, DataFrame], results: ResultFolder, keep: Sequence[str]
) -> list[DataFrame]:
    def write(name: str) -> DataFrame:
        df = scored_dfs[name].select(*keep, "prediction")
        return results.save(f"{name}_predictions", df).select(
            F.lit(name).alias("model"), "*"
        )

    return run_concurrently(
        results.spark, *(partial(write, name) for name in scored_dfs)
    )
