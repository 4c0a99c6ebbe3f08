"""MLlib estimators for cases that moments cannot cover: trees and arbitrary feature vectors."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.constants import level_index
from kerbline.models import scoring
from kerbline.models.design import Design, feature_of, parse_level
from kerbline.models.linear import LEAST_SQUARES, Penalty
from kerbline.models.moments import Moments
from kerbline.models.split import TrainTestSplit
from kerbline.operators.encoding import Levels
from kerbline.operators.reuse import cached_in_parts

TREE_SETTINGS = {
    "maxIter": 12,
    "maxDepth": 5,
    "maxBins": 1024,
    "stepSize": 0.3,
    "minInstancesPerNode": 20,
    "seed": 42,
}


def fit_on_vectors(
    train: DataFrame, penalty: Penalty = LEAST_SQUARES, label: str = "earnings"
) -> LinearRegressionModel:
    """Fit a linear regression on a ``features`` vector of any size. Predict with ``transform``."""
    regression = LinearRegression(
        labelCol=label,
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
        maxIter=1000,
        tol=1e-10,
    )
    # Not cached: vectors are several times larger than their source files and are read only
    # twice, for fitting and for the training summary. Iterative solvers cache their own copy.
    return regression.fit(train.select("features", label).dropna())


def evaluate_vector_model(
    split: TrainTestSplit, penalty: Penalty = LEAST_SQUARES, label: str = "earnings"
) -> DataFrame:
    """Return the test ``rmse`` and ``r2`` of ``fit_on_vectors``, or nulls without training data."""
    if split.train.isEmpty():
        predictions = split.test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        predictions = fit_on_vectors(split.train, penalty, label).transform(split.test)
    return predictions.agg(scoring.rmse(label), scoring.r2(label))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted regression trees for a design, with each category's ordinal encoding."""

    design: Design
    levels: Levels
    trees: GBTRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping rows with levels not seen in training."""
        assembler = _build_tree_assembler(self.design)
        predictions = self.trees.transform(
            assembler.transform(_with_level_ranks(df, self.levels))
        )
        return predictions.select(*df.columns, "prediction")


def fit_boosted_trees(
    train: DataFrame, moments: Moments, **settings: float
) -> BoostedTrees:
    """Fit trees on all rows summarised by ``moments``, passing ``settings`` to ``GBTRegressor``.

    Levels are ordinal-encoded by mean label, so one split can separate high- and low-earning zones.
    """
    design, sums = moments.design, moments.sums
    levels: dict[str, list[str]] = {category: [] for category in design.categories}
    indicators = (term for term in moments.terms if feature_of(term) in levels)
    for term in sorted(
        indicators, key=lambda term: sums[term, design.label] / sums[term, term]
    ):
        levels[feature_of(term)].append(parse_level(term))

    regressor = GBTRegressor(labelCol=design.label, **(TREE_SETTINGS | settings))
    assembler = _build_tree_assembler(design)
    # Shuffle and cache the scalar columns, which are much smaller than the assembled vectors.
    labelled_df = (
        _with_level_ranks(train, levels)
        .select(*assembler.getInputCols(), design.label)
        .dropna()
    )
    with cached_in_parts(labelled_df, moments.rows) as cached_df:
        return BoostedTrees(
            design, levels, regressor.fit(assembler.transform(cached_df))
        )


def _with_level_ranks(df: DataFrame, levels: Levels) -> DataFrame:
    ranks = {
        f"_{name}_rank": level_index(df.schema[name], levels[name]) for name in levels
    }
    return df.withColumns(ranks)


def _build_tree_assembler(design: Design) -> VectorAssembler:
    input_cols = [*design.measures, *(f"_{name}_rank" for name in design.categories)]
    return VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="skip"
    )
