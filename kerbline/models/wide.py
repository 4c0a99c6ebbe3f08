"""Fit designs that have too many indicators for a dense Gram matrix.

MLlib's quasi-Newton solvers minimise the same objective on sparse vectors. They make one pass over
the data per iteration and collect only one value per term.
"""

import math
from collections.abc import Sequence
from itertools import groupby

import numpy as np
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.vectors import one_hot, width_metadata
from kerbline.models.design import Design, feature_of, parse_level
from kerbline.models.moments import Moments
from kerbline.operators.reuse import cached_in_parts


def fit_sparse(
    moments: Moments, terms: Sequence[str], strength: float, l1_ratio: float
) -> tuple[np.ndarray, float]:
    """Return the fitted weights and mean squared error. ``terms`` must be grouped by feature."""
    design = moments.design
    regression = LinearRegression(
        featuresCol="_terms",
        labelCol=design.label,
        # These solvers scale the penalty by sample rather than population standard deviations.
        regParam=strength * math.sqrt(1 - 1 / moments.rows),
        elasticNetParam=l1_ratio,
        solver="l-bfgs",
        maxIter=1000,
        tol=1e-12,
    )
    with cached_in_parts(moments.wide_rows, moments.rows) as train_df:
        model = regression.fit(_build_term_vectors(train_df, design, terms))
        return model.coefficients.toArray(), model.summary.meanSquaredError


def _build_term_vectors(
    df: DataFrame, design: Design, terms: Sequence[str]
) -> DataFrame:
    input_cols = []
    for feature, feature_terms in groupby(terms, feature_of):
        input_cols.append(feature)
        if feature in design.categories:
            levels = [parse_level(term) for term in feature_terms]
            indexer = StringIndexerModel.from_labels(levels, feature, "_level", "keep")
            indexed_df = indexer.transform(
                df.withColumn(feature, F.col(feature).cast("string"))
            )
            df = indexed_df.withColumn(
                feature, one_hot(F.col("_level").cast("int"), len(levels))
            )
            df = df.drop("_level").withMetadata(feature, width_metadata(len(levels)))
    assembled_df = VectorAssembler(inputCols=input_cols, outputCol="_terms").transform(
        df
    )
    return assembled_df.select("_terms", design.label)
