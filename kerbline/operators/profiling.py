"""Single-pass profiling: table shapes, null counts, filter funnels and correlations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import finite_or_null, is_finite, has_multiple_values
from kerbline.operators.quantiles import QUARTILES, approx_quantiles


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count and top-level column count."""
    shape_dfs = (
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, shape_dfs)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row of null counts named ``<column>_count``. NaN and empty strings are not null."""
    return df.agg(
        *(
            F.count_if(F.isnull(f"`{name}`")).alias(f"{name}_count")
            for name in df.columns
        )
    )


def build_filter_funnel(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count the rows remaining after each successive filter, with a zero-based ``stage_no``."""
    counts = (
        F.struct(F.lit(stage).alias("stage"), F.count_if(condition).alias("rows_left"))
        for stage, condition in zip(stages, accumulate(stages.values(), and_))
    )
    counts_df = df.agg(F.array(*counts).alias("counts"))
    return counts_df.select(F.posexplode("counts").alias("stage_no", "n")).select(
        "stage_no", "n.*"
    )


def profile_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.01
) -> DataFrame:
    """Return the exact count and approximate quartiles of each column's finite values."""
    profiles = []
    for name in columns:
        quartiles = approx_quantiles(F.col(name), QUARTILES, rank_error)
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(is_finite(F.col(name))).alias("value_count"),
                quartiles[0].alias("q1"),
                quartiles[1].alias("q3"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def compute_correlations(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute each column's Pearson correlation with the label, over rows where both are finite.

    The result is null if either is constant (where the built-in ``corr`` would divide by zero)
    or if their squares overflow.
    """
    pairs_df = (
        df.filter(is_finite(F.col(label)))
        .select(label, *(F.col(name).cast("double") for name in columns))
        .unpivot(label, list(columns), "column_name", "value")
        .filter(is_finite(F.col("value")))
    )
    stddev_product = finite_or_null(F.stddev_pop("value") * F.stddev_pop(label))
    pearson = F.try_divide(F.covar_pop("value", label), stddev_product)
    correlations_df = pairs_df.groupBy("column_name").agg(
        F.count("*").alias("row_count"),
        F.when(
            has_multiple_values("value") & has_multiple_values(label), pearson
        ).alias("correlation"),
    )
    names_df = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    return names_df.join(correlations_df, "column_name", "left").fillna(
        {"row_count": 0}
    )
