"""Histogram-based quantiles that avoid a full sort or collecting a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory. This module
assigns values to a bounded number of buckets (the ``band`` column). Tasks count rows per bucket, a
running total identifies the bucket containing the target rank, and only that bucket is searched.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import finite_or_null, is_finite
from kerbline.operators.joins import join_group_stats
from kerbline.operators.scaling import (
    ScalerStats,
    merge_moments,
    part_moments,
    refit_overflowed_scales,
)

QUARTILES = (0.25, 0.75)

# Fine buckets separate every cent up to $250 and every whole second up to 3,500, so exact
# quartiles of trip metrics need only one pass. Other values need an additional pass.
_FINE_BUCKETS = 2**17
_APPROXIMATE_BUCKETS = 2**12
_BUCKETS_PER_GROUP = 2**8


@dataclass(frozen=True)
class ColumnQuantiles:
    """A column's quantiles, keyed by probability. ``rows`` is the row count, including nulls."""

    rows: int
    values: dict[float, float | None]
    scales: dict[str, ScalerStats] = field(default_factory=dict)


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
    scale_columns: Sequence[str] = (),
) -> dict[str, ColumnQuantiles]:
    """For each column and probability p, find the value at rank ``ceil(p * n)`` of n finite values.

    With a nonzero ``rank_error``, the search stops at the first bucket holding at most that
    fraction of the values and returns its minimum. Unlike a sketch, the result is independent of
    partitioning. Only one row per column and probability is collected. The same pass also computes
    scaler statistics for ``scale_columns``.
    """
    if not 0 <= rank_error < 1:
        raise ValueError(
            f"the rank error must be at least 0 and below 1, got {rank_error}"
        )
    value_array = F.array(
        *(finite_or_null(F.col(name)).cast("double") for name in columns)
    )
    values_df = df.select(
        F.posexplode(value_array).alias("column_no", "value"), *scale_columns
    )

    histogram_df = _build_histogram(
        values_df,
        _bucket_index(_APPROXIMATE_BUCKETS if rank_error else _FINE_BUCKETS),
        scale_columns,
    )
    ranks = (f"greatest(ceil(total * {p}D), 1)" for p in probabilities)
    buckets = histogram_df.filter(
        f"band IS NULL OR {_contains_rank_sql(ranks)}"
    ).collect()
    scales = {
        name: ScalerStats(*buckets[0][name]) if buckets else ScalerStats(None, None)
        for name in scale_columns
    }
    scales = refit_overflowed_scales(df, scales)

    result = {}
    for column_no, name in enumerate(columns):
        column_buckets = [bucket for bucket in buckets if bucket.column_no == column_no]
        quantiles = {
            p: _refine_quantile(df, name, column_buckets, p, rank_error)
            for p in probabilities
        }
        row_count = (column_buckets[0].total if column_buckets else 0) + sum(
            bucket.nulls for bucket in column_buckets
        )
        result[name] = ColumnQuantiles(row_count, quantiles, scales)
    return result


def approx_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float = 0.01
) -> Column:
    """Aggregate to an array of Spark's one-pass approximate quantiles, each an observed value."""
    return F.percentile_approx(
        finite_or_null(value).cast("double"), probabilities, math.ceil(2 / rank_error)
    )


def to_weighted_values(
    df: DataFrame, column: str, group_keys: Sequence[str]
) -> DataFrame:
    """Select the group keys and each finite ``value`` of a column, with a weight (``rows``) of 1."""
    values_df = df.select(
        *group_keys, F.col(column).cast("double").alias("value"), F.lit(1).alias("rows")
    )
    return values_df.filter(is_finite(F.col("value")))


def sum_weights_by_value(values_df: DataFrame) -> DataFrame:
    """Sum ``rows`` per value. The value is part of the key, so large groups stay distributed."""
    return values_df.groupBy(*values_df.drop("rows").columns).agg(
        F.sum("rows").alias("rows")
    )


def compute_grouped_quantiles(
    values_df: DataFrame,
    group_keys: Sequence[str],
    probabilities: Mapping[str, float],
    few_groups: bool = False,
) -> DataFrame:
    """Compute each group's ``rows`` count and named quantiles from ``to_weighted_values`` output.

    Quantiles are exact and linearly interpolated at position ``1 + p * (n - 1)``. The input is
    scanned twice. Set ``few_groups`` for low-cardinality keys: the target buckets, at most two per
    group and probability, are then broadcast and values outside them are never shuffled.
    """
    offsets = {name: f"(total - 1) * {p}D" for name, p in probabilities.items()}
    ranks = [
        f"{rounding}({offset}) + 1"
        for offset in offsets.values()
        for rounding in ("floor", "ceil")
    ]

    bucketed_df = values_df.withColumn("band", _bucket_index(_BUCKETS_PER_GROUP))
    histogram_df = _with_running_total(
        sum_weights_by_value(bucketed_df.drop("value")), group_keys
    )
    targets_df = histogram_df.filter(_contains_rank_sql(ranks)).drop("rows")
    candidates_df = join_group_stats(
        bucketed_df,
        F.broadcast(targets_df) if few_groups else targets_df,
        [*group_keys, "band"],
    )

    running_count = F.sum("rows").over(
        Window.partitionBy(*group_keys, "band").orderBy("value")
    )
    ranked_df = sum_weights_by_value(candidates_df).withColumn(
        "before", F.expr("before - rows") + running_count
    )

    def interpolate(offset: str) -> Column:
        lower, upper = (
            f"max(value) FILTER (WHERE {_contains_rank_sql([f'{rounding}({offset}) + 1'])})"
            for rounding in ("floor", "ceil")
        )
        return F.expr(f"{lower} + max({offset} % 1) * ({upper} - {lower})")

    return ranked_df.groupBy(*group_keys).agg(
        F.max("total").alias("rows"),
        *(interpolate(offset).alias(name) for name, offset in offsets.items()),
    )


def _bucket_index(buckets_per_sign: int) -> Column:
    """Return a bucket index non-decreasing in ``value``. Half the buckets are within 100 of zero."""
    abs_index = (
        f"{buckets_per_sign} - ceil({buckets_per_sign} * 100D / (abs(value) + 100))"
    )
    return F.expr(f"if(value < 0, -1 - ({abs_index}), {abs_index})")


def _build_histogram(
    values_df: DataFrame, bucket_index: Column, scale_columns: Sequence[str] = ()
) -> DataFrame:
    agg_exprs = (
        "count(value) AS rows",
        "count(*) - count(value) AS nulls",
        "min(value) AS low",
        "max(value) AS high",
    )
    grouped = values_df.groupBy("column_no", bucket_index.alias("band"))
    histogram_df = grouped.agg(
        *map(F.expr, agg_exprs), *map(part_moments, scale_columns)
    )
    histogram_df = _with_running_total(histogram_df, ["column_no"])
    return merge_moments(histogram_df, scale_columns, Window.partitionBy("column_no"))


def _with_running_total(
    histogram_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add the row count ``before`` each bucket and the group ``total``, windowing over buckets only."""
    running_window = Window.partitionBy(*group_keys).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.col("rows")
    count_sum = F.sum(row_count)
    return histogram_df.withColumns(
        {
            "before": count_sum.over(running_window) - row_count,
            "total": count_sum.over(full_window),
        }
    )


def _contains_rank_sql(ranks: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether a bucket or value covers any of the ranks."""
    return " OR ".join(f"{rank} - before BETWEEN 1 AND rows" for rank in ranks)


def _refine_quantile(
    df: DataFrame,
    column: str,
    buckets: list[Row],
    probability: float,
    rank_error: float,
) -> float | None:
    """Subdivide a quantile's bucket evenly until it has one distinct value or meets ``rank_error``.

    A bucket's minimum and maximum always fall in different sub-buckets, so the search terminates.
    """
    total = buckets[0].total if buckets else 0
    if not total:
        return None
    rank = max(math.ceil(total * probability), 1)
    (bucket,) = (
        bucket for bucket in buckets if 0 < rank - bucket.before <= bucket.rows
    )
    while bucket.low < bucket.high and bucket.rows > rank_error * total:
        rank -= bucket.before
        value = F.col(column).cast("double")
        in_bucket_df = df.filter(value.between(bucket.low, bucket.high))
        values_df = in_bucket_df.select(
            F.lit(0).alias("column_no"), value.alias("value")
        )
        sub_bucket = F.floor(
            (F.col("value") - bucket.low) / (bucket.high - bucket.low) * _FINE_BUCKETS
        )
        (bucket,) = (
            _build_histogram(values_df, sub_bucket)
            .filter(_contains_rank_sql([str(rank)]))
            .collect()
        )
    return bucket.low
