"""Z-score standardisation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.numbers import finite_or_null, has_multiple_values


@dataclass(frozen=True)
class ScalerStats:
    """A column's mean and sample standard deviation (None with fewer than two distinct values)."""

    mean: float | None
    deviation: float | None

    @property
    def overflowed(self) -> bool:
        return not all(math.isfinite(stat or 0) for stat in (self.mean, self.deviation))


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute scaler statistics over the finite values of all given columns in one pass."""
    return refit_overflowed_scales(df, _measure(df, columns, unit=1.0))


def refit_overflowed_scales(
    df: DataFrame, scales: dict[str, ScalerStats]
) -> dict[str, ScalerStats]:
    """Refit columns whose squares overflowed a double, scaling their values down first."""
    overflowed_columns = [name for name, scale in scales.items() if scale.overflowed]
    return (
        scales | _measure(df, overflowed_columns, unit=2.0**560)
        if overflowed_columns
        else scales
    )


def part_moments(column: str) -> Column:
    """Aggregate a column's partial moments per group, for use in an existing ``groupBy``."""
    value = finite_or_null(F.col(column)).cast("double")
    aggs = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    return F.struct(*(agg(value).alias(name) for name, agg in aggs.items())).alias(
        column
    )


def merge_moments(
    moments_df: DataFrame, columns: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Merge ``part_moments`` columns into the mean and standard deviation over a window."""

    def with_overall_mean(moments: Column) -> Column:
        total, count = (
            F.sum(term).over(window) for term in (moments.n * moments.mean, moments.n)
        )
        return moments.withField("centre", F.try_divide(total, count))

    def compute_stats(moments: Column) -> Column:
        sum_squares = F.sum(
            moments.n * (moments.variance + (moments.mean - moments.centre) ** 2)
        ).over(window)
        stddev = F.sqrt(F.try_divide(sum_squares, F.sum(moments.n).over(window) - 1))
        has_variance = F.min(moments.low).over(window) < F.max(moments.high).over(
            window
        )
        return F.array(moments.centre, F.when(has_variance, stddev))

    for step in (with_overall_mean, compute_stats) if columns else ():
        moments_df = moments_df.withColumns(
            {name: step(F.col(name)) for name in columns}
        )
    return moments_df


def standardise(df: DataFrame, scales: Mapping[str, ScalerStats]) -> DataFrame:
    """Add ``<column>_standardised`` z-scores, null if the value or standard deviation is missing."""
    return df.withColumns(
        {
            f"{name}_standardised": F.try_divide(
                finite_or_null(F.col(name)) - scale.mean,
                F.lit(scale.deviation).cast("double"),
            )
            for name, scale in scales.items()
        }
    )


def _measure(
    df: DataFrame, columns: Sequence[str], unit: float
) -> dict[str, ScalerStats]:
    moments = []
    for name in columns:
        value = finite_or_null(F.col(name)) / unit
        stddev = F.when(has_multiple_values(value), F.stddev_samp(value))
        moments.append(F.array(F.avg(value) * unit, stddev * unit))
    (stats_row,) = df.agg(*moments).collect()
    return {name: ScalerStats(*stats) for name, stats in zip(columns, stats_row)}
