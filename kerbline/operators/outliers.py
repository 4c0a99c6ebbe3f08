"""Interquartile range (IQR) outlier bounds that widen with the row count.

The standard 1.5 * IQR rule would remove legitimate long and high-earning trips from a large table.
The multiplier here is ``sqrt(ln N) - 0.5``: about 3.8 at 100 million rows.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.logic import all_of
from kerbline.operators.cleaning import TRIP_MEASURES
from kerbline.operators.quantiles import (
    QUARTILES,
    ColumnQuantiles,
    compute_column_quantiles,
)
from kerbline.operators.reuse import with_pushdown_barrier, set_aside
from kerbline.operators.scaling import ScalerStats

log = logging.getLogger(__name__)

DEFAULT_RANK_ERROR = 0.01
EXACT_RANK_ERROR = 0.0
TUKEY_IQR_MULTIPLIER = 1.5
# Numeric trip columns, in the order they are filtered for outliers.
TRIMMED_COLUMNS = (*TRIP_MEASURES, "earnings", "earnings_per_hour")


def scaled_iqr_multiplier(row_count: int) -> float | None:
    """Return the IQR multiplier for ``row_count`` rows, or None if there are no rows."""
    return math.sqrt(math.log(row_count)) - 0.5 if row_count else None


@dataclass(frozen=True)
class OutlierBounds:
    """Inclusive bounds for one column. If fitted on no values, they are null and reject all rows."""

    column_name: str
    rows_in: int
    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(
        cls,
        column: str,
        quartiles: ColumnQuantiles,
        multiplier: float | None,
        floor: float = 0.0,
    ) -> OutlierBounds:
        """Build bounds ``multiplier`` IQRs beyond the quartiles, clamping the lower at ``floor``."""
        q1, q3 = (quartiles.values[probability] for probability in QUARTILES)
        if q1 is None:
            return cls(column, quartiles.rows)
        margin = multiplier * (q3 - q1)
        upper = min(q3 + margin, sys.float_info.max)
        return cls(column, quartiles.rows, q1, q3, max(q1 - margin, floor), upper)

    def admits(self) -> Column:
        return F.col(self.column_name).between(self.lower_fence, self.upper_fence)

    def figures(self) -> dict[str, float | None]:
        return {
            name: value for name, value in asdict(self).items() if name != "column_name"
        }


@dataclass(frozen=True)
class OutlierFilter:
    """Sequentially fitted outlier bounds and, if computed, the count of rows within all of them."""

    fences: tuple[OutlierBounds, ...]
    rows_left: int | None = None

    @classmethod
    def from_dict(cls, data: dict) -> OutlierFilter:
        return cls(
            tuple(OutlierBounds(**bounds) for bounds in data["fences"]),
            data["rows_left"],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter to the rows within all bounds."""
        columns = sorted({bounds.column_name for bounds in self.fences})
        return filter_within_bounds(with_pushdown_barrier(df, columns), self.fences)

    def steps(self) -> list[dict]:
        """Return each step's statistics with its 1-based ``step_no`` and ``rows_out`` count."""
        output_counts = [bounds.rows_in for bounds in self.fences[1:]] + [
            self.rows_left
        ]
        return [
            {"step_no": step_no, **asdict(bounds), "rows_out": rows_out}
            for step_no, (bounds, rows_out) in enumerate(
                zip(self.fences, output_counts), start=1
            )
        ]

    def figures(self) -> dict[str, dict]:
        """Return each column's outlier statistics and ``rows_removed`` count for reporting."""
        return {
            bounds.column_name: bounds.figures()
            | {"rows_removed": bounds.rows_in - step["rows_out"]}
            for bounds, step in zip(self.fences, self.steps())
        }


def filter_within_bounds(
    df: DataFrame, column_bounds: Iterable[OutlierBounds]
) -> DataFrame:
    return df.filter(all_of(bounds.admits() for bounds in column_bounds))


def fit_bounds(
    df: DataFrame,
    column: str,
    rank_error: float = DEFAULT_RANK_ERROR,
    floor: float = 0.0,
) -> OutlierBounds:
    """Fit one column's bounds. ``floor`` defaults to 0 as distances and earnings are non-negative."""
    return fit_bounds_and_scales(df, column, (), rank_error, floor)[0]


def fit_bounds_and_scales(
    df: DataFrame,
    column: str,
    scale_cols: Sequence[str],
    rank_error: float,
    floor: float = 0.0,
) -> tuple[OutlierBounds, dict[str, ScalerStats]]:
    """Fit bounds for ``column`` and pre-filter scaler statistics for ``scale_cols`` in one pass."""
    quartiles = compute_column_quantiles(
        df, [column], QUARTILES, rank_error, scale_cols
    )[column]
    bounds = OutlierBounds.around(
        column, quartiles, scaled_iqr_multiplier(quartiles.rows), floor
    )
    log.info("fitted %s", bounds)
    if bounds.q1 is not None and bounds.q1 == bounds.q3:
        log.warning(
            "both quartiles of %s are %s, so no other value is kept", column, bounds.q1
        )
    return bounds, quartiles.scales


def fit_outlier_filter(
    df: DataFrame,
    columns: Sequence[str] = TRIMMED_COLUMNS,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> OutlierFilter:
    """Fit bounds for each column in turn, using only the rows within all previous bounds.

    Each step depends on the previous one, so it needs its own pass. The source is read once: the
    passes run over a materialised copy of these columns, with the previous bounds as literals.
    """
    with set_aside(df.select(*columns)) as numeric_df:
        column_bounds = fit_bounds_sequentially(numeric_df, columns, rank_error)
        return OutlierFilter(
            column_bounds, filter_within_bounds(numeric_df, column_bounds).count()
        )


def fit_bounds_sequentially(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> tuple[OutlierBounds, ...]:
    """Fit the same bounds as ``fit_outlier_filter`` on a DataFrame the caller has materialised."""
    column_bounds: list[OutlierBounds] = []
    for column in columns:
        column_bounds.append(fit_bounds(df, column, rank_error))
        df = df.filter(column_bounds[-1].admits())
    return tuple(column_bounds)


def compare_outlier_rules(
    df: DataFrame,
    columns: Sequence[str] = TRIMMED_COLUMNS,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Count the rows the standard and scaled IQR rules would remove, independently per column."""
    rule_stats = []
    for column, quartiles in compute_column_quantiles(
        df, columns, QUARTILES, rank_error
    ).items():
        multipliers = {
            "textbook": TUKEY_IQR_MULTIPLIER,
            "scaled": scaled_iqr_multiplier(quartiles.rows),
        }
        for rule, multiplier in multipliers.items():
            bounds = OutlierBounds.around(column, quartiles, multiplier)
            lower = F.lit(bounds.lower_fence).cast("double")
            upper = F.lit(bounds.upper_fence).cast("double")
            rule_stats.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(rule).alias("rule_name"),
                    F.lit(multiplier).cast("double").alias("multiplier"),
                    lower.alias("lower_fence"),
                    upper.alias("upper_fence"),
                    F.count_if(F.col(column) < lower).alias("rows_below"),
                    F.count_if(F.col(column) > upper).alias("rows_above"),
                )
            )
    return df.agg(F.array(*rule_stats).alias("verdicts")).select(F.inline("verdicts"))
