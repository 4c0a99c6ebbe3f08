"""Fitted feature encoding parameters that can be serialised to JSON."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbline.concurrency import run_concurrently
from kerbline.operators.encoding import fit_levels, with_one_hot
from kerbline.operators.scaling import ScalerStats, fit_scales, standardise


@dataclass(frozen=True)
class Encoding:
    """Scaler statistics for numeric columns and levels for categorical columns."""

    scales: dict[str, ScalerStats]
    levels: dict[str, list[str]]

    @classmethod
    def from_dict(cls, data: dict) -> Encoding:
        scales = {name: ScalerStats(**stats) for name, stats in data["scales"].items()}
        return cls(scales, data["levels"])

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the z-scores, indexes and one-hot vectors."""
        return with_one_hot(standardise(df, self.scales), self.levels)


def fit_encoding(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> Encoding:
    """Fit scaler statistics and categorical levels concurrently on the same DataFrame."""
    scales, levels = run_concurrently(
        df.sparkSession,
        lambda: fit_scales(df, numeric_cols),
        lambda: fit_levels(df, categorical_cols),
    )
    return Encoding(scales, levels)
