"""Column expressions for numeric and monetary values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this dollar amount, a double has enough precision to distinguish adjacent half cents.
_HALF_CENT_PRECISION_LIMIT = 1e12


def is_finite(value: Column) -> Column:
    """Return false for NaN or infinite values and null for null. Spark sorts NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round_to_cents(amount_col: str) -> Column:
    """Round a dollar column to two decimals, half away from zero; return null if not finite.

    This matches ``round(amount_col, 2)``, so 1.005 becomes 1.01, but avoids the built-in's per-row
    decimal formatting and parsing. An amount's decimal representation reaches the half-cent
    midpoint if and only if the amount is at least the double nearest to that midpoint, and a
    single division yields that double.
    """
    abs_amount = f"abs(`{amount_col}`)"
    cents = f"floor({abs_amount} * 100)"
    carry = f"bigint({abs_amount} >= ({cents} + 0.5D) / 100)"
    return F.expr(f"""CASE
        WHEN {abs_amount} < {_HALF_CENT_PRECISION_LIMIT}D
            THEN bigint(sign(`{amount_col}`)) * ({cents} + {carry}) / 100
        WHEN {abs_amount} < double('inf') THEN round(`{amount_col}`, 2) END""")


def to_integer_cents(amount_col: str) -> Column:
    """Convert a two-decimal dollar column to whole cents, so that sums are exact in any order."""
    return F.rint(F.col(amount_col) * 100)


def mean_amount(amount_col: str) -> Column:
    """Return an aggregate expression for the mean of a two-decimal dollar column.

    The result is independent of partitioning, so equal means rank as ties on every run.
    """
    return F.avg(to_integer_cents(amount_col)) / 100


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate expression that checks for more than one distinct value.

    Compares min and max because the computed variance of a constant column can be non-zero.
    """
    return F.min(value) < F.max(value)
