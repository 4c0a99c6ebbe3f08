"""Sampling for exploratory analysis, without collecting to the driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FRACTION = 0.05
DEFAULT_SEED = 42
_HASH_RANGE = 2**32


def random_sample(
    df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently. The same files, settings and seed give the same sample."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def hash_sample(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the rows whose keys hash into the lowest ``fraction`` of the hash range.

    The sample is independent of file layout and partitioning, a larger fraction gives a superset
    of a smaller one, and rows with equal keys are included or excluded together.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, got {fraction}")
    key_hash = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_RANGE))
    return df.filter(key_hash < fraction * _HASH_RANGE)
