"""A size-bounded Bloom filter, built with Spark and applied in tasks before a shuffle."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 128
_MAX_BITS = 2**28
_HASH_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """Membership filter for 64-bit hashes, with no false negatives and few false positives.

    The bitset is capped at 32 MB, so the false positive rate rises beyond two million hashes.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> Self:
        """Build a filter from a single-column DataFrame of hashes."""
        num_bits = min(
            1 << (_BITS_PER_KEY * max(hashes_df.count(), 1)).bit_length(), _MAX_BITS
        )
        bit_exprs = (
            F.shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
            for shift in _HASH_SHIFTS
        )
        bits_df = hashes_df.toDF("hash").select(
            F.explode(F.array(*bit_exprs)).alias("bit")
        )
        cells_df = bits_df.groupBy(F.expr("bit DIV 64").alias("cell")).agg(
            F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits")
        )
        nonzero_cells = cells_df.toArrow()
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        for shift in _HASH_SHIFTS:
            bit = (hashes[candidates] >> shift).view(np.int64) & (
                64 * len(self.cells) - 1
            )
            candidates = candidates[self.cells[bit >> 6] >> (bit & 63) & 1 == 1]
        return candidates
