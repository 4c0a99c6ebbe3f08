"""Compute the sums of pairwise products of a design's terms in a single aggregation.

No per-row feature vectors are built. The product of two indicators sums to a count per level pair,
and that of an indicator and a numeric column to a sum per level, so grouping by the categorical
columns is sufficient. Shuffled and collected data scales with the level count, not the row count.
Designs with too many levels collect only per-term statistics and are fitted by ``models.wide``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.models.design import INTERCEPT, LEVEL_SEPARATOR, Design

# Limits on the term pairs collected across all segments and on the indicators in a dense matrix.
DIRECT_TERM_PAIRS = 2_000_000
DIRECT_INDICATORS = 4096


@dataclass(frozen=True)
class Moments:
    """Sums of products for each pair of terms, including the label.

    For a wide design, indicator cross-products may be missing and ``wide_rows`` holds the input.
    """

    design: Design
    sums: Counter[tuple[str, str]] = field(default_factory=Counter)
    wide_rows: DataFrame | None = None

    def __add__(self, other: Moments) -> Moments:
        """Return the moments of the union of both datasets."""
        sums = self.sums.copy()
        sums.update(other.sums)
        wide_dfs = [df for df in (self.wide_rows, other.wide_rows) if df is not None]
        return Moments(
            self.design, sums, reduce(DataFrame.union, wide_dfs) if wide_dfs else None
        )

    @property
    def rows(self) -> int:
        return self.sums[INTERCEPT, INTERCEPT]

    @cached_property
    def terms(self) -> list[str]:
        """Term names in order: intercept, numeric features, sorted indicators, label."""
        indicators = sorted(
            {term for pair in self.sums for term in pair if LEVEL_SEPARATOR in term}
        )
        return [INTERCEPT, *self.design.measures, *indicators, self.design.label]

    @cached_property
    def mean_products(self) -> np.ndarray:
        """The symmetric matrix of mean products of ``terms``. Its first row holds their means."""
        term_index = {term: i for i, term in enumerate(self.terms)}
        left, right = (
            [term_index[pair[side]] for pair in self.sums] for side in (0, 1)
        )
        matrix = np.zeros((len(term_index), len(term_index)))
        matrix[left, right] = matrix[right, left] = list(self.sums.values())
        return matrix / self.rows


def measure(rows: DataFrame, design: Design) -> Moments:
    """Compute the moments of all rows with no nulls in the design's columns."""
    return compute_segment_moments(rows, design, F.lit(0)).get(0, Moments(design))


def compute_segment_moments(
    rows: DataFrame, design: Design, segment: Column
) -> dict[Hashable, Moments]:
    """Compute the moments for each observed value of ``segment`` in the same pass."""
    pairs_df = _sum_by_term_pair(_sum_by_cell(rows, design, segment), design)
    collected = pairs_df.take(DIRECT_TERM_PAIRS + 1)
    is_wide = len(collected) > DIRECT_TERM_PAIRS
    if is_wide:
        collected = pairs_df.filter("_left = _right").collect()
    is_wide = (
        is_wide or len({pair["_left"] for pair in collected}) > 1 + DIRECT_INDICATORS
    )

    def get_wide_rows(key: Hashable) -> DataFrame | None:
        if not is_wide:
            return None
        return (
            rows.filter(segment.eqNullSafe(key))
            .select(design.label, *design.features)
            .dropna()
        )

    products = _get_product_terms(design).values()
    sums: dict[Hashable, Counter] = defaultdict(Counter)
    for key, left, right, count, totals in collected:
        segment_sums = sums[key]
        segment_sums[left, right] = count
        if left == right == INTERCEPT:
            segment_sums.update(dict(zip(products, totals)))
        elif left == right:
            segment_sums[INTERCEPT, left] = count
            for (factor, numeric_term), total in zip(products, totals):
                if factor == INTERCEPT:
                    segment_sums[left, numeric_term] = total
    return {
        key: Moments(design, segment_sums, get_wide_rows(key))
        for key, segment_sums in sums.items()
    }


def _get_product_terms(design: Design) -> dict[str, tuple[str, str]]:
    """Map output column names to numeric term pairs. A pair with the intercept is a plain sum."""
    _, *pairs = combinations_with_replacement(
        [INTERCEPT, *design.measures, design.label], 2
    )
    return {f"_sum_{i}": pair for i, pair in enumerate(pairs)}


def _build_grouping_sets(design: Design) -> list[list[str]]:
    """Build up to three grouping sets that together cover every pair of categorical columns.

    With three or more columns, each set omits a third of them. One set per pair would replicate
    each row many times, while a single set would have too many groups for partial aggregation to help.
    """
    names = list(design.categories)
    if len(names) < 3:
        return [names]
    return [
        [name for name in names if name not in names[start::3]] for start in range(3)
    ]


def _sum_by_cell(rows: DataFrame, design: Design, segment: Column) -> DataFrame:
    """Aggregate row counts and numeric sums per segment and cell of each grouping set."""
    numeric_cols = {
        name: F.col(name).cast("double") for name in (*design.measures, design.label)
    }
    sum_exprs = (
        f"sum(`{a}` * `{b}`) AS {name}"
        for name, (a, b) in _get_product_terms(design).items()
    )
    grouping_sets = [["_segment", *names] for names in _build_grouping_sets(design)]
    return (
        rows.dropna(subset=[design.label, *design.features])
        .withColumns({"_segment": segment, INTERCEPT: F.lit(1.0), **numeric_cols})
        .groupingSets(grouping_sets, "_segment", *design.categories)
        .agg(F.count("*").alias("_rows"), *map(F.expr, sum_exprs))
    )


def _sum_by_term_pair(cells_df: DataFrame, design: Design) -> DataFrame:
    """Aggregate counts per segment and indicator pair, plus numeric sums for diagonal pairs.

    Two categorical columns may share several grouping sets, so only the first is used to avoid
    double counting. A cell's grouping set is identified by which categorical columns are null.
    """
    grouping_sets = _build_grouping_sets(design)

    def build_pair_expr(left: str, right: str) -> str:
        grouping_set = next(
            names for names in grouping_sets if {left, right} <= {INTERCEPT, *names}
        )
        conditions = (
            f"isnotnull(`{name}`) = {name in grouping_set}"
            for name in design.categories
        )
        pair_struct = f"struct(`{left}` AS _left, `{right}` AS _right)"
        return f"if({' AND '.join(conditions) or 'true'}, {pair_struct}, NULL)"

    column_pairs = [
        (INTERCEPT, INTERCEPT),
        *combinations_with_replacement(design.categories, 2),
    ]
    pairs_sql = ", ".join(build_pair_expr(*names) for names in column_pairs)
    totals_sql = ", ".join(f"sum({name})" for name in _get_product_terms(design))
    term_names = {
        name: F.concat(F.lit(name + LEVEL_SEPARATOR), name)
        for name in design.categories
    }
    return (
        cells_df.withColumns({INTERCEPT: F.lit(INTERCEPT), **term_names})
        .selectExpr("*", f"inline(array_compact(array({pairs_sql})))")
        .groupBy("_segment", "_left", "_right")
        .agg(
            F.sum("_rows"),
            F.expr(f"if(_left = _right, array({totals_sql}), NULL) AS totals"),
        )
    )
