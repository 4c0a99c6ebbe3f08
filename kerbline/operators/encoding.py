"""Categorical indexing and one-hot encoding.

Results match MLlib's ``StringIndexer`` and ``OneHotEncoder`` with default settings, but edge cases
in real data are handled without failing the job: a single-valued column has vector size 0, and a
null or unseen value is encoded as null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.constants import level_index
from kerbline.functions.vectors import one_hot, width_metadata

LEVEL_LIMIT_SETTING = "spark.kerbline.maxLevels"
DEFAULT_LEVEL_LIMIT = 100_000

# Maps each categorical trip column to the prefix of its encoded columns.
TRIP_CATEGORIES = {
    "hvfhs_license_num": "license",
    "day_of_week": "day",
    "hour_of_day": "hour",
    "pulocationid": "pulocation",
}

# Maps each column to its distinct values as strings, in index order.
Levels = Mapping[str, Sequence[str]]


def get_column_prefix(column: str) -> str:
    """Return the name prefix for a categorical column's index and vector columns."""
    return TRIP_CATEGORIES.get(column, column)


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and index each column's values by descending frequency, breaking ties lexicographically.

    Rows are pre-aggregated by all the columns and the counts then summed per column, so the cast
    to string runs only on the smaller aggregated result.
    """
    combination_counts_df = df.groupBy(*columns).count()
    level_counts_df = (
        combination_counts_df.select(
            "count", *(F.col(name).cast("string") for name in columns)
        )
        .unpivot("count", list(columns), "column_name", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.sum("count").alias("row_count"))
    )
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "category"
    )
    return level_counts_df.withColumn(
        "category_index", F.row_number().over(frequency_window) - 1
    )


def count_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int | None = None
) -> dict[str, dict[str, int]]:
    """Return each column's row count per level, in index order, using a single pass.

    Levels are collected and embedded as plan literals, so high-cardinality columns (free text, IDs)
    are rejected. The limit is ``max_levels``, defaulting to ``spark.kerbline.maxLevels`` or 100,000.
    """
    configured_limit = df.sparkSession.conf.get(
        LEVEL_LIMIT_SETTING, str(DEFAULT_LEVEL_LIMIT)
    )
    limit = max_levels or int(configured_limit)
    ranked_rows = (
        rank_categories(df, columns).filter(F.col("category_index") <= limit).collect()
    )
    counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    for row in sorted(ranked_rows, key=lambda row: row.category_index):
        if row.category_index == limit:
            message = f"{row.column_name} has over {limit} values to encode"
            raise ValueError(
                f"{message}; raise {LEVEL_LIMIT_SETTING} if it is a category"
            )
        counts[row.column_name][row.category] = row.row_count
    return counts


def fit_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int | None = None
) -> dict[str, list[str]]:
    """Return each column's levels in the order given by ``count_levels``."""
    return {
        name: list(counts)
        for name, counts in count_levels(df, columns, max_levels).items()
    }


def with_indexes(df: DataFrame, levels: Levels) -> DataFrame:
    """Add a ``<prefix>_index`` per column, which is null for values not in ``levels``."""
    return df.withColumns(
        {
            f"{get_column_prefix(name)}_index": level_index(field, values)
            for (name, values), field in zip(levels.items(), df.select(*levels).schema)
        }
    )


def with_one_hot(df: DataFrame, levels: Levels) -> DataFrame:
    """Add an index and a ``<prefix>_vec`` per column. The last level is the zero vector."""
    vector_cols = []
    for name, values in levels.items():
        width = one_hot_width(values)
        vector = one_hot(F.col(f"{get_column_prefix(name)}_index"), width)
        vector_cols.append(
            vector.alias(
                f"{get_column_prefix(name)}_vec", metadata=width_metadata(width)
            )
        )
    return with_indexes(df, levels).select("*", *vector_cols)


def one_hot_width(levels: Sequence[str]) -> int:
    return max(len(levels) - 1, 0)
