"""Helpers for embedding fitted values in a query plan as literals.

Category levels, weights and outlier bounds are small but apply to many rows. As literals they
need no join or Python worker, and they work in both streaming and batch queries.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

_MAX_DIRECT_LOOKUP_RANGE = 4096


def array_literal(values: Sequence, data_type: DataType | str) -> Column:
    """Build one literal from a possibly nested list; ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, ignoring keys that are not in ``schema_ddl``."""
    row_array = array_literal(rows, f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(row_array))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame.

    ``limit(0)`` tells the optimiser that it is empty, so no Python worker is started.
    """
    return spark.createDataFrame([], schema).limit(0)


def level_index(field: StructField, levels: Sequence[str]) -> Column:
    """Return the 0-based index of the column's string value in ``levels``, or null if absent.

    Integers in a narrow range, such as zones and hours, are looked up by offset, because
    searching a literal array or map requires a linear scan.
    """
    value = F.col(field.name)
    if levels and isinstance(field.dataType, IntegralType):
        index_by_level = {int(level): index for index, level in enumerate(levels)}
        low = min(index_by_level)
        high = max(index_by_level)
        if high - low < _MAX_DIRECT_LOOKUP_RANGE:
            lookup = array_literal(
                [index_by_level.get(key) for key in range(low, high + 1)], "array<int>"
            )
            return F.get(
                lookup, F.when(value.between(low, high), (value - low).cast("int"))
            )
    position = F.array_position(
        array_literal(levels, "array<string>"), value.cast("string")
    )
    return F.nullif(position.cast("int"), F.lit(0)) - 1
