"""Shared helpers for corpus operators: materialisation, partition sizing and Arrow batching."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.logic import all_of
from kerbline.llm.arrays import slice_by_weight
from kerbline.shipping import distribute_library
from kerbline.sources.storage import new_scratch_path, temporary_folder

NULL_ID_SENTINEL = 2**63 - 1

# Tasks process this much text at a time, which bounds array sizes and keeps them in the CPU cache.
_TEXT_BATCH_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def materialise(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    Spark reads thousands of rows from a file at once, so set ``rows_per_file`` for very large rows.
    """
    spark = df.sparkSession
    work_folder = _work_folder.get()
    path = (
        f"{work_folder}/{label}{temp_column_name()}"
        if work_folder
        else new_scratch_path(spark, label)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)


def with_stable_row_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique row id, materialised so that retried tasks see the same values."""
    return materialise(
        df.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )


@contextmanager
def tidy_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written by ``materialise`` inside the block.

    Operator results read those tables lazily, so write them out before the block exits.
    """
    with temporary_folder(spark, "work") as folder:
        token = _work_folder.set(folder)
        try:
            yield
        finally:
            _work_folder.reset(token)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(spark: SparkSession, total_size: int, max_size: int) -> int:
    """Return the partition count needed to stay within ``max_size``.

    The count is raised by up to 16x if task slots would otherwise be idle.
    """
    parallelism = min(
        get_shuffle_partitions(spark), math.ceil(16 * total_size / max_size)
    )
    return max(math.ceil(total_size / max_size), parallelism, 1)


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def id_nulls_last(column: str = "doc_id") -> Column:
    """Return the id as a long, replacing nulls with a sentinel that sorts last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID_SENTINEL))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique on its join keys.

    ``join_keys`` maps each lookup key column to an expression over ``df``. The join is null-safe,
    unmatched rows get nulls, and existing columns with the same name are overwritten.
    """
    struct_col = temp_column_name()
    lookup_row = F.col(struct_col)
    join_condition = all_of(
        expr.eqNullSafe(lookup_row[key]) for key, expr in join_keys.items()
    )
    joined = df.join(
        lookup_df.select(F.struct("*").alias(struct_col)), join_condition, "left"
    )
    new_columns = {
        name: lookup_row[name] for name in lookup_df.columns if name not in join_keys
    }
    return joined.withColumns(new_columns).drop(struct_col)


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = _TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``batch_bytes`` bytes each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        batch_bytes,
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = _TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to all rows, in Arrow batches of about ``batch_bytes`` bytes of ``text``."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], batch_bytes):
                yield func(batch[chunk])

    distribute_library(df.sparkSession)
    return df.mapInArrow(apply_in_chunks, schema)


def map_text_column(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as a scalar Arrow UDF, in chunks of bounded size."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    distribute_library(spark)
    return F.arrow_udf(apply_in_chunks, return_type)(F.col("text").cast("string"))
