"""Batch and streaming readers for raw trip files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.schemas import RAW_TRIPS
from kerbline.sources import storage
from kerbline.sources.footers import prune_files_by_period
from kerbline.study import Period


def read_trips(
    spark: SparkSession,
    path: str,
    schema: StructType | None = RAW_TRIPS,
    period: Period | None = None,
) -> DataFrame:
    """Read a Parquet file, or recursively read a folder of monthly files, as one DataFrame.

    The explicit schema normalizes differences in column name case and integer width across months.
    With ``schema=None``, the schema is inferred. With a ``period``, only trips picked up in it are
    returned, including late-arriving ones, and files that cannot contain any are skipped.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    trips = (reader.schema(schema) if schema else reader).parquet(path)
    if period is None:
        return trips
    input_files = trips.inputFiles()
    candidate_files = prune_files_by_period(
        spark, input_files, "pickup_datetime", period
    )
    if not candidate_files:
        return trips.limit(0)
    if len(candidate_files) < len(input_files):
        escaped_paths = (
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file) for file in candidate_files
        )
        trips = reader.schema(trips.schema).parquet(*escaped_paths)
    return trips.filter(period.contains("pickup_datetime"))


def stream_trips(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same files as ``read_trips``, plus any that arrive later."""
    return stream_files(spark, path, RAW_TRIPS, files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a folder."""
    if storage.exists(spark, path) and not storage.is_folder(spark, path):
        # The streaming file source accepts a folder or a glob, but not a plain file path.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
