"""Output folder for a job's results."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources import storage

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open writer buffers a row group. At this limit, a task falls back to sorting remaining rows.
MAX_CONCURRENT_WRITERS = 4


class ResultFolder:
    """Folder of named results. Saving overwrites only the result with the same name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        storage.claim_output_folder(spark, folder)
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a DataFrame to Parquet and read it back to avoid recomputation downstream."""
        writer = df.write.option("partitionOverwriteMode", "static")
        with (
            _concurrent_partition_writers(df.sparkSession)
            if partition_by
            else nullcontext()
        ):
            writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_lines(self, name: str, lines: DataFrame) -> None:
        """Write a single text column, one value per line."""
        lines.write.mode("overwrite").text(self.path(name))


def scratch_results(spark: SparkSession, label: str) -> ResultFolder:
    """Create a result folder in the cluster's shared scratch location."""
    return ResultFolder(spark, storage.new_scratch_path(spark, label))


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write to several output partitions concurrently.

    By default, a task first buffers all its rows uncompressed and sorts them by partition. Spark
    exposes this only as a session config, not as a per-write option.
    """
    previous_value = spark.conf.get(CONCURRENT_WRITERS_SETTING)
    spark.conf.set(
        CONCURRENT_WRITERS_SETTING, max(int(previous_value), MAX_CONCURRENT_WRITERS)
    )
    try:
        yield
    finally:
        spark.conf.set(CONCURRENT_WRITERS_SETTING, previous_value)
