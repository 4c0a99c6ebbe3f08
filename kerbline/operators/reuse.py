"""Caching and materialisation helpers that avoid recomputation."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.sources.storage import temporary_folder

ROWS_PER_TASK_SETTING = "spark.kerbline.trainingRowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise rows as temporary Parquet in shared storage for reuse within the context.

    For trip metrics this is as fast to write and scan as Spark's cache, takes a fraction of the
    space, and survives executor loss.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "set-aside") as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows with their current partitioning, and unpersist them on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_in_parts(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Like ``cached``, but repartition the ``count`` rows evenly into partitions of bounded size.

    MLlib holds each partition deserialised, at many times its size on disk, and one task reads all
    of it in every iteration. Partitions are sorted because shuffle order is nondeterministic, so a
    seeded sample would otherwise change between runs.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(
        count / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    if num_partitions > 1:
        repartitioned_df = rows.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism)
        )
        rows = repartitioned_df.sortWithinPartitions(*rows.columns)
    with cached(rows) as cached_df:
        yield cached_df


def get_observed_metric(observation: Observation, name: str) -> int | None:
    """Return a metric observed during a completed action, or None if no rows were observed.

    Adaptive query execution prunes empty stages along with their metrics. Spark then raises an
    assertion error when those metrics are requested.
    """
    try:
        return observation.get.get(name)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return None


def with_pushdown_barrier(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on the given derived columns, leaving the data unchanged.

    Spark pushes a filter below a projection by inlining the column's expression into every
    comparison. A long expression then runs several times per row, and the generated code can exceed
    the JVM's compilation limit, causing a tenfold slowdown. Filters on a generator's output are
    never pushed down, so the columns are passed through a single-row generator.
    """
    other_columns = (name for name in rows.columns if name not in columns)
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        rows.columns
    )
