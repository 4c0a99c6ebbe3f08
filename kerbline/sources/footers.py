"""Parquet file pruning based on min/max timestamp statistics in file footers.

Spark does not push TIMESTAMP_NTZ predicates down to Parquet. File names are unreliable because
trips can be published weeks late, so pruning uses the footer statistics instead.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from kerbline.functions.constants import create_literal_df
from kerbline.shipping import distribute_library
from kerbline.sources.storage import resolve_arrow_path
from kerbline.study import Period

_PARALLEL_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def prune_files_by_period(
    spark: SparkSession, uris: Sequence[str], column: str, period: Period
) -> list[str]:
    """Return the paths of files whose timestamp column may contain values in the period.

    Footers are read on the executors, or on the driver if the file count is within Spark's parallel
    listing threshold. Files that lack usable statistics, or that Arrow cannot open, are kept.
    """
    paths = [unquote(uri) for uri in uris]
    if len(paths) <= int(spark.conf.get(_PARALLEL_LISTING_SETTING)):
        return [path for path in paths if _file_may_overlap(path, column, period)]

    def filter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [
                    _file_may_overlap(path, column, period)
                    for path in batch[0].to_pylist()
                ]
            )

    distribute_library(spark)
    paths_df = create_literal_df(
        spark, [{"path": path} for path in paths], "path string"
    )
    repartitioned_df = paths_df.repartition(spark.sparkContext.defaultParallelism)
    return [
        row.path
        for row in repartitioned_df.mapInArrow(filter_paths, paths_df.schema).collect()
    ]


def _file_may_overlap(path: str, column: str, period: Period) -> bool:
    try:
        filesystem, arrow_path = resolve_arrow_path(path)
        footer = pq.read_metadata(arrow_path, filesystem=filesystem)
        column_index = [name.lower() for name in footer.schema.names].index(column)
        row_groups = map(footer.row_group, range(footer.num_row_groups))
        return any(
            _column_chunk_may_overlap(group.column(column_index), period)
            for group in row_groups
        )
    except (OSError, OverflowError, ValueError, NotImplementedError):
        return True


def _column_chunk_may_overlap(chunk: pq.ColumnChunkMetaData, period: Period) -> bool:
    stats = chunk.statistics
    if stats is None or stats.logical_type.type != "TIMESTAMP":
        return True
    if not stats.has_min_max:
        return stats.null_count != chunk.num_values
    return stats.min.date() < period.end and stats.max.date() >= period.start
