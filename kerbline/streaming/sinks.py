"""Idempotent streaming sinks: replaying a micro-batch leaves the output unchanged."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from kerbline.sources import storage
from kerbline.sources.monthly import MONTH_COLUMNS, read_chunks, overwrite_partitions
from kerbline.sources.results import ResultFolder
from kerbline.sources.snapshots import SnapshotTable

CORRECTION_FOLDERS = 20


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query paired with a ``read`` callable that returns its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def sink_data_path(folder: str) -> str:
    """Return the data path of the sink rooted at ``folder``."""
    return f"{folder}/data"


class BatchStore:
    """A table partitioned by ``levels`` (year and month by default), then by ``batch_no``.

    A replayed batch overwrites its own partitions, so its rows are stored exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        levels: Sequence[str] = MONTH_COLUMNS,
    ) -> None:
        storage.claim_output_folder(spark, folder)
        self._spark = spark
        self._folder = folder
        self._levels = (*levels, "batch_no")
        self._schema = StructType([*schema, StructField("batch_no", LongType())])

    def write(self, rows: DataFrame, batch_no: int) -> None:
        self.rewrite(rows.withColumn("batch_no", F.lit(batch_no)))

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which must have a ``batch_no`` column."""
        overwrite_partitions(
            rows.select(self._schema.names), self._folder, self._levels
        )

    def read(self, **wanted: Collection) -> DataFrame:
        """Read all rows, or list and read only the partitions with the ``wanted`` values."""
        return self.read_numbered(**wanted).drop("batch_no")

    def read_numbered(self, **wanted: Collection) -> DataFrame:
        """Like ``read``, but include the ``batch_no`` column."""
        if not wanted:
            reader = self._spark.read.schema(self._schema)
            return reader.parquet(self._folder).select(self._schema.names)
        globs = {
            column: f"{{{','.join(map(str, wanted[column]))}}}".lower()
            for column in wanted
        }
        pattern = "/".join(
            f"{column}={globs.get(column, '*')}" for column in self._levels
        )
        return read_chunks(self._spark, self._folder, pattern, self._schema)


def start_foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to an idempotent callback."""
    return _start_query(rows.writeStream.foreachBatch(process_batch), folder, interval)


def start_snapshot_sink(
    agg_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Overwrite the table with the full aggregate after each batch; suits thousands of keys."""
    table = SnapshotTable(agg_df.sparkSession, sink_data_path(folder), agg_df.schema)
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        lambda rows, batch_no: table.publish(rows, batch_no=batch_no)
    )
    return StreamingTable(_start_query(writer, folder, interval), table.read)


def start_changelog_sink(
    agg_df: DataFrame, keys: Sequence[str], folder: str, interval: str | None = None
) -> StreamingTable:
    """Write only the keys updated by each batch; suits aggregates too large to rewrite.

    Reads return the latest row for each key. Batches are written to a ring buffer of folders,
    which is compacted into a snapshot table before reuse, so storage does not grow with the
    number of batches.
    """
    spark = agg_df.sparkSession
    data_path = sink_data_path(folder)
    schema = StructType([*agg_df.schema, StructField("batch_no", LongType())])
    snapshot = SnapshotTable(spark, f"{data_path}/settled", schema)
    changelog = ResultFolder(spark, f"{data_path}/recent")

    def read_latest() -> DataFrame:
        changes = spark.read.schema(schema).parquet(
            changelog.folder, recursiveFileLookup=True
        )
        version_rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("batch_no"))
        )
        versions = snapshot.read().union(changes).withColumn("age", version_rank)
        return versions.filter(F.col("age") == 1).drop("age")

    def write_batch(rows: DataFrame, batch_no: int) -> None:
        cycle, slot = divmod(batch_no, CORRECTION_FOLDERS)
        if cycle and not slot:
            snapshot.publish(read_latest())
        changelog.save(
            f"slot_{slot}", rows.withColumn("batch_no", F.lit(batch_no).cast("long"))
        )

    writer = agg_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamingTable(
        _start_query(writer, folder, interval), lambda: read_latest().drop("batch_no")
    )


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .start()
    )
