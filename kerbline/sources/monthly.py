"""Readers and writers for Parquet tables partitioned as ``year=<number>/month=<number>``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.constants import create_empty_df
from kerbline.sources import storage
from kerbline.study import Month, Period, in_months

MONTH_COLUMNS = ("year", "month")

# Relative to the table root: the staging folder for rewrites, and a marker naming the pending one.
_REWRITES = "_rewrites"
_REWRITE_NOTE = f"{_REWRITES}/unfinished.json"


def with_month_columns(
    rows: DataFrame, timestamp_col: str = "pickup_datetime"
) -> DataFrame:
    return rows.withColumns(
        {"year": F.year(timestamp_col), "month": F.month(timestamp_col)}
    )


def overwrite_partitions(rows: DataFrame, folder: str, levels: Sequence[str]) -> None:
    """Overwrite only the leaf partitions present in ``rows`` (dynamic partition overwrite).

    All partitions are written in one pass with no shuffle: each task writes its own rows,
    regardless of partition skew.
    """
    finish_rewrite(rows.sparkSession, folder)
    _replace_parts(rows, folder, levels)


def write_by_month(
    rows: DataFrame, folder: str, months: Sequence[Month], within: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the listed months with exactly the given rows, and return the full table.

    Input rows and stored files for other months are ignored, so a single month can be reloaded
    and reruns are idempotent. ``within`` lists additional partition columns nested under each
    month.
    """
    finish_rewrite(rows.sparkSession, folder)
    _overwrite_months(rows, folder, months, within)
    return read_by_month(rows.sparkSession, folder, rows.schema)


def overwrite_trips_for_period(
    trips: DataFrame, folder: str, period: Period, within: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a period with the given trips that fall within it, and return the full table.

    For partially covered months, existing rows outside the period are written back with all their
    columns. The caller cannot resupply those rows, so the merged month is fully staged before the
    existing partition is modified. This prevents data loss if the job is interrupted.
    """
    spark = trips.sparkSession
    storage.claim_output_folder(spark, folder)
    finish_rewrite(spark, folder)
    in_period = period.contains("pickup_datetime")
    updates_df = with_month_columns(trips.filter(in_period))
    schema = updates_df.schema
    monthly_periods = period.by_month()
    partial_months = [
        month for month in period.months if month.period not in monthly_periods
    ]
    months_to_merge = [
        month
        for month in partial_months
        if _list_partition_paths(spark, folder, [month])
    ]
    if months_to_merge:
        paths = _list_partition_paths(spark, folder, months_to_merge)
        existing_schema = (
            spark.read.option("basePath", folder)
            .parquet(*paths, mergeSchema=True)
            .schema
        )
        schema = StructType(
            [*schema, *(f for f in existing_schema if f.name not in updates_df.columns)]
        )
        retained_df = read_by_month(spark, folder, schema, months_to_merge).filter(
            ~in_period
        )
        merged_df = updates_df.unionByName(retained_df, allowMissingColumns=True)
        _overwrite_months_via_staging(merged_df, folder, months_to_merge, within)
    if months_to_overwrite := [
        month for month in period.months if month not in months_to_merge
    ]:
        _overwrite_months(updates_df, folder, months_to_overwrite, within)
    return read_by_month(spark, folder, schema)


def finish_rewrite(spark: SparkSession, folder: str) -> None:
    """Complete any pending rewrite from its staged data. All writes call this first."""
    if marker := storage.read_json(spark, f"{folder}/{_REWRITE_NOTE}"):
        staged_df = spark.read.parquet(f"{folder}/{_REWRITES}/{marker['copy']}/rows")
        _overwrite_months(
            staged_df,
            folder,
            [Month(*month) for month in marker["months"]],
            marker["within"],
        )
        storage.write_json(spark, f"{folder}/{_REWRITE_NOTE}", None)


def read_by_month(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Read a monthly table with an explicit schema, listing and reading only ``months`` if given.

    Downstream filters on ``year`` and ``month`` also prune partitions. Raises ``RuntimeError`` if
    a rewrite is pending, because the table may be missing rows.
    """
    if storage.read_json(spark, f"{folder}/{_REWRITE_NOTE}"):
        raise RuntimeError(
            f"{folder} is being rewritten; if that has stopped, call finish_rewrite"
        )
    paths = [folder] if months is None else _list_partition_paths(spark, folder, months)
    return _read_paths(spark, folder, paths, schema)


def read_chunks(
    spark: SparkSession, folder: str, pattern: str, schema: StructType
) -> DataFrame:
    """Read the files or partitions in a folder that match a glob, using an explicit schema.

    The month may come from the path (``year=*/month=*``) or from the data (``chunk_*.parquet``).
    Columns missing from the files are null, and columns outside the schema are not read.
    """
    return _read_paths(
        spark, folder, storage.glob_paths(spark, f"{folder}/{pattern}"), schema
    )


def _replace_parts(rows: DataFrame, folder: str, levels: Sequence[str]) -> None:
    storage.claim_output_folder(rows.sparkSession, folder)
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, mode="overwrite", partitionBy=list(levels))


def _overwrite_months(
    rows: DataFrame, folder: str, months: Sequence[Month], within: Sequence[str]
) -> None:
    spark = rows.sparkSession
    partition_cols = (*MONTH_COLUMNS, *within)
    existing_partitions = _list_partition_paths(spark, folder, months, within)
    old_files = {
        path: storage.find_any_file(spark, path) for path in existing_partitions
    }
    _replace_parts(rows.filter(in_months(months)), folder, partition_cols)

    # Dynamic overwrite skips partitions with no new rows, so truncate any where an old file remains.
    for path, old_file in old_files.items():
        if old_file and storage.exists(spark, old_file):
            create_empty_df(spark, rows.drop(*partition_cols).schema).write.parquet(
                path, mode="overwrite"
            )


def _overwrite_months_via_staging(
    rows: DataFrame, folder: str, months: Sequence[Month], within: Sequence[str]
) -> None:
    """Overwrite months from a staged copy, since Spark deletes a partition before replacing it."""
    spark = rows.sparkSession
    with storage.recovery_folder(spark, f"{folder}/{_REWRITES}") as staging_path:
        rows.filter(in_months(months)).write.parquet(f"{staging_path}/rows")
        marker = {
            "copy": staging_path.rpartition("/")[2],
            "months": months,
            "within": within,
        }
        storage.write_json(spark, f"{folder}/{_REWRITE_NOTE}", marker)
        finish_rewrite(spark, folder)


def _read_paths(
    spark: SparkSession, folder: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    if not paths and storage.exists(spark, folder):
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.parquet(*(paths or [folder])).select(schema.names)


def _list_partition_paths(
    spark: SparkSession,
    folder: str,
    months: Sequence[Month],
    within: Sequence[str] = (),
) -> list[str]:
    subpartition_glob = "".join(f"/{name}=*" for name in within)
    patterns = (
        f"{folder}/year={year}/month={month}{subpartition_glob}"
        for year, month in months
    )
    return [path for pattern in patterns for path in storage.glob_paths(spark, pattern)]
