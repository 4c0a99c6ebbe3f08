"""Utilities for folders and small state files, built on the Hadoop FileSystem API."""

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OWNER_MARK = "_kerbline"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder: on a cluster the
    executors could not see it, and its files would be lost with the machine.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        scratch_root = _local_temp_folder()
    return f"{scratch_root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a folder using ``new_scratch_path`` and delete it on exit."""
    folder = new_scratch_path(spark, label)
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        hadoop_fs.delete(hadoop_path, True)


@contextmanager
def recovery_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted on success and kept on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    yield folder
    hadoop_fs.delete(hadoop_path, True)


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Mark a new or empty folder as owned by this library, so reruns may overwrite its contents.

    Rejects a non-empty folder without the marker, so a mistyped path cannot cause data loss.
    """
    marker_path = f"{folder}/{OWNER_MARK}"
    if exists(spark, marker_path):
        return
    if glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(
            f"{folder} holds files that were not written by this library"
        )
    write_json(spark, marker_path, "Reruns replace the tables in this folder.")


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        hadoop_fs.exists(hadoop_path)
        and hadoop_fs.getFileStatus(hadoop_path).isDirectory()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, excluding hidden paths that Spark ignores."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = [status.getPath() for status in hadoop_fs.globStatus(hadoop_path) or []]
    return sorted(
        path.toString() for path in matches if not path.getName().startswith(("_", "."))
    )


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any file in a folder, or None if the folder is missing or empty."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return None
    entries = hadoop_fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value saved by ``write_json``, or return None if the file is missing or incomplete."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    stream = hadoop_fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and resolved path for Python workers, which have no JVM."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="kerbline-")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
