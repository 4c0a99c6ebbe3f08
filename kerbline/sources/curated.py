"""The curated trips table, written by preprocessing and read by downstream jobs."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.schemas import CURATED_TRIPS
from kerbline.sources import storage
from kerbline.sources.monthly import read_by_month, read_chunks, write_by_month
from kerbline.study import Month


class CuratedTableNotReady(RuntimeError):
    """The curated table is missing, or the job that writes it has not finished."""


@dataclass(frozen=True)
class CuratedTable:
    """Month-partitioned table whose manifest is populated only while the data is complete."""

    spark: SparkSession
    folder: str

    def write(self, trips: DataFrame, months: Sequence[Month]) -> None:
        """Overwrite the given months and mark the table as not ready until ``finish`` is called."""
        storage.claim_output_folder(self.spark, self.folder)
        storage.write_json(self.spark, self._manifest_file, None)
        write_by_month(trips, self.folder, months, within=["has_weather"])

    def finish(self, months: Sequence[Month], **notes: object) -> None:
        """Write the manifest with the table's months, ``notes`` and a new ``edition`` ID."""
        manifest = {
            "edition": uuid.uuid4().hex,
            "months": list(map(str, months)),
            **notes,
        }
        storage.write_json(self.spark, self._manifest_file, manifest)

    def is_ready(self) -> bool:
        return storage.read_json(self.spark, self._manifest_file) is not None

    def manifest(self) -> dict:
        manifest = storage.read_json(self.spark, self._manifest_file)
        if manifest is None:
            raise CuratedTableNotReady(
                f"{self.folder} is missing or unfinished; preprocess first"
            )
        return manifest

    def months(self) -> list[Month]:
        return [Month.parse(text) for text in self.manifest()["months"]]

    def read(self, schema: StructType = CURATED_TRIPS) -> DataFrame:
        """Read the months listed in the manifest using the given schema."""
        return read_by_month(self.spark, self.folder, schema, self.months())

    @property
    def _manifest_file(self) -> str:
        return f"{self.folder}/_manifest.json"


@dataclass(frozen=True)
class CuratedChunks:
    """Reader for curated trips from any writer, requiring only a glob pattern and a schema.

    Example patterns: ``curated/year=2023/month=*`` and ``exports/chunk_*.parquet``.
    """

    spark: SparkSession
    pattern: str

    def read(self, schema: StructType = CURATED_TRIPS) -> DataFrame:
        literal_prefix = re.split(r"[*?\[{]|(?<=/)(?:year|month)=", self.pattern)[0]
        base_path, separator, _ = literal_prefix.rpartition("/")
        return read_chunks(
            self.spark,
            base_path or ".",
            self.pattern[len(base_path + separator) :],
            schema,
        )
