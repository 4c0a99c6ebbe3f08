"""Summary table that is overwritten atomically, so readers never see a partial write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.functions.constants import create_empty_df
from kerbline.sources import storage


@dataclass(frozen=True)
class SnapshotTable:
    """Table whose versions alternate between two folders and are published by a commit file.

    A new version can therefore be computed from the current one, which stays intact if the write
    is interrupted. Every version rewrites all rows, so this suits summaries of a bounded size.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the current snapshot (empty if none). It is valid until it is two versions old."""
        commit = self._latest()
        if commit is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._slot(commit["version"])
        )

    def notes(self) -> dict:
        """Return the metadata committed with the current version."""
        commit = self._latest()
        return commit["notes"] if commit else {}

    def publish(self, df: DataFrame, **metadata: object) -> None:
        """Atomically commit ``df`` and its metadata as the current version."""
        storage.claim_output_folder(self.spark, self.folder)
        latest_commit = self._latest()
        version = latest_commit["version"] + 1 if latest_commit else 0
        df.write.parquet(self._slot(version), mode="overwrite")
        commit = {"version": version, "notes": metadata}
        storage.write_json(self.spark, self._commit_file(version), commit)

    def _latest(self) -> dict | None:
        commits = (
            storage.read_json(self.spark, self._commit_file(slot)) for slot in (0, 1)
        )
        return max(
            filter(None, commits), key=lambda commit: commit["version"], default=None
        )

    def _slot(self, version: int) -> str:
        return f"{self.folder}/slot_{version % 2}"

    def _commit_file(self, version: int) -> str:
        return f"{self._slot(version)}/_commit.json"
