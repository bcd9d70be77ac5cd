"""Atomic commits via a pointer file: write to a new directory, then update the pointer.

Data is never overwritten in place, so readers and interrupted jobs see either the old or the new
state. Superseded directories remain until the store's retention policy removes them.
"""

import json
from contextlib import suppress
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.storage.filesystem import read_text_file, write_note


@dataclass(frozen=True)
class Pointer:
    """A small versioned metadata record in `folder`. Supports one writer at a time.

    Writes alternate between two files, so an interrupted write leaves the previous record readable.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest complete record. Its `version` is 0 before the first write."""
        records = [{"version": 0}]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                records.append(json.loads(read_text_file(self.spark, self._file(slot))))
        return max(records, key=lambda record: record["version"])

    def write(self, version: int, **record) -> None:
        """Commit `record` as `version`, which must be the current version plus one."""
        if self.read()["version"] != version - 1:
            raise RuntimeError(f"another job has written to {self.folder} meanwhile")
        write_note(
            self.spark,
            self._file(version % 2),
            json.dumps({"version": version, **record}),
        )

    def _file(self, slot: int) -> str:
        return f"{self.folder}/_current.{slot}.json"


@dataclass(frozen=True)
class Snapshot:
    """A dataset that is fully replaced on every write."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return Pointer(self.spark, self.path).read()["version"] > 0

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        record = Pointer(self.spark, self.path).read()
        reader = self.spark.read.schema(StructType.fromJson(record["schema"]))
        return reader.parquet(f"{self.path}/{record['folder']}")

    def write(self, df: DataFrame) -> None:
        """Atomically replace the dataset. On failure, the previous version remains current."""
        pointer = Pointer(self.spark, self.path)
        version = pointer.read()["version"] + 1
        df.write.parquet(f"{self.path}/{(folder := make_version_folder_name(version))}")
        pointer.write(version, folder=folder, schema=df.schema.jsonValue())


def make_version_folder_name(version: int) -> str:
    """Return a unique directory name for one attempt to write `version`."""
    return f"{version:08d}-{uuid4().hex[:12]}"
