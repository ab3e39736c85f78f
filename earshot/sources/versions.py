"""Versioned, write-once outputs that make overwrites and retries safe on plain files."""

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.sources import files

_SUCCESS_MARKER_PATTERN = re.compile(r"(.*/v(\d+)-[0-9a-f]+)/_SUCCESS")


class VersionedFolder:
    """A versioned directory with one subdirectory per write.

    Each attempt writes to a new subdirectory, and a version is committed once it has a ``_SUCCESS`` marker,
    which this class adds for formats that do not write one. Partial writes are therefore never visible,
    readers of older versions are unaffected, and nothing is deleted. The caller decides whether a version
    is a full snapshot or an incremental batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = root
        self.file_format = file_format

    def locations(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions to their paths, oldest first, optionally limited to versions below ``before``."""
        markers = files.glob(self.spark, files.join(self.root, "v*", "_SUCCESS"))
        committed = sorted(
            (int(m[2]), m[1])
            for m in map(_SUCCESS_MARKER_PATTERN.fullmatch, markers)
            if m
        )
        return {
            version: path
            for version, path in committed
            if before is None or version < before
        }

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self.locations(before), default=None)

    def __contains__(self, version: int) -> bool:
        return version in self.locations()

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write ``df`` as ``version`` (the next one by default), skipping the write if it is already committed."""
        committed = self.locations()
        latest_version = max(committed, default=0)
        if version is None:
            version = latest_version + 1
        if version in committed:
            return version
        if version < latest_version:
            raise ValueError(
                f"Cannot write version {version} after {latest_version} in {self.root}"
            )
        location = files.join(self.root, f"v{version:08d}-{uuid.uuid4().hex[:12]}")
        df.write.format(self.file_format).partitionBy(*partition_by).save(location)
        files.touch(self.spark, files.join(location, "_SUCCESS"))
        return version

    def read(
        self, version: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read one version (the latest by default). Pass ``schema`` to skip schema inference."""
        return self.read_many([self.latest() if version is None else version], schema)

    def read_many(
        self,
        versions: Sequence[int | None] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read multiple versions (all by default) as a single DataFrame."""
        committed = self.locations()
        requested = list(committed) if versions is None else versions
        if not requested or any(version not in committed for version in requested):
            raise FileNotFoundError(
                f"{self.root} has the versions {list(committed)}, not {requested}"
            )
        return self.spark.read.load(
            [committed[v] for v in requested], self.file_format, schema
        )


class SchemaStore:
    """Persists a schema across runs, with one numbered JSON file per schema change."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def read(self) -> StructType:
        """Return the latest schema, or an empty schema if none has been stored."""
        schema_files = self._files()
        return (
            StructType.fromJson(
                json.loads(files.read_text(self.spark, schema_files[-1]))
            )
            if schema_files
            else StructType()
        )

    def write(self, schema: StructType) -> None:
        """Store ``schema`` if its column names or types differ from the latest schema."""
        if schema.simpleString() != self.read().simpleString():
            files.write_text(
                self.spark,
                files.join(self.root, f"{len(self._files()):08d}.json"),
                schema.json(),
            )

    def _files(self) -> list[str]:
        return files.glob(self.spark, files.join(self.root, "[0-9]*.json"))
