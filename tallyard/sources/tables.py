"""Versioned tables with atomic overwrites and appends.

Spark's overwrite mode deletes the old files before writing the new ones, so a job that fails in
between leaves no readable data. Here each write goes to a new versioned subfolder and is committed
only once Spark has written its `_SUCCESS` marker:

    account_360/000001-all/         superseded
    account_360/000002-all/         current snapshot
    account_360/000003-add-night7/  rows appended to the current snapshot
    account_360/000004-all/         uncommitted (no marker), so ignored
    account_360/_CURRENT            manifest for any reader: current subfolders, or a report's files in order

Data is never deleted. `superseded_folders` lists the versions that a retention policy may expire.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.sources.folders import Folder

_WRITE_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>all|add)(?:-(?P<label>.+))?"
)
CURRENT_POINTER = "_CURRENT"


class FileFormat(NamedTuple):
    """A Spark file format with its write and read options."""

    name: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str]


# ignoreInvalidPartitionPaths lets a single scan read multiple partitioned folders.
PARQUET = FileFormat("parquet", {}, {"ignoreInvalidPartitionPaths": "true"})


class Table:
    """A file-based table with atomic writes.

    Assumes a single writer at a time. A write can have a `label`, such as the name of the input
    batch, which a restarted job can use as an idempotency key to detect an already committed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._format = file_format
        self._partition_by = list(partition_by) or None
        self._folder = Folder(spark, path)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the written rows. `df` may be derived from this table."""
        return self._write(df, "all", label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._write(df, "add", label)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._is_finished(version) for version in self._newest_first())

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            version["label"] == label and self._is_finished(version)
            for version in self._newest_first()
        )

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, or None if it is unlabeled or nothing is committed."""
        return next(
            (
                version["label"]
                for version in self._newest_first()
                if self._is_finished(version)
            ),
            None,
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        paths = self.current_folders()
        if not paths:
            raise FileNotFoundError(f"No finished write under {self.path}")
        return self.read_folders(paths, schema)

    def read_folders(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the snapshot made up of `paths`, as previously returned by `current_folders`."""
        return self.spark.read.load(
            list(paths), self._format.name, schema, **self._format.read_options
        )

    def current_folders(self) -> list[str]:
        """Return the subfolders in the current snapshot, oldest first."""
        paths = []
        for version in filter(self._is_finished, self._newest_first()):
            paths.append(f"{self.path}/{version.string}")
            if version["kind"] == "all":
                break
        return paths[::-1]

    def superseded_folders(self) -> list[str]:
        """Return the subfolders that precede the latest overwrite, oldest first."""
        current_paths = self.current_folders()
        all_paths = [
            f"{self.path}/{version.string}"
            for version in reversed(self._newest_first())
        ]
        return all_paths[: all_paths.index(current_paths[0])] if current_paths else []

    def _write(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        next_version = 1 + max(
            (int(version["number"]) for version in self._newest_first()), default=0
        )
        output_path = f"{self.path}/{next_version:06d}-{kind}" + (
            f"-{label}" if label else ""
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            output_path,
            self._format.name,
            partitionBy=self._partition_by,
            **self._format.write_options,
        )
        entries = [
            path.rpartition("/")[2]
            for path in ([output_path] if kind == "all" else self.current_folders())
        ]
        if self._format is not PARQUET:
            entries = [
                f"{entry}/{name}" for entry in entries for name in self._files_in(entry)
            ]
        self._folder.write_text(
            CURRENT_POINTER, "".join(f"{entry}\n" for entry in entries)
        )
        return self.read_folders([output_path], df.schema)

    def _files_in(self, subfolder: str) -> list[str]:
        return sorted(
            name
            for name in Folder(self.spark, f"{self.path}/{subfolder}").names()
            if name[0] not in "_."
        )

    def _newest_first(self) -> list[re.Match]:
        versions = filter(
            None, map(_WRITE_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return sorted(
            versions, key=lambda version: int(version["number"]), reverse=True
        )

    def _is_finished(self, version: re.Match) -> bool:
        return self._folder.contains(f"{version.string}/_SUCCESS")
