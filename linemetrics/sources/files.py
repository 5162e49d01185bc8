"""Helpers for directories and small JSON files on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linemetrics.session import get_checkpoint_dir


class Location:
    """A path to a file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _apache(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.{class_name}")

    @cached_property
    def _handle(self) -> Any:
        return self._apache("hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> Any:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._handle).getLength()

    def values_of(self, column: str) -> list[str]:
        """Return the sorted partition values of the ``column=value`` subdirectories."""
        paths = self._apache("hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._handle)
        )
        # Fetch the listing as one "{uri,uri}" string to avoid Py4J round trips for each entry.
        listing = self._apache("commons.lang3.ArrayUtils").toString(paths)
        uris = re.split(r",(?=[\w+.-]+:/)", listing[1:-1])
        parsed_names = (uri.rpartition("/")[2].partition("=") for uri in uris)
        return sorted(value for key, _, value in parsed_names if key == column)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._handle)

    def renames_atomically(self) -> bool:
        """Return whether directory renames are atomic. Object stores rename file by file."""
        return self._system.getUri().getScheme() in ("file", "hdfs", "viewfs")

    def publish_as(self, target: "Location") -> None:
        """Commit a completed file or directory by renaming it. ``target`` must not exist."""
        if not target.exists() and self._system.rename(self._handle, target._handle):
            # If a concurrent job just created the target, Hadoop moves the source inside it.
            nested_path = target / self.path.rpartition("/")[2]
            if not (self._system.isDirectory(target._handle) and nested_path.exists()):
                return
            self._system.rename(nested_path._handle, self._handle)
        if target.exists():
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime"
            )
        raise OSError(f"could not rename {self.path} to {target.path}")

    def read_json(self) -> Any:
        """Read and parse this file as JSON."""
        stream = self._system.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically create this file with ``value`` serialized as JSON."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def remember(self, default_factory: Callable[[], Any]) -> Any:
        """Read this JSON file, first creating it from ``default_factory`` if it is missing."""
        if not self.exists():
            with suppress(FileExistsError):
                self.write_json(default_factory())
        return self.read_json()


class ManagedDirectory(Location):
    """A uniquely named directory owned by this process, and the only kind it may delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._now_at: Location = self

    def publish_as(self, target: Location) -> None:
        super().publish_as(target)
        self._now_at = target

    def remove(self) -> None:
        """Delete the directory, using its final path if it has been published."""
        self._system.delete(self._now_at._handle, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._system.deleteOnExit(self._now_at._handle)


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Return a unique scratch location under the session's checkpoint directory."""
    return ManagedDirectory(Location(spark, get_checkpoint_dir(spark)), prefix)


def written_out(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in a scratch directory, deleted on application exit, and read it back."""
    scratch_dir = create_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(scratch_dir.path)
    scratch_dir.remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)
