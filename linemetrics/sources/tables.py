"""Crash-safe Parquet tables with atomic commits.

Spark's ``append`` and ``overwrite`` modes expose partial writes and can lose a partition in a
crash. Here each write goes to a hidden staging directory and is committed with a single rename.
This requires atomic directory renames. If two writers race to commit the same name, one fails.
"""

from collections.abc import Callable, Collection, Iterable
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from linemetrics.functions.clock import utc_date
from linemetrics.schemas import INSTANT, LONG, TEXT, conform_to_schema, build_schema
from linemetrics.sources.files import Location, ManagedDirectory

# Partition values are dates, or strings combining a date and a bucket.
PartitionValues = Collection[date | str]

# An append's row count (``rows``), the min and max of each ID column, and any custom metadata.
CommitMetadata = dict[str, Any]

_METADATA_FILE = "_record.json"


def _build_partition_filter(column: str, parts: PartitionValues) -> Column:
    literals = ", ".join(
        f"{'DATE' * isinstance(part, date)} '{part}'" for part in parts
    )
    return F.expr(f"{column} IN ({literals})" if parts else "false")


def _get_referenced_versions(manifest: dict[str, Any]) -> set[str]:
    return {path.split("/")[0] for path in manifest["parts"].values() if path}


def _get_max_sequence_number(names: Iterable[str]) -> int:
    return max((int(name) for name in names if name.isdecimal()), default=0)


class ParquetTable:
    """A directory of Parquet files with a declared schema.

    If ``dated_by`` names a timestamp column, files are partitioned by its UTC date.
    """

    def __init__(
        self, folder: Location, schema: StructType, dated_by: str | None = None
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.dated_by = dated_by
        self._declaration = folder / "_table.json"
        self._layout: dict[str, Any] = {}

    def create(self, origin: str | None = None) -> None:
        """Create the table if it does not exist, or raise ValueError on a schema mismatch.

        The table starts empty, or as a shallow clone of the Parquet data at ``origin``. A clone
        reads the source files in place, never modifies them, and writes to its own directory.
        """
        definition = {
            "schema": self.schema.simpleString(),
            "origin": origin,
            **self._layout,
        }
        stored_schema = self._declaration.remember(lambda: definition)["schema"]
        if stored_schema != definition["schema"]:
            raise ValueError(
                f"{self.folder.path} holds {stored_schema}, not {definition['schema']}"
            )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._declaration.exists()

    @cached_property
    def day(self) -> Column:
        """The expression for a row's partition date."""
        is_tz_aware = self.schema[self.dated_by].dataType == INSTANT
        return utc_date(self.dated_by) if is_tz_aware else F.to_date(self.dated_by)

    @property
    def part(self) -> Column:
        """The expression for a row's partition value."""
        return self.day

    def extent_of(self, rows: DataFrame) -> tuple[int, PartitionValues]:
        """Return the row count and distinct partition values of ``rows``."""
        return tuple(rows.agg(F.count("*"), F.collect_set(self.part)).first())

    def read_origin(self, parts: PartitionValues | None = None) -> DataFrame:
        """Read the data the table was cloned from, optionally filtered by partition."""
        if self._origin is None:
            return self._read_folders([])
        df = self.folder.spark.read.schema(self.schema).parquet(self._origin)
        return (
            df
            if parts is None
            else self._where_part(df, _build_partition_filter("part", parts))
        )

    def _where_part(self, rows: DataFrame, condition: Column) -> DataFrame:
        return rows.withColumn("part", self.part).where(condition).drop("part")

    @cached_property
    def _declared(self) -> dict[str, Any]:
        return self._declaration.read_json()

    @property
    def _origin(self) -> str | None:
        return self._declared["origin"]

    def _read_folders(self, folders: list[Location]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            )
            return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(folder.path for folder in folders))

    def _write_hidden(self, rows: DataFrame, *partition_cols: str) -> ManagedDirectory:
        staging_dir = ManagedDirectory(self.folder / "_drafts", "_write")
        rows.write.parquet(staging_dir.path, partitionBy=list(partition_cols))
        return staging_dir


class AppendTable(ParquetTable):
    """An append-only table that any Parquet reader can read as a single dataset.

    Each append records min/max ID statistics, so ID lookups can skip appends that cannot match.
    Unnamed appends get a sequence number, so readers can track progress with a single offset.
    """

    def __init__(
        self, folder: Location, schema: StructType, dated_by: str | None = None
    ) -> None:
        super().__init__(folder, schema, dated_by)
        self._ids = [
            f.name for f in schema if f.name.endswith("_id") and f.dataType == LONG
        ]
        self._records: dict[str, CommitMetadata] = {}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partition dates."""
        read_schema = build_schema(self.schema, append=TEXT, day=DateType())
        df = self.folder.spark.read.schema(read_schema).parquet(self.folder.path)
        if days is not None:
            df = df.where(_build_partition_filter("day", days))
        df = df.drop("append", "day")
        return df.union(self.read_origin(days)) if self._origin else df

    def read_appends(self, names: Iterable[str]) -> DataFrame:
        """Read the rows written by the named appends."""
        return self._read_folders([self.location_of(name) for name in names])

    def read_since(self, offset: int | None) -> tuple[DataFrame, int]:
        """Return rows of numbered appends after ``offset`` (all rows if None) and the new offset."""
        names = self.appends()
        latest_offset = _get_max_sequence_number(names)
        if offset is None:
            return self.read_origin().union(self.read_appends(names)), latest_offset
        return (
            self.read_appends(map(str, range(offset + 1, latest_offset + 1))),
            latest_offset,
        )

    def read_between(
        self, column: str, min_id: int | None, max_id: int | None
    ) -> DataFrame:
        """Read the rows in an inclusive ID range. The result is empty if the bounds are None."""

        def overlaps(metadata: CommitMetadata) -> bool:
            stats_min, stats_max = metadata[column]
            return (
                None not in (stats_min, min_id)
                and stats_min <= max_id
                and min_id <= stats_max
            )

        df = self.read_appends(
            name for name in self.appends() if overlaps(self.record(name))
        )
        if self._origin and overlaps(self._origin_record):
            df = df.union(self.read_origin())
        return df.where(F.col(column).between(min_id, max_id))

    def stream(self) -> DataFrame:
        """Read the appended rows as a stream. An append is never split across micro-batches."""
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)

    def appends(self) -> set[str]:
        """Return the names of all committed appends."""
        return set(map(unquote, self.folder.values_of("append")))

    def location_of(self, name: str) -> Location:
        """Return the directory of the named append."""
        return self.folder / f"append={quote(name, safe='')}"

    def record(self, name: str) -> CommitMetadata:
        """Return an append's commit metadata, scanning its rows only if none is stored."""
        if name not in self._records:
            file = self.location_of(name) / _METADATA_FILE
            self._records[name] = file.remember(
                lambda: self._measured(self.read_appends([name]))
            )
        return self._records[name]

    def highest_id(self, column: str) -> int:
        """Return the maximum ID in ``column``, or 0 if there is none."""
        stats = [self.record(name) for name in self.appends()]
        stats += [self._origin_record] if self._origin else []
        return max((s[column][1] for s in stats if s[column][1] is not None), default=0)

    def append(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Atomically append ``rows`` and return the stored rows.

        Only the first append with a given ``name`` is committed, so retrying it is idempotent.
        """
        if name is None or not self.location_of(name).exists():
            name = self.claim(rows, name)
        return self.read_appends([name])

    def claim(self, rows: DataFrame, name: str | None, **notes: Any) -> str:
        """Append as ``name`` or the next sequence number. Raise FileExistsError on conflict."""
        observation = Observation()
        rows = conform_to_schema(rows, self.schema)
        partition_cols = []
        if self.dated_by:
            rows, partition_cols = self._by_day(rows), ["day"]
        rows = rows.observe(observation, *self._measures)
        if self.dated_by:
            # Sort by ID so that lookups can skip most row groups using Parquet statistics.
            rows = rows.sortWithinPartitions("day", *self._ids[:1])
        staging_dir = self._write_hidden(rows, *partition_cols)
        metadata = observation.get | notes
        (staging_dir / _METADATA_FILE).write_json(metadata)
        name = self._publish(staging_dir, name)
        self._records[name] = metadata
        return name

    def prepare_appends(
        self, rows: DataFrame, column: str
    ) -> dict[int, Callable[[], object]]:
        """Stage one uncommitted append per distinct value of an integer column, in a single job.

        Return a mapping from each value to the callback that commits its append.
        """
        rows = conform_to_schema(rows, build_schema(self.schema, **{column: LONG}))
        partition_cols = [column]
        if self.dated_by:
            rows = self._by_day(rows, column)
            partition_cols = [column, "day"]
        staging_dir = self._write_hidden(rows, *partition_cols)
        values = sorted(map(int, staging_dir.values_of(column)))
        return {
            value: partial(self._publish, staging_dir / f"{column}={value}")
            for value in values
        }

    def _by_day(self, rows: DataFrame, *within: str) -> DataFrame:
        # Rebalance to write small date partitions as one file and split large ones across many.
        return rows.withColumn("day", self.day).hint("rebalance", *within, "day")

    def _publish(self, staging_dir: Location, name: str | None = None) -> str:
        name = (
            str(_get_max_sequence_number(self.appends()) + 1) if name is None else name
        )
        staging_dir.publish_as(self.location_of(name))
        return name

    @cached_property
    def _measures(self) -> list[Column]:
        id_ranges = (
            F.expr(f"array(min({name}), max({name})) AS {name}") for name in self._ids
        )
        return [F.count("*").alias("rows"), *id_ranges]

    def _measured(self, rows: DataFrame) -> CommitMetadata:
        return rows.agg(*self._measures).first().asDict()

    @cached_property
    def _origin_record(self) -> CommitMetadata:
        return (self.folder / _METADATA_FILE).remember(
            lambda: self._measured(self.read_origin())
        )


class SequencedAppendTable(AppendTable):
    """An append-only table for frequent small batches that lists its directory only once.

    Named appends are not supported. Sequence numbers are contiguous, so new appends from any
    writer are discovered by probing for the next number.
    """

    def appends(self) -> set[str]:
        while self.location_of(name := str(len(self._numbers) + 1)).exists():
            self._numbers.add(name)
        return self._numbers.copy()

    def claim(self, rows: DataFrame, name: str | None, **notes: Any) -> str:
        if name is not None:
            raise ValueError(
                f"the appends of {self.folder.path} are numbered and take no name"
            )
        return super().claim(rows, name, **notes)

    @cached_property
    def _numbers(self) -> set[str]:
        return set(map(str, range(1, _get_max_sequence_number(super().appends()) + 1)))


class VersionedTable(ParquetTable):
    """A table that supports full and partition overwrites with snapshot isolation for readers.

    Data is partitioned by date, by ``line_id`` hashed into ``buckets``, or both. Each write adds a
    version containing the new files and a manifest of all partition paths. A version can also
    store custom metadata (``notes``), such as a cursor, that must commit atomically with the data.

    A long-running job deletes only the versions it wrote, once they have been unreferenced for
    longer than ``retention``, which gives readers time to finish.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        dated_by: str | None = None,
        buckets: int | None = None,
        retention: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(folder, schema, dated_by)
        self._layout = {"buckets": buckets}
        self._retention = retention
        self._own_versions: dict[str, ManagedDirectory] = {}
        self._unused_since: dict[str, datetime] = {}

    @property
    def buckets(self) -> int | None:
        """The number of buckets the table was created with."""
        return self._declared.get("buckets")

    @cached_property
    def part(self) -> Column:
        """The expression for a row's partition value, such as ``2024-01-31_7``."""
        return self.part_on(self.day) if self.dated_by else self.part_on()

    def part_on(self, *day: Column) -> Column:
        """Build the partition value expression from ``day`` and the ``line_id`` bucket, if any."""
        bucket = (
            [F.pmod(F.hash("line_id"), F.lit(self.buckets))] if self.buckets else []
        )
        return F.concat_ws("_", *day, *bucket)

    def read(self, parts: PartitionValues | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        manifest = self._manifest()
        paths = manifest["parts"]
        selected_parts = paths if parts is None else set(map(str, parts))
        df = self._read_folders(
            [self.folder / paths[p] for p in selected_parts if paths.get(p)]
        )
        if not (self._origin and manifest["shows_origin"]):
            return df
        origin_df = self.read_origin(None if parts is None else selected_parts)
        if paths:
            origin_df = self._where_part(
                origin_df, ~_build_partition_filter("part", paths)
            )
        return df.union(origin_df)

    def version(self) -> int:
        """Return the current version number, or 0 if the table has never been written."""
        return _get_max_sequence_number(self.folder.values_of("version"))

    def notes(self) -> dict[str, Any]:
        """Return the latest committed value of each custom metadata key."""
        return self._manifest()["notes"]

    def parts_from(self, start_parts: Collection[str]) -> list[str]:
        """Return written partitions dated on or after any of ``start_parts`` in the same bucket."""
        earliest = {
            part.partition("_")[2]: part for part in sorted(start_parts, reverse=True)
        }
        written = ((part, part.partition("_")[2]) for part in self._manifest()["parts"])
        return [
            part
            for part, bucket in written
            if bucket in earliest and part >= earliest[bucket]
        ]

    def changed_since(self, version: int) -> list[str] | None:
        """Return the partitions overwritten after ``version``, or None after a full overwrite."""
        manifest = self._manifest()
        if manifest["whole_at"] > version:
            return None
        return [
            part
            for part, changed_at in manifest["changed_at"].items()
            if changed_at > version
        ]

    def replace(
        self, rows: DataFrame, parts: PartitionValues | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table, or only ``parts`` and the partitions present in ``rows``."""
        version = self.version() + 1
        manifest = self._manifest(version - 1)
        name = f"version={version}"
        rows = conform_to_schema(rows, self.schema)
        if self.dated_by or self.buckets:
            # Rebalance to write small partitions as one file and split large ones across many.
            rebalanced_df = rows.withColumn("part", self.part).hint("rebalance", "part")
            staging_dir = self._write_hidden(rebalanced_df, "part")
            new_paths = {
                part: f"{name}/part={part}" for part in staging_dir.values_of("part")
            }
        else:
            staging_dir, new_paths = self._write_hidden(rows), {"all": name}
        if parts is None:
            manifest |= {"shows_origin": False, "parts": new_paths, "whole_at": version}
        else:
            changes = dict.fromkeys(map(str, parts)) | new_paths
            manifest["parts"] |= changes
            manifest["changed_at"] |= dict.fromkeys(changes, version)
        manifest["notes"] |= notes
        (staging_dir / "_manifest.json").write_json(manifest)
        staging_dir.publish_as(self.folder / name)
        self._remove_expired(in_use=_get_referenced_versions(manifest))
        self._own_versions[name] = staging_dir

    def unused_versions(self) -> list[str]:
        """Return the paths of unreferenced old versions, including those from previous runs."""
        current_version = self.version()
        in_use = _get_referenced_versions(self._manifest(current_version))
        older = sorted(
            n for n in map(int, self.folder.values_of("version")) if n < current_version
        )
        names = (f"version={version}" for version in older)
        return [(self.folder / name).path for name in names if name not in in_use]

    def _remove_expired(self, in_use: set[str]) -> None:
        now = datetime.now(UTC)
        for name in self._own_versions.keys() - in_use:
            if now - self._unused_since.setdefault(name, now) > self._retention:
                self._own_versions.pop(name).remove()
                del self._unused_since[name]

    def _manifest(self, version: int | None = None) -> dict[str, Any]:
        version = self.version() if version is None else version
        manifest = dict(
            shows_origin=True, parts={}, notes={}, whole_at=version, changed_at={}
        )
        if version:
            manifest |= (
                self.folder / f"version={version}" / "_manifest.json"
            ).read_json()
        return manifest
