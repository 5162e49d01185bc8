"""Fault injection helpers that simulate crashes and corrupt files."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from linemetrics.sources.files import Location


@contextmanager
def crash_before_publishing(table: str) -> Iterator[None]:
    """Inject a crash before rows are published to ``table``, and assert that the block raises."""
    original_publish = Location.publish_as

    def publish_or_crash(staged: Location, target: Location) -> None:
        if f"/{table}/_drafts/" in staged.path:
            raise OSError("simulated crash")
        original_publish(staged, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Location, "publish_as", publish_or_crash)
        yield


@contextmanager
def crash_after_batch() -> Iterator[None]:
    """Inject a crash between a micro-batch and its checkpoint commit, and assert that the block raises."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(
        writer: DataStreamWriter, process_batch
    ) -> DataStreamWriter:
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("simulated crash")

        return original_foreach_batch(writer, process_and_crash)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        yield


@contextmanager
def unreadable(folder: Location) -> Iterator[None]:
    """Temporarily corrupt the existing data files in ``folder``, so the block fails if it reads one."""
    contents = {
        file: file.read_bytes() for file in Path(folder.path).rglob("part-*.parquet")
    }
    assert contents
    mtimes = {file: file.stat().st_mtime_ns for file in contents}

    def write_preserving_mtime(file: Path, content: bytes) -> None:
        file.write_bytes(content)
        os.utime(file, ns=(mtimes[file], mtimes[file]))

    for file, content in contents.items():
        write_preserving_mtime(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            write_preserving_mtime(file, content)
