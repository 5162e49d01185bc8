"""Replay a stored table through a streaming job to test the job on historical data."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemetrics.functions.literals import array_literal
from linemetrics.operators.events import list_batch_numbers
from linemetrics.session import setting, use_microsecond_timestamps
from linemetrics.sources.files import create_scratch_dir
from linemetrics.sources.store import Store
from linemetrics.sources.tables import AppendTable

# A function that starts a streaming job, given a store, a stream and ``every``.
StreamingJob = Callable[..., StreamingQuery]

# With one concurrent writer per output partition, a task can skip sorting its rows by partition.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 16


class Replay:
    """Publishes rows to a landing table in batches, ordered by the integer ``column``.

    ``cuts`` holds the inclusive upper bounds of the batches, in ascending order. One Spark job stages
    all batches, and each is then delivered as a single micro-batch.
    """

    def __init__(self, rows: DataFrame, column: str, cuts: Sequence[int]) -> None:
        self.cuts = list(cuts)
        spark = rows.sparkSession
        self._folder = create_scratch_dir(spark, "replay")
        self._landing = AppendTable(self._folder, rows.schema)
        self._landing.create()
        batch_index = F.size(
            F.filter(
                array_literal(self.cuts, "long"), lambda bound: bound < F.col(column)
            )
        )
        with use_microsecond_timestamps(spark), setting(
            spark, _MAX_FILE_WRITERS_KEY, _MAX_FILE_WRITERS
        ):
            self._waiting = self._landing.prepare_appends(
                rows.withColumn("part", batch_index), "part"
            )

    @classmethod
    def in_parts(cls, rows: DataFrame, column: str, num_batches: int = 3) -> "Replay":
        """Create a replay with ``num_batches`` batches of roughly equal size."""
        fractions = [i / num_batches for i in range(1, num_batches + 1)]
        upper_bounds = (
            rows.agg(F.percentile_approx(column, fractions, 100)).first()[0] or []
        )
        return cls(rows, column, upper_bounds[:-1])

    @classmethod
    def by_delivery(cls, feed: DataFrame) -> "Replay":
        """Create a replay of a feed with one batch per ``batch_no``."""
        return cls(feed, "batch_no", list_batch_numbers(feed))

    def play(self, job: StreamingJob, store: Store, through: int | None = None) -> None:
        """Run ``job`` on the batches up to the bound ``through`` (all by default), then stop it.

        After a partial replay, the next call restarts the job and continues with the remaining
        batches. Omitting ``through`` finishes the replay and deletes its files.
        """
        last_index = len(self.cuts) if through is None else self.cuts.index(through)
        publish_callbacks = [
            self._waiting.pop(index)
            for index in list(self._waiting)
            if index <= last_index
        ]
        start_query = partial(job, store, self._landing.stream())
        if self._folder.renames_atomically():
            query = start_query(every=timedelta(0))
            try:
                for publish in publish_callbacks:
                    publish()
                    query.processAllAvailable()
            finally:
                query.stop()
        else:
            # Without atomic renames a running job could read a partial batch, so publish first.
            for publish in publish_callbacks:
                publish()
                start_query(every=None).awaitTermination()
        if through is None:
            self._folder.remove()
