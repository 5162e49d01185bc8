"""Skew-tolerant running calculations over ordered rows per key.

A plain window sorts all rows of a key in one task, and one fast machine can account for a third of
the table. Skewed keys are therefore split into slices of consecutive rows, and each slice is
scanned independently with an ordinary window. The end states, one row per slice, are then combined
into the start state of each following slice. Results do not depend on the slice boundaries, and
keys that are not skewed are not split.

    Sequences.of(events, MACHINE_KEYS, ["event_id"]).scan(prev_status=Lag("status_code")).rows
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linemetrics.operators.scans import Scan
from linemetrics.session import checkpoint_dataframe, get_shuffle_partitions

# A slice is identified by a key number (null if the key is not split) and its index within the key.
KEY_NUMBER = "_key_number"
SLICE_NUMBER = "_slice_number"
SLICE_KEYS = [KEY_NUMBER, SLICE_NUMBER]

MIN_SLICE_ROWS_SETTING = "spark.linemetrics.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Limits the number of slice boundaries and start states, both of which are broadcast.
MAX_SLICES = 100_000

_MAX_STRAGGLER_SHARE = 1 / 6
_MAX_STRAGGLER_ROWS = 5_000_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 100


@dataclass(frozen=True)
class Sequences:
    """Rows that form one ordered sequence per key. Chained scans share a single shuffle."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool = False
    descending: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_key_rows: int | None = None,
    ) -> "Sequences":
        """Build sequences from ``df``, splitting skewed keys into slices.

        The ``order`` columns must uniquely identify a row within its key. Key sizes are estimated
        eagerly by a lightweight job, unless ``max_key_rows`` shows that no key is large.
        """
        spark = df.sparkSession
        min_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        if max_key_rows is not None and max_key_rows <= min_rows:
            return cls.uncut(df, keys, order)
        sample, weight = _sample_rows(df.select(*keys), min_rows)
        total, largest = (size * weight for size in key_sizes(sample, keys))
        num_partitions = get_shuffle_partitions(spark)
        if largest <= max(min_rows, _skew_threshold(total, num_partitions)):
            return cls.uncut(df, keys, order)
        num_slices = min(_SLICES_PER_TASK * num_partitions, MAX_SLICES)
        bounds = checkpoint_dataframe(
            _slice_boundaries(df, keys, order, max(min_rows, total / num_slices))
        )
        # An explicit partition count stops adaptive query execution from coalescing the slices,
        # which it would do when a key's rows are similar and compress to a very small size.
        sliced = _with_slices(df, keys, order, bounds).repartition(
            num_partitions, *SLICE_KEYS, *keys
        )
        return cls(sliced, keys, order, is_cut=True)

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Build unsplit sequences for keys with a bounded row count, such as one row per hour."""
        unsplit = df.selectExpr(
            "*", f"BIGINT(NULL) AS {KEY_NUMBER}", f"0 AS {SLICE_NUMBER}"
        )
        return cls(unsplit, keys, order)

    def window(self) -> WindowSpec:
        """Return a window partitioned by slice and sorted in scan order."""
        partition_cols = [*SLICE_KEYS, *self.keys] if self.is_cut else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self._directed(self.order))

    def reversed(self) -> "Sequences":
        """Return the same sequences with the scan order reversed."""
        return replace(self, descending=not self.descending)

    def where(self, condition: Column) -> "Sequences":
        """Filter the sequences to rows that match ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def only_cut(self) -> "Sequences":
        """Filter to the keys that were split into slices."""
        return self.where(F.col(KEY_NUMBER).isNotNull())

    def scan(self, **scans: Scan) -> "Sequences":
        """Add one column per scan."""
        window = self.window()
        if not self.is_cut:
            results = {name: scan.within(window) for name, scan in scans.items()}
            return replace(self, rows=self.rows.withColumns(results))

        partials = {name: scan.progress(window) for name, scan in scans.items()}
        results = {
            name: scan.resumed(F.col(name), F.col(f"_start.{name}"))
            for name, scan in scans.items()
        }
        start_states = F.broadcast(checkpoint_dataframe(self._start_states(scans)))
        df = (
            self.rows.withColumns(partials)
            .join(start_states, SLICE_KEYS, "left")
            .withColumns(results)
        )
        return replace(self, rows=df.drop("_start"))

    def _start_states(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the start state of each slice of a split key (at most about ``MAX_SLICES`` rows)."""
        skewed = self.only_cut()
        window = skewed.window()
        end_states = skewed.rows.select(
            *SLICE_KEYS,
            is_last_row(window).alias("_is_last"),
            *(scan.end_state(window).alias(name) for name, scan in scans.items()),
        )
        key_window = Window.partitionBy(KEY_NUMBER).orderBy(
            *self._directed([SLICE_NUMBER])
        )
        state_cols = {
            name: scan.start_state(F.col(name), key_window)
            for name, scan in scans.items()
        }
        start_states = end_states.where("_is_last").withColumns(state_cols)
        return start_states.select(*SLICE_KEYS, F.struct(*state_cols).alias("_start"))

    def _directed(self, columns: Sequence[str]) -> list[Column | str]:
        return [F.desc(name) if self.descending else name for name in columns]


def is_last_row(window: WindowSpec) -> Column:
    """Return whether the row is the last in its window partition."""
    return F.lead(F.lit(False), default=True).over(window)


def key_sizes(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the row count of the largest key."""
    total, largest = (
        df.groupBy(*keys).count().selectExpr("sum(count)", "max(count)").first()
    )
    return total or 0, largest or 0


def _skew_threshold(total_rows: float, num_partitions: int) -> float:
    """Return the maximum number of rows a key can have without being split.

    This is the average partition size, or more if the extra passes would take longer than the
    single straggler task.
    """
    straggler_limit = min(total_rows * _MAX_STRAGGLER_SHARE, _MAX_STRAGGLER_ROWS)
    return max(total_rows / num_partitions, straggler_limit)


def _sample_rows(df: DataFrame, rows_per_slice: float) -> tuple[DataFrame, float]:
    """Return a small random sample and the number of rows that each sampled row represents.

    The sample only affects how keys are split, not the scan results.
    """
    weight = max(1.0, rows_per_slice / _SAMPLES_PER_SLICE)
    return df.sample(fraction=1 / weight, seed=0), weight


def _sort_key(order: Sequence[str]) -> Column:
    return (F.struct(*order) if len(order) > 1 else F.col(order[0])).alias("_position")


def _slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: float
) -> DataFrame:
    """For each large key, return the ordered sort key values at which a new slice starts."""
    sample, weight = _sample_rows(df.select(*keys, _sort_key(order)), rows_per_slice)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    return (
        sample.withColumn("_part", F.floor((rank - 1) * weight / rows_per_slice))
        .where(F.col("_part") > 0)
        .groupBy(*keys, "_part")
        .agg(F.min("_position").alias("_position"))
        .groupBy(*(F.col(key).alias(f"_cut_{key}") for key in keys))
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        .coalesce(1)
        .withColumn(KEY_NUMBER, F.monotonically_increasing_id())
    )


def _with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bounds: DataFrame
) -> DataFrame:
    """Assign each row to a slice by binary search over its key's slice boundaries.

    Never filter on the slice number: predicate pushdown would inline every step of the search
    into the next, growing the expression exponentially.
    """
    max_bound_count = bounds.agg(F.max(F.size("_cuts"))).first()[0] or 0
    join_condition = [F.col(key).eqNullSafe(F.col(f"_cut_{key}")) for key in keys]
    sliced = df.join(F.broadcast(bounds), join_condition, "left").select(
        "*", _sort_key(order), F.lit(0).alias(SLICE_NUMBER)
    )
    for step in (2**bit for bit in reversed(range(max_bound_count.bit_length()))):
        reaches_bound = f"get(_cuts, {SLICE_NUMBER} + {step - 1}) <= _position"
        sliced = sliced.withColumn(
            SLICE_NUMBER, F.expr(f"{SLICE_NUMBER} + if({reaches_bound}, {step}, 0)")
        )
    return sliced.select(*df.columns, *SLICE_KEYS)
