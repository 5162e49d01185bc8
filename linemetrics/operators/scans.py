"""Running calculations (prefix scans) that :mod:`.sequences` can evaluate slice by slice.

Each scan defines an ordinary window expression, plus a rule for merging a slice's partial result
with the state carried over from preceding slices.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def _cumulative_frame(
    window: WindowSpec, frame_end: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


class Scan(ABC):
    """Base class for running calculations.

    ``row_window`` spans the rows of one slice, and ``slice_window`` spans the slices of one key.
    """

    def __init__(self, value: Column | str) -> None:
        self.value = _to_column(value)

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return the slice-local result, ignoring preceding slices."""

    def progress(self, row_window: WindowSpec) -> Column:
        """Return the slice-local state up to the current row, as input for :meth:`resumed`."""
        return self.within(row_window)

    def end_state(self, row_window: WindowSpec) -> Column:
        """Return the slice-local state to carry into later slices, read at the slice's last row."""
        return self.progress(row_window)

    @abstractmethod
    def start_state(self, end_state: Column, slice_window: WindowSpec) -> Column:
        """Combine the end states of all preceding slices."""

    @abstractmethod
    def resumed(self, local_state: Column, start_state: Column) -> Column:
        """Merge ``local_state`` with ``start_state`` (null if there is none) into the result."""


class RunningSum(Scan):
    """Cumulative sum of ``value``, including the current row. ``value`` must not be null."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(row_window))

    def start_state(self, end_state: Column, slice_window: WindowSpec) -> Column:
        return F.sum(end_state).over(_cumulative_frame(slice_window, -1))

    def resumed(self, local_state: Column, start_state: Column) -> Column:
        return local_state + F.coalesce(start_state, F.lit(0))


class RunningSumWithReset(Scan):
    """Cumulative sum of ``value`` from the latest ``restart`` row to the current row, inclusive.

    Before the first restart, the sum starts at the key's first row. ``value`` must not be null.
    """

    def __init__(self, value: Column | str, restart: Column | str) -> None:
        super().__init__(value)
        self.restart = _to_column(restart)

    def within(self, row_window: WindowSpec) -> Column:
        total = F.sum(self.value).over(_cumulative_frame(row_window))
        total_before_restart = F.last(
            F.when(self.restart, total - self.value), ignorenulls=True
        )
        return total - F.coalesce(
            total_before_restart.over(_cumulative_frame(row_window)), F.lit(0)
        )

    def progress(self, row_window: WindowSpec) -> Column:
        has_restarted = F.max(self.restart).over(_cumulative_frame(row_window))
        return F.struct(
            self.within(row_window).alias("total"), has_restarted.alias("restarted")
        )

    def start_state(self, end_state: Column, slice_window: WindowSpec) -> Column:
        cross_slice_sum = RunningSumWithReset(
            end_state["total"], end_state["restarted"]
        )
        return F.lag(cross_slice_sum.within(slice_window)).over(slice_window)

    def resumed(self, local_state: Column, start_state: Column) -> Column:
        carried_total = F.when(local_state["restarted"], 0).otherwise(
            F.coalesce(start_state, F.lit(0))
        )
        return local_state["total"] + carried_total


class _RunningSelection(Scan):
    """Select one ``value`` from the cumulative frame. ``before`` excludes the current row."""

    def __init__(self, value: Column | str, before: bool = False) -> None:
        super().__init__(value)
        self.last_row = -1 if before else Window.currentRow

    @abstractmethod
    def pick(self, values: Column) -> Column:
        """Return the aggregate expression that selects one of ``values``."""

    def within(self, row_window: WindowSpec) -> Column:
        return self.pick(self.value).over(_cumulative_frame(row_window, self.last_row))

    def end_state(self, row_window: WindowSpec) -> Column:
        return self.pick(self.value).over(_cumulative_frame(row_window))

    def start_state(self, end_state: Column, slice_window: WindowSpec) -> Column:
        return self.pick(end_state).over(_cumulative_frame(slice_window, -1))


class RunningMax(_RunningSelection):
    """Running maximum of ``value``."""

    pick = staticmethod(F.max)
    resumed = staticmethod(F.greatest)


class RunningMin(_RunningSelection):
    """Running minimum of ``value``."""

    pick = staticmethod(F.min)
    resumed = staticmethod(F.least)


class LastNonNull(_RunningSelection):
    """Last non-null ``value`` (forward fill)."""

    pick = staticmethod(partial(F.last, ignorenulls=True))
    resumed = staticmethod(F.coalesce)


class Lag(Scan):
    """The ``value`` from ``steps`` rows before the current row, or null if there is no such row."""

    def __init__(self, value: Column | str, steps: int = 1) -> None:
        super().__init__(value)
        self.steps = steps

    def within(self, row_window: WindowSpec) -> Column:
        return F.lag(self.value, self.steps).over(row_window)

    def progress(self, row_window: WindowSpec) -> Column:
        rows_before_slice = self.steps + 1 - F.row_number().over(row_window)
        return F.struct(
            self.within(row_window).alias("value"), rows_before_slice.alias("shortfall")
        )

    def end_state(self, row_window: WindowSpec) -> Column:
        lagged_values = [
            F.lag(self.value, offset).over(row_window)
            for offset in range(self.steps - 1, 0, -1)
        ]
        tail_length = F.least(F.row_number().over(row_window), F.lit(self.steps))
        return F.slice(F.array(*lagged_values, self.value), -tail_length, self.steps)

    def start_state(self, end_state: Column, slice_window: WindowSpec) -> Column:
        return F.flatten(
            F.collect_list(end_state).over(slice_window.rowsBetween(-self.steps, -1))
        )

    def resumed(self, local_state: Column, start_state: Column) -> Column:
        rows_before_slice = local_state["shortfall"]
        carried_value = F.try_element_at(start_state, -rows_before_slice)
        return F.when(rows_before_slice > 0, carried_value).otherwise(
            local_state["value"]
        )
