"""Assign rows to windows arithmetically, avoiding a range join against a table of windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefeed.functions.instants import as_long, bound_slot, ceil_div, floor_div
from tablefeed.settings import Windows


@dataclass(frozen=True)
class WindowGrid:
    """Column-based equivalent of :class:`Windows`, allowing settings to vary per row."""

    start_ms: Column
    size_s: Column
    jump_s: Column
    delay_s: Column
    half_open: bool = False

    @classmethod
    def of(cls, windows: Windows) -> WindowGrid:
        """Build a grid that applies the same window settings to every row."""
        settings = (windows.start_ms, windows.size_s, windows.jump_s, windows.delay_s)
        return cls(*map(as_long, settings), windows.half_open)

    @classmethod
    def from_columns(cls) -> WindowGrid:
        """Build a grid from each row's ``start_ms``, ``size_s``, ``jump_s`` and ``delay_s`` columns."""
        return cls(
            *(
                as_long(F.col(name))
                for name in ("start_ms", "size_s", "jump_s", "delay_s")
            )
        )

    def start_of(self, window_id: Column) -> Column:
        return self.start_ms + 1000 * self.jump_s * window_id

    def end_of(self, window_id: Column) -> Column:
        return self.start_of(window_id) + 1000 * self.size_s

    def release_of(self, window_id: Column) -> Column:
        return self.end_of(window_id) + 1000 * self.delay_s

    def due_count(self, clock_ms: int) -> Column:
        """Return the number of windows due as of ``clock_ms``."""
        since_first_release_ms = clock_ms - self.release_of(F.lit(0))
        return F.greatest(
            F.lit(0), floor_div(since_first_release_ms, 1000 * self.jump_s) + 1
        )

    def first_holding(self, slot: Column) -> Column:
        """Return the id of the first window that does not end before ``slot``."""
        slots_past_first_end = (
            slot - bound_slot(self.start_ms) - 2 * self.size_s + int(self.half_open)
        )
        return F.greatest(F.lit(0), ceil_div(slots_past_first_end, 2 * self.jump_s))

    def last_holding(self, slot: Column) -> Column:
        """Return the id of the last window that does not start after ``slot``.

        The slot belongs to every window from :meth:`first_holding` through this one. The range is
        empty if the slot falls between windows or before the first window.
        """
        return floor_div(slot - bound_slot(self.start_ms), 2 * self.jump_s)
