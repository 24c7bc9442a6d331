"""A read-through cache that shares one scan of a table among all of its consumer groups.

The first group to need a time range caches it in the shared directory, and the others read from that cache entry.
An entry serves a window only if it was read after that window became due, so no group sees fewer rows than it
would by reading the table itself, regardless of the other groups' delays. Entries no group can use are evicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablefeed.files import discard, mark_temporary
from tablefeed.operators.rows import filter_time_range
from tablefeed.plans.staging import new_staging_path
from tablefeed.settings import FeedSpec, Windows
from tablefeed.sources.folders import save
from tablefeed.sources.tables import Table


class _CachedRange(NamedTuple):
    """The rows in ``[start_ms, stop_ms)`` as of ``read_ms``. Both bounds are whole seconds."""

    start_ms: int
    stop_ms: int
    read_ms: int
    folder: str
    rows: DataFrame

    def is_fresh_for(self, windows: Windows, last_window_id: int) -> bool:
        """Return whether every window up to ``last_window_id`` that can contain these rows was due when they were read."""
        return self.read_ms >= windows.release_of(
            min(last_window_id, windows.first_from(self.stop_ms) - 1)
        )


class SharedReadCache:
    """Cached ranges of one table, shared by consumer groups in one job. Thread-safe; groups may run in any order."""

    def __init__(self, spark: SparkSession, table: Table, specs: Sequence[FeedSpec]):
        self.spark, self.table = spark, table
        self._next = {spec.consumer: (spec.windows, 0) for spec in specs}
        self._copies: list[_CachedRange] = []
        self._lock = Lock()

    def rows(self, spec: FeedSpec, window_ids: range, clock_ms: int) -> DataFrame:
        """Return the rows in the time range of a group's next windows, scanning the table only on cache misses."""
        low_ms, high_ms = (
            bound // 1000 * 1000 for bound in spec.windows.span(window_ids)
        )
        parts = []
        with self._lock:
            self._next[spec.consumer] = (spec.windows, window_ids.start)
            while low_ms <= high_ms:
                fresh_entries = [
                    cached
                    for cached in self._copies
                    if cached.is_fresh_for(spec.windows, window_ids[-1])
                ]
                entry = next(
                    (
                        cached
                        for cached in fresh_entries
                        if cached.start_ms <= low_ms < cached.stop_ms
                    ),
                    None,
                )
                if entry is None:
                    stop_ms = min(
                        [
                            high_ms + 1000,
                            *(
                                cached.start_ms
                                for cached in fresh_entries
                                if cached.start_ms > low_ms
                            ),
                        ]
                    )
                    entry = self._read(spec.time_column, low_ms, stop_ms, clock_ms)
                parts.append(
                    filter_time_range(entry.rows, spec.time_column, low_ms, high_ms)
                )
                low_ms = entry.stop_ms
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
        )

    def advance(self, spec: FeedSpec, next_window_id: int) -> None:
        """Record that a group has finished all windows before ``next_window_id`` and evict unneeded entries."""
        with self._lock:
            self._next[spec.consumer] = (spec.windows, next_window_id)
            evicted_folders = {
                entry.folder for entry in self._copies if not self._is_needed(entry)
            }
            self._copies = [
                entry for entry in self._copies if entry.folder not in evicted_folders
            ]
        for folder in evicted_folders:
            discard(self.spark, folder)

    def _is_needed(self, entry: _CachedRange) -> bool:
        return any(
            windows.start_of(window_id) < entry.stop_ms
            and entry.is_fresh_for(windows, window_id)
            for windows, window_id in self._next.values()
        )

    def _read(
        self, time_column: str, start_ms: int, stop_ms: int, clock_ms: int
    ) -> _CachedRange:
        end_exclusive = True
        rows = self.table.scan(
            self.spark, time_column, start_ms, stop_ms, end_exclusive
        )
        folder = new_staging_path(self.spark, "shared-read")
        self._copies.append(
            _CachedRange(start_ms, stop_ms, clock_ms, folder, save(rows, folder))
        )
        mark_temporary(folder)
        return self._copies[-1]
