"""A Parquet table that supports upserts without a table format on the classpath."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablefeed.files import list_names
from tablefeed.sources.folders import load, publish_once

# Reduces a DataFrame to one row per key. Re-merging already merged rows must give the same result.
Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer, merge-on-read table stored as numbered loads.

    An upsert writes only its own rows and is idempotent per load number.
    Each subdirectory is named after the range of loads it contains.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Merge

    def upsert(self, df: DataFrame, load_no: int) -> bool:
        """Apply a load. Return False without evaluating ``df`` if the load was already applied."""
        if any(load_no in load_range for load_range in self._live()):
            return False
        return publish_once(self.merge(df), self._folder(range(load_no, load_no + 1)))

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        active_ranges = self._live()
        return (
            self._load(active_ranges)
            if len(active_ranges) == 1
            else self.merge(self._load(active_ranges))
        )

    def unmerged(self) -> DataFrame:
        """Return the stored rows without merging, for callers that filter first or tolerate duplicates."""
        return self._load(self._live())

    def compact(self, keep: int = 1) -> None:
        """Compact the newest subdirectories into one if more than ``keep`` are active.

        Beyond those needed to meet ``keep``, an older subdirectory is included only if it has no more loads than
        the newer ones combined, so each row is rewritten O(log n) times. ``keep=1`` compacts the whole table.
        """
        active_ranges = self._live()
        if len(active_ranges) <= keep:
            return
        first = len(active_ranges) - 2
        while first > 0 and (
            first >= keep
            or len(active_ranges[first - 1])
            <= active_ranges[-1].stop - active_ranges[first].start
        ):
            first -= 1
        publish_once(
            self.merge(self._load(active_ranges[first:])),
            self._folder(range(active_ranges[first].start, active_ranges[-1].stop)),
        )

    def superseded(self) -> list[str]:
        """Return the subdirectories replaced by compaction. They can be deleted once no reader uses them."""
        active_ranges = self._live()
        return [
            self._folder(load_range)
            for load_range in self._stored()
            if load_range not in active_ranges
        ]

    def _stored(self) -> list[range]:
        bounds = (name.split("-") for name in list_names(self.spark, self.path))
        return [range(int(first), int(last) + 1) for first, last in bounds]

    def _live(self) -> list[range]:
        active_ranges: list[range] = []
        for load_range in sorted(
            self._stored(), key=lambda load_range: (load_range.start, -load_range.stop)
        ):
            if not active_ranges or load_range.start >= active_ranges[-1].stop:
                active_ranges.append(load_range)
        return active_ranges

    def _load(self, load_ranges: list[range]) -> DataFrame:
        return load(
            self.spark,
            [self._folder(load_range) for load_range in load_ranges],
            self.schema,
        )

    def _folder(self, load_range: range) -> str:
        return f"{self.path}/{load_range[0]:012d}-{load_range[-1]:012d}"
