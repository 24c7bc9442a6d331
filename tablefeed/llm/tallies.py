"""Map-side pre-aggregation of counts to reduce shuffle volume."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

# Flush buffered counts once they reach this many distinct keys, to bound task memory.
TALLY_KEYS = 1_000_000


class CountAggregator:
    """Partial sums of ``count`` by key. A key may be emitted more than once, so Spark must do the final aggregation."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)
        self.parts: list[pa.Table] = []

    def add(
        self, columns: Mapping[str, np.ndarray | pa.Array], **constants: pa.Scalar
    ) -> Iterator[pa.RecordBatch]:
        """Buffer counts and yield batches if the buffer is full. ``constants`` supplies fixed-value key columns."""
        partial_counts = _sum_by_keys(
            pa.table(columns), [key for key in self.keys if key not in constants]
        )
        for name, value in constants.items():
            partial_counts = partial_counts.append_column(
                name, pa.repeat(value, len(partial_counts))
            )
        self.parts.append(partial_counts.select([*self.keys, "count"]))
        if sum(map(len, self.parts)) >= 2 * TALLY_KEYS:
            self.parts = [_sum_by_keys(pa.concat_tables(self.parts), self.keys)]
            if len(self.parts[0]) >= TALLY_KEYS:
                yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Yield all buffered counts and clear the buffer."""
        parts, self.parts = self.parts, []
        if parts:
            yield from _sum_by_keys(pa.concat_tables(parts), self.keys).to_batches(
                2**16
            )


def _sum_by_keys(counts: pa.Table, keys: list[str]) -> pa.Table:
    sums = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "count"}).select([*keys, "count"])
