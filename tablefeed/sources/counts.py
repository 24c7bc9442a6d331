"""Per-window row counts pushed down to the database, so planning a batch transfers no table rows.

Window bounds split time into disjoint segments. The database counts each segment, and a window's count is
the sum of the segments it covers, so each row is read once even when windows overlap. Bounds are slots (see
:mod:`tablefeed.functions.instants`) and compile to plain comparisons, avoiding dialect-specific date functions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from tablefeed.settings import Windows, format_timestamp

# Runs queries against the database and returns their combined rows.
FetchAll = Callable[[list[str]], Iterable[Sequence]]

# Fan-out of the two-level CASE expression that assigns rows to segments. Databases limit query size and nesting depth.
BRANCHES = 16

_SLOTS_PER_DAY = 2 * 86_400


def count_windows(
    fetch_all: FetchAll,
    table: str,
    time_column: str,
    windows: Windows,
    window_ids: range,
    is_date: bool = False,
) -> list[int]:
    """Return the row count of each window in ``window_ids``. ``time_column`` must already be quoted.

    A date is treated as midnight. Databases differ in how they compare dates with timestamps, so for date
    columns the bounds are rounded up to midnight and written as dates. This leaves at most one segment per day.
    """
    slot_ranges = [_get_slot_range(windows, window_id) for window_id in window_ids]
    if is_date:
        slot_ranges = [
            tuple(bound + -bound % _SLOTS_PER_DAY for bound in slot_range)
            for slot_range in slot_ranges
        ]
    bounds = sorted({bound for slot_range in slot_ranges for bound in slot_range})
    queries = [
        _build_count_query(table, time_column, bounds, chunk, is_date)
        for chunk in _split_range(range(len(bounds) - 1), BRANCHES**2)
    ]
    counts = Counter(
        {int(segment): int(row_count) for segment, row_count in fetch_all(queries)}
        if queries
        else {}
    )
    cumulative_counts = dict(
        zip(
            bounds,
            accumulate((counts[segment] for segment in range(len(bounds))), initial=0),
        )
    )
    return [
        cumulative_counts[stop] - cumulative_counts[start]
        for start, stop in slot_ranges
    ]


def _get_slot_range(windows: Windows, window_id: int) -> tuple[int, int]:
    """Return a window's start slot (inclusive) and stop slot (exclusive)."""
    start_s = windows.start_of(window_id) // 1000
    end_s = windows.end_of(window_id) // 1000
    return 2 * start_s, 2 * end_s + (not windows.half_open)


def _build_count_query(
    table: str, time_column: str, bounds: Sequence[int], segments: range, is_date: bool
) -> str:
    """Build a query that counts rows per segment, where segment ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def build_comparison(bound: int, on_second_op: str, past_second_op: str) -> str:
        timestamp = format_timestamp(bound // 2 * 1000)
        return f"{time_column} {past_second_op if bound % 2 else on_second_op} '{timestamp.split()[0] if is_date else timestamp}'"

    def build_case_expr(segment_ids: range, step: int) -> str:
        if len(segment_ids) == 1:
            return str(segment_ids.start)
        branches = (
            f"WHEN {build_comparison(bounds[chunk.stop], '<', '<=')} THEN {build_case_expr(chunk, 1)}"
            for chunk in _split_range(segment_ids, step)
        )
        return f"CASE {' '.join(branches)} END"

    time_filter = f"{build_comparison(bounds[segments.start], '>=', '>')} AND {build_comparison(bounds[segments.stop], '<', '<=')}"
    subquery = f"SELECT {build_case_expr(segments, BRANCHES)} AS segment_no FROM {table} WHERE {time_filter}"
    # Use a decimal SUM because COUNT is only 32 bits wide in some databases.
    return f"SELECT segment_no, SUM(CAST(1 AS DECIMAL(19))) AS total FROM ({subquery}) numbered GROUP BY segment_no"


def _split_range(numbers: range, chunk_size: int) -> list[range]:
    return [
        numbers[start : start + chunk_size]
        for start in range(0, len(numbers), chunk_size)
    ]
