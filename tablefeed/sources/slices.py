"""Partition a database read into slices with equal row counts, using boundaries computed by the database.

Time ranges alone cannot split a bulk load in which many rows share a timestamp, so rows are ranked by
time and key together. One query returns the row count and a second returns the slice boundary rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import takewhile

# Executes a SQL query and returns its rows.
Fetch = Callable[[str], list[Sequence]]

# Boundary values from the table are inlined into SQL, so only allow text that needs no escaping in any dialect.
_SAFE_LITERAL_PATTERN = r"[A-Za-z0-9 _.:/@+-]+"


def build_slice_predicates(
    fetch: Fetch,
    table: str,
    condition: str,
    columns: Sequence[str],
    num_slices: int,
    supports_window_order: bool = True,
) -> list[str]:
    """Build up to ``num_slices`` predicates such that every row matches exactly one, even with concurrent inserts.

    Among rows matching ``condition``, slice sizes differ by at most one, except where rows tie on all of the
    quoted ``columns``. Nulls sort first. A column whose boundary values have no safe SQL literal is skipped, along
    with all later columns. Disable ``supports_window_order`` if the database rejects ``ORDER BY`` inside ``OVER``.
    """
    # Use SUM because COUNT is only 32 bits wide in some databases.
    ((row_count,),) = fetch(
        f"SELECT SUM(CAST(1 AS DECIMAL(19))) AS total FROM {table} WHERE {condition}"
    )
    boundary_ranks = sorted(
        {1 + int(row_count or 0) * i // num_slices for i in range(num_slices)} - {1}
    )
    if not boundary_ranks:
        return ["1 = 1"]
    select_list = ", ".join(columns)
    order_by = ", ".join(
        f"CASE WHEN {column} IS NULL THEN 0 ELSE 1 END, {column}" for column in columns
    )
    source_sql = f"{table} WHERE {condition}"
    if supports_window_order:
        ranked_query = f"SELECT ROW_NUMBER() OVER (ORDER BY {order_by}) AS row_rank, {select_list} FROM {source_sql}"
    else:
        sorted_subquery = f"(SELECT {select_list} FROM {source_sql} ORDER BY {order_by} OFFSET 0 ROWS) in_order"
        ranked_query = f"SELECT ROW_NUMBER() OVER () AS row_rank, {select_list} FROM {sorted_subquery}"
    boundary_rows = fetch(
        f"SELECT * FROM ({ranked_query}) ranked WHERE row_rank IN ({', '.join(map(str, boundary_ranks))})"
    )

    boundary_values = [row[1:] for row in sorted(boundary_rows, key=lambda row: row[0])]
    # Truncating timestamps to microseconds can reorder rows, so re-sort, unless text requires the database's collation.
    if not any(isinstance(value, str) for row in boundary_values for value in row):
        boundary_values.sort(
            key=lambda row: [(value is not None, value) for value in row]
        )
    boundaries = [list(map(_to_sql_literal, row)) for row in boundary_values]
    prefix_length = min(
        (len(list(takewhile(bool, boundary))) for boundary in boundaries), default=0
    )
    boundaries = list(
        dict.fromkeys(
            tuple(zip(columns, boundary[:prefix_length]))
            for boundary in boundaries
            if prefix_length
        )
    )
    lower_bounds = ["1 = 1", *map(_from, boundaries)]
    upper_bounds = [*map(_before, boundaries), "1 = 1"]
    return [f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)]


def _before(cut: Sequence[tuple[str, str]]) -> str:
    if not cut:
        return "1 = 0"
    (column, value), tiebreaker = cut[0], _before(cut[1:])
    if value == "NULL":
        return f"({column} IS NULL AND {tiebreaker})"
    return f"({column} IS NULL OR {column} <= {value} AND ({column} < {value} OR {tiebreaker}))"


def _from(cut: Sequence[tuple[str, str]]) -> str:
    if not cut:
        return "1 = 1"
    (column, value), tiebreaker = cut[0], _from(cut[1:])
    if value == "NULL":
        return f"({column} IS NOT NULL OR {tiebreaker})"
    return f"({column} >= {value} AND ({column} > {value} OR {tiebreaker}))"


def _to_sql_literal(value: object) -> str | None:
    if value is None:
        return "NULL"
    if (
        isinstance(value, (int, float, Decimal))
        and not isinstance(value, bool)
        and math.isfinite(value)
    ):
        return str(value)
    if isinstance(value, datetime) and value.microsecond % 1000 == 0:
        # Some timestamp types reject more than three fractional digits, even trailing zeros.
        value = value.isoformat(" ", "milliseconds")
    return (
        f"'{value}'"
        if isinstance(value, (date, str))
        and re.fullmatch(_SAFE_LITERAL_PATTERN, str(value))
        else None
    )
