"""Merge many time ranges into a few literal ranges that can be pushed down to prune a scan."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.instants import floor_div

MAX_SPANS = 32

_DAY_S = 24 * 3600
# Bounds of the years 1 to 9999. Ranges are aggregated by start day, which is clamped to between 1970 and 2100.
_FIRST_S = -62_135_596_800
_LAST_S = 253_402_300_799
_LAST_DAY = 47_482


def compute_covering_spans(
    ranges: DataFrame, low_s: Column, high_s: Column
) -> list[tuple[int, int]]:
    """Return at most :data:`MAX_SPANS` epoch-second spans that cover all ranges, closing the smallest gaps first."""
    day = F.least(F.greatest(floor_div(low_s, _DAY_S), F.lit(0)), F.lit(_LAST_DAY))
    daily_bounds = (
        ranges.where(low_s <= high_s)
        .groupBy(day.alias("_day"))
        .agg(F.min(low_s), F.max(high_s))
        .drop("_day")
    )
    spans: list[list[int]] = []
    for low, high in sorted(daily_bounds.collect()):
        if spans and low <= spans[-1][1] + 1:
            spans[-1][1] = max(spans[-1][1], high)
        else:
            spans.append([low, high])
    split_indices = sorted(
        range(1, len(spans)), key=lambda index: spans[index - 1][1] - spans[index][0]
    )[: MAX_SPANS - 1]
    starts = [0, *sorted(split_indices)] if spans else []
    merged = [
        (spans[start][0], spans[stop - 1][1])
        for start, stop in zip(starts, [*starts[1:], len(spans)])
    ]
    return [
        (max(low, _FIRST_S), min(high, _LAST_S))
        for low, high in merged
        if low <= _LAST_S and high >= _FIRST_S
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(or_, conditions, F.lit(False))
