"""Size work by row count: catch-up batches, backfill slices and volume forecasts.

``rows`` is always a DataFrame from :func:`tablefeed.operators.rows.to_timed_rows`. Rows are counted
per window first, so every later step scales with the time range rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.functions.instants import as_long, floor_div, from_ms, to_micros
from tablefeed.operators.ledger import NO_OFFSET
from tablefeed.operators.offsets import count_per_window, with_rows_before
from tablefeed.operators.rows import filter_timed_rows
from tablefeed.operators.windows import assign_windows
from tablefeed.plans.staging import pin
from tablefeed.plans.tasks import register_pickle_by_value
from tablefeed.settings import Windows

_HOUR_MS = 3600 * 1000
_DAY_MS = 24 * _HOUR_MS

# Weight, in rows, of the all-table prior used to smooth each table's daily and weekly seasonality.
_PRIOR_ROWS = 100


def pack_batches(
    rows: DataFrame, windows: Windows, window_ids: range, row_limit: int
) -> DataFrame:
    """Pack each table's non-empty windows, in order, into batches of at most ``row_limit`` rows.

    Windows are never split, so an oversized window gets its own batch. Each batch boundary depends on
    the previous one, so a table's counts (at most one per window id) are processed sequentially.
    """
    register_pickle_by_value()

    @F.pandas_udf("array<int>")
    def batch_numbers_udf(counts: pd.Series) -> pd.Series:
        return counts.map(lambda sizes: assign_batch_numbers(sizes.tolist(), row_limit))

    counts = (
        assign_windows(rows, "row_time", windows, window_ids)
        .groupBy("table_name", "window_id")
        .count()
    )
    sorted_windows = F.sort_array(F.collect_list(F.struct("window_id", "count")))
    end_offset = NO_OFFSET + F.sum("_rows").over(
        Window.partitionBy("table_name").orderBy("batch_no")
    )
    return (
        counts.groupBy("table_name")
        .agg(sorted_windows.alias("window"))
        .withColumn("batch_no", batch_numbers_udf("window.count"))
        .select("table_name", F.inline(F.arrays_zip("window", "batch_no")))
        .groupBy("table_name", as_long(F.col("batch_no")).alias("batch_no"))
        .agg(
            F.min("window.window_id").alias("first_window"),
            F.max("window.window_id").alias("last_window"),
            F.sum("window.count").alias("_rows"),
        )
        .withColumns(
            {"start_offset": end_offset - F.col("_rows"), "end_offset": end_offset}
        )
        .drop("_rows")
    )


def assign_batch_numbers(sizes: Sequence[int], limit: int) -> list[int]:
    """Return the batch number of each size, greedily filling each batch up to ``limit``."""
    batch_numbers, batch_no, total = [], 0, 0
    for size in sizes:
        if total and total + size > limit:
            batch_no, total = batch_no + 1, 0
        total += size
        batch_numbers.append(batch_no)
    return batch_numbers


def build_balanced_slices(
    rows: DataFrame, windows: Windows, window_ids: range, slices: int
) -> DataFrame:
    """Split ``window_ids`` into at most ``slices`` contiguous ranges with roughly equal row counts.

    A slice exceeds the even split by less than the size of its last window. ``windows`` should be
    half-open tumbling windows, so that every row is counted once.
    """
    counts = pin(
        count_per_window(
            assign_windows(rows, "row_time", windows, window_ids), window_ids
        )
    )
    total = counts.agg(F.sum("row_count")).first()[0] or 1
    slice_index = F.least(
        floor_div(F.col("rows_before") * slices, total), F.lit(slices - 1)
    )
    return (
        with_rows_before(counts)
        .groupBy(slice_index.alias("_share"))
        .agg(
            F.min("window_id").alias("first_window"),
            F.max("window_id").alias("last_window"),
            F.sum("row_count").alias("row_count"),
        )
        # Oversized windows leave gaps in the index, so renumber. This global sort sees at most ``slices`` rows.
        .select(
            (F.row_number().over(Window.orderBy("_share")) - 1).alias("slice_no"), "*"
        )
        .drop("_share")
    )


def forecast_volume(
    rows: DataFrame, start_ms: int, history_days: int, forecast_days: int
) -> DataFrame:
    """Return each table's hourly ``predicted_rows`` and ``actual_rows`` over the forecast period.

    The model is fitted only on rows visible within ``history_days`` of ``start_ms``, which must be a
    midnight. Each table's volume is split between weekdays and weekends, and by hour of day, using its
    own proportions smoothed towards those of all tables. Bulk loads are capped as one-off outliers.
    """
    cutoff_ms = start_ms + history_days * _DAY_MS
    hour_no = floor_div(to_micros(F.col("row_time")) - 1000 * start_ms, 1000 * _HOUR_MS)
    hourly_counts = pin(
        filter_timed_rows(rows, start_ms, cutoff_ms + forecast_days * _DAY_MS)
        .groupBy("table_name", hour_no.alias("hour_no"))
        .agg(
            F.count("*").alias("actual_rows"),
            F.count_if(F.col("inserted_at") < from_ms(cutoff_ms)).alias("known"),
        )
    )
    weekend_flags = [
        _is_weekend(start_ms + day * _DAY_MS)
        for day in range(history_days + forecast_days)
    ]
    hour = F.col("hour_no") % 24
    is_weekend = F.lit(weekend_flags)[floor_div(F.col("hour_no"), 24)]

    history = _cap_outliers(
        hourly_counts.where(
            (F.col("hour_no") < 24 * history_days) & (F.col("known") > 0)
        ),
        history_days,
    )
    agg_exprs = (
        F.sum("known").alias("total"),
        _sum_where(is_weekend).alias("on_weekends"),
        F.array(*(_sum_where(hour == h) for h in range(24))).alias("by_hour"),
    )
    table_totals = history.groupBy("table_name").agg(*agg_exprs)
    overall = history.agg(*agg_exprs).first()

    def smooth_share(table_count: Column, overall_count: Column) -> Column:
        return (table_count + _PRIOR_ROWS * overall_count / (overall.total or 1)) / (
            F.col("total") + _PRIOR_ROWS
        )

    weekend_share = smooth_share(F.col("on_weekends"), as_long(overall.on_weekends))
    weekend_days = sum(weekend_flags[:history_days])
    day_share = F.lit(1 / history_days)
    if 0 < weekend_days < history_days:
        weekday_share = (1 - weekend_share) / (history_days - weekend_days)
        day_share = F.when(is_weekend, weekend_share / weekend_days).otherwise(
            weekday_share
        )
    hour_share = smooth_share(
        F.col("by_hour")[hour], F.array(*map(as_long, overall.by_hour))[hour]
    )
    forecast_hours = F.sequence(
        as_long(24 * history_days), as_long(24 * (history_days + forecast_days) - 1)
    )
    return (
        table_totals.withColumn("hour_no", F.explode(forecast_hours))
        .join(hourly_counts, ["table_name", "hour_no"], "left")
        .select(
            "table_name",
            from_ms(start_ms + F.col("hour_no") * _HOUR_MS).alias("hour_start"),
            F.coalesce("actual_rows", F.lit(0)).alias("actual_rows"),
            _poisson_median(F.col("total") * day_share * hour_share).alias(
                "predicted_rows"
            ),
        )
    )


def _is_weekend(epoch_ms: int) -> bool:
    return datetime.fromtimestamp(epoch_ms // 1000, timezone.utc).weekday() >= 5


def _sum_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("known")).otherwise(0))


def _cap_outliers(history: DataFrame, days: int) -> DataFrame:
    """Cap each hourly count at ``3 * median + 10``, using the table's median for that hour of day."""
    hour_window = Window.partitionBy("table_name", F.col("hour_no") % 24)
    median = F.get(
        F.sort_array(F.collect_list("known").over(hour_window), asc=False), days // 2
    )
    return history.withColumn(
        "known", F.least("known", 3 * F.coalesce(median, F.lit(0)) + 10)
    )


def _poisson_median(rate: Column) -> Column:
    """Approximate the median of a Poisson distribution, which minimizes the expected absolute error."""
    return F.greatest(
        F.floor(rate + 1 / 3 - F.try_divide(F.lit(0.02), rate)), F.lit(0)
    ).cast("double")
