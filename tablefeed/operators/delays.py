"""Tune the read delay by measuring how late rows arrive and trading latency against data loss.

``rows`` is always a DataFrame from :func:`tablefeed.operators.rows.to_timed_rows`. A row's *lag* is
the time from its ``row_time`` to its ``inserted_at``. Each table is aggregated to one summary on the
map side, so a high-volume table costs no more to shuffle than a low-volume one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.grid import WindowGrid
from tablefeed.functions.instants import (
    MICROS_PER_SECOND,
    micros_between,
    time_slot,
    to_micros,
)
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.staging import pin
from tablefeed.settings import Windows

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# Candidate delays: zero, then one second to six hours in geometric steps of about 25%.
_MAX_DELAY_S = 6 * 3600
_CANDIDATE_DELAYS_S = sorted(
    {0, *(min(round(1.25**step), _MAX_DELAY_S) for step in range(46))}
)

# Weight of the global prior, as a pseudo-count of rows, when smoothing each table's loss rate.
_PRIOR_ROWS = 5


def lag_quantiles(rows: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Return each table's count of ``rows`` with a lag, and one column per named lag quantile in microseconds."""
    estimates = F.percentile_approx(
        _lag_us(), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        rows.where(F.col("row_time").isNotNull())
        .groupBy("table_name")
        .agg(F.count("*").alias("rows"), estimates.alias("_estimates"))
        .select(
            "table_name",
            "rows",
            *(
                F.col("_estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def loss_curve(rows: DataFrame, windows: Windows, delays_s: Sequence[int]) -> DataFrame:
    """For each table and delay, count the rows that would arrive after their last window was read."""
    grid = WindowGrid.of(windows)
    last_end_us = 1000 * grid.end_of(grid.last_holding(time_slot(F.col("row_time"))))
    return (
        _count_late_rows(rows, to_micros(F.col("inserted_at")) - last_end_us, delays_s)
        .select(
            "table_name",
            "rows",
            F.inline(F.arrays_zip(F.lit(list(delays_s)).alias("delay_s"), "lost_rows")),
        )
        .withColumn("lost_share", F.col("lost_rows") / F.col("rows"))
    )


def fit_delays(rows: DataFrame, loss_cost_s: int) -> DataFrame:
    """Return the ``delay_s`` for each table that minimises ``delay_s + loss_cost_s * loss_rate``.

    Each table's loss rate is smoothed towards the global rate, so that a small sample of on-time
    rows is not taken as evidence that rows are never late.
    """
    loss_curves = pin(
        _count_late_rows(
            rows.where(F.col("row_time").isNotNull()), _lag_us(), _CANDIDATE_DELAYS_S
        )
    )
    loss_rate_exprs = (
        F.sum(F.col("lost_rows")[index]) / F.sum("rows")
        for index in range(len(_CANDIDATE_DELAYS_S))
    )
    global_loss_rates = F.lit(
        [rate or 0.0 for rate in loss_curves.agg(*loss_rate_exprs).first()]
    )

    def compute_cost(delay_s: Column, index: Column) -> Column:
        loss_rate = (
            F.col("lost_rows")[index] + _PRIOR_ROWS * global_loss_rates[index]
        ) / (F.col("rows") + _PRIOR_ROWS)
        return F.struct(
            (delay_s + loss_cost_s * loss_rate).alias("cost"), delay_s.alias("delay_s")
        )

    best_candidate = F.array_min(F.transform(F.lit(_CANDIDATE_DELAYS_S), compute_cost))
    return loss_curves.select("table_name", best_candidate["delay_s"].alias("delay_s"))


def evaluate_delays(delays: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each table's count of ``rows``, and of ``lost_rows`` whose lag exceeds its ``delay_s``."""
    is_lost = _lag_us() > F.col("delay_s").cast("long") * MICROS_PER_SECOND
    counts = (
        lookup_join(rows, delays, ["table_name"], "row_id")
        .groupBy("table_name")
        .agg(F.count("row_time").alias("rows"), F.count_if(is_lost).alias("lost_rows"))
    )
    return delays.join(counts, "table_name", "left").fillna(0, ["rows", "lost_rows"])


def _lag_us() -> Column:
    return micros_between(F.col("row_time"), F.col("inserted_at"))


def _count_late_rows(
    rows: DataFrame, lateness_us: Column, delays_s: Sequence[int]
) -> DataFrame:
    late_counts = (
        F.count_if(F.col("_late_us") > delay_s * MICROS_PER_SECOND)
        for delay_s in delays_s
    )
    return (
        rows.select("table_name", lateness_us.alias("_late_us"))
        .groupBy("table_name")
        .agg(F.count("*").alias("rows"), F.array(*late_counts).alias("lost_rows"))
    )
