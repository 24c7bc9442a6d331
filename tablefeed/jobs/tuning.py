"""Analysis jobs for tuning a feed's delay, batch size and parallelism."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.jobs.carrier import (
    CLOCK_MS,
    DAY_S,
    MINUTES,
    WEEK_END_MS,
    WEEK_START_MS,
    CarrierDataset,
)
from tablefeed.operators import delays, volumes
from tablefeed.operators.rows import filter_timed_rows

# Models are trained on the first five days of the week and evaluated on the last two.
_TRAIN_DAYS = 5
_TEST_DAYS = 2


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-depot quantiles of the lag before a scan becomes visible."""
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    return delays.lag_quantiles(
        CarrierDataset(spark, data_dir).scans, quantiles
    ).withColumnRenamed("rows", "scans")


def delay_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scans per depot that a feed with one-minute windows would lose under six candidate delays."""
    scans = filter_timed_rows(
        CarrierDataset(spark, data_dir).scans, WEEK_START_MS, WEEK_END_MS
    )
    return delays.loss_curve(scans, MINUTES, [0, 60, 300, 900, 3600, 21600]).select(
        "table_name",
        "delay_s",
        F.col("rows").alias("scans"),
        F.col("lost_rows").alias("lost_scans"),
        "lost_share",
    )


def learned_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a delay per depot, costing a lost scan at 20,000 seconds of latency, and evaluate it on the test days."""
    scans = CarrierDataset(spark, data_dir).scans
    cutoff_ms = WEEK_START_MS + _TRAIN_DAYS * DAY_S * 1000
    fitted_delays = delays.fit_delays(
        filter_timed_rows(scans, WEEK_START_MS, cutoff_ms), loss_cost_s=20_000
    )
    evaluation = delays.evaluate_delays(
        fitted_delays, filter_timed_rows(scans, cutoff_ms, WEEK_END_MS)
    )
    return evaluation.withColumnsRenamed(
        {"rows": "test_scans", "lost_rows": "test_lost"}
    )


def window_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each depot's hourly scan counts for the last two days, alongside the actual counts."""
    forecast = volumes.forecast_volume(
        CarrierDataset(spark, data_dir).scans, WEEK_START_MS, _TRAIN_DAYS, _TEST_DAYS
    )
    return forecast.withColumnsRenamed(
        {"actual_rows": "actual_scans", "predicted_rows": "predicted_scans"}
    )


def catch_up_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each depot's catch-up for the week as batches of whole one-minute windows, with a 100-scan limit."""
    return volumes.pack_batches(
        CarrierDataset(spark, data_dir).scans,
        MINUTES,
        MINUTES.due(CLOCK_MS),
        row_limit=100,
    )


def balanced_backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the week into at most 32 minute-aligned slices with roughly equal scan counts."""
    minute_windows = replace(MINUTES, half_open=True)
    return volumes.build_balanced_slices(
        CarrierDataset(spark, data_dir).scans,
        minute_windows,
        minute_windows.due(CLOCK_MS),
        slices=32,
    ).select(
        "slice_no",
        F.col("first_window").cast("int").alias("first_minute"),
        F.col("last_window").cast("int").alias("last_minute"),
        "row_count",
    )
