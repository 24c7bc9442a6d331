"""Tests that estimates stay within their error bounds and models hold up against simple baselines on holdout days."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablefeed.jobs import topics, tuning
from tablefeed.jobs.statements import expand_includes
from tablefeed.operators import delays, volumes
from tablefeed.operators.topics import estimate_duplicates
from tests.support import connect, collect_sorted

WEEK = datetime(2019, 4, 18)
CUTOFF = datetime(2019, 4, 23)
WEEK_END = datetime(2019, 4, 25)
LOSS_COST_S = 20_000


def get_timestamped_scans(tables_dir: str) -> list[tuple[str, datetime, datetime]]:
    scans = pq.read_table(f"{tables_dir}/parcel_scans.parquet").to_pylist()
    return [
        (scan["table_name"], scan["scanned_at"], scan["inserted_at"])
        for scan in scans
        if scan["scanned_at"]
    ]


def get_lags_by_table(
    tables_dir: str, start: datetime, end: datetime
) -> dict[str, list[int]]:
    """Return each table's ingestion lags in microseconds, sorted in ascending order."""
    lags = defaultdict(list)
    for table, scanned_at, inserted_at in get_timestamped_scans(tables_dir):
        if start <= scanned_at < end:
            lags[table].append((inserted_at - scanned_at) // timedelta(microseconds=1))
    return {table: sorted(values) for table, values in lags.items()}


def test_quantiles_are_observed_lags_within_rank_error(spark, tables):
    lags = get_lags_by_table(tables, datetime.min, datetime.max)
    actual = collect_sorted(tuning.lateness_quantiles(spark, tables))
    assert {table: scan_count for table, scan_count, *_ in actual} == {
        table: len(values) for table, values in lags.items()
    }
    for table, scan_count, *estimates in actual:
        for quantile, lag in zip([0.5, 0.95, 0.99], estimates, strict=True):
            assert lag in lags[table]
            assert bisect_right(lags[table], lag) >= (quantile - 0.002) * scan_count - 1
            assert bisect_left(lags[table], lag) <= (quantile + 0.002) * scan_count + 1


def test_quantiles_stay_accurate_when_partition_summaries_are_merged(spark):
    start = F.expr("TIMESTAMP_NTZ '2024-01-01 00:00:00'")
    lag = F.col("id") * 7919 % 300_000
    df = spark.range(0, 300_000, 1, 12).select(
        F.lit("hot").alias("table_name"),
        start.alias("row_time"),
        F.timestamp_add("MICROSECOND", lag, start).alias("inserted_at"),
    )
    ((p99,),) = collect_sorted(delays.lag_quantiles(df, {"p99": 0.99}), "p99")
    assert abs(p99 / 300_000 - 0.99) <= 0.002


def test_duplicate_estimates_are_close_to_exact_counts(spark, tables):
    with connect(tables) as connection:
        exact_counts = connection.sql(expand_includes("""
                WITH ${messages}
                SELECT topic, unnest([appended_at::DATE::VARCHAR, 'all']) AS period, scan_id
                FROM messages WHERE scan_id IS NOT NULL
                """)).aggregate("topic, period, count(*), count(DISTINCT scan_id)")
        expected = sorted(exact_counts.fetchall())
    actual = collect_sorted(topics.topic_duplicate_estimate(spark, tables))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (_, _, message_count, estimate, duplicate_ratio), (*_, distinct_count) in zip(
        actual, expected
    ):
        assert 1 <= estimate <= message_count
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 3)
        assert duplicate_ratio == pytest.approx(1 - estimate / message_count)


def test_overall_distinct_count_deduplicates_across_days(spark):
    records_df = spark.range(200_000).select(
        F.lit("hot").alias("topic"),
        F.date_from_unix_date((F.col("id") >= 100_000).cast("int"))
        .cast("timestamp_ntz")
        .alias("appended_at"),
        F.format_string('{"id":%d}', F.col("id") % 100_000).alias("payload"),
    )
    actual = collect_sorted(estimate_duplicates(records_df, "id"), "distinct_rows")
    assert actual == [(pytest.approx(100_000, rel=0.03),)] * 3


def test_backfill_slices_cover_the_week_and_are_balanced(spark, tables):
    timestamps = [
        ts for _, ts, _ in get_timestamped_scans(tables) if WEEK <= ts < WEEK_END
    ]
    counts_by_minute = Counter((ts - WEEK) // timedelta(minutes=1) for ts in timestamps)
    slices = collect_sorted(tuning.balanced_backfill_slices(spark, tables))
    assert [row[0] for row in slices] == list(range(len(slices))) and len(slices) <= 32
    assert (slices[0][1], slices[-1][2]) == (0, 10079)
    assert all(previous[2] + 1 == current[1] for previous, current in pairwise(slices))
    for _, first_minute, last_minute, row_count in slices:
        assert row_count == sum(
            counts_by_minute[minute] for minute in range(first_minute, last_minute + 1)
        )
        assert row_count <= counts_by_minute.total() / 32 + max(
            counts_by_minute.values()
        )


def test_oversized_window_gets_its_own_batch():
    assert volumes.assign_batch_numbers([101, 1, 99, 1, 500, 100, 1], limit=100) == [
        0,
        1,
        1,
        2,
        3,
        4,
        5,
    ]


def test_learned_delay_holdout_cost_is_within_tolerance_of_best_baseline(spark, tables):
    train_lags = get_lags_by_table(tables, WEEK, CUTOFF)
    holdout_lags = get_lags_by_table(tables, CUTOFF, WEEK_END)

    def count_late_rows(lags: list[int], delay_s: int) -> int:
        return sum(lag > 1_000_000 * delay_s for lag in lags)

    def compute_cost(lags: list[int], delay_s: int) -> int:
        return delay_s * len(lags) + LOSS_COST_S * count_late_rows(lags, delay_s)

    actual = collect_sorted(tuning.learned_delay(spark, tables))
    assert [row[0] for row in actual] == sorted(train_lags)
    learned_cost = baseline_cost = 0
    for table, delay_s, scan_count, lost_count in actual:
        lags = holdout_lags.get(table, [])
        assert 0 <= delay_s <= 21_600
        assert (scan_count, lost_count) == (len(lags), count_late_rows(lags, delay_s))
        learned_cost += compute_cost(lags, delay_s)
        baseline_cost += compute_cost(
            lags,
            min(
                [0, 60, 300, 900, 3600],
                key=lambda candidate_s: compute_cost(train_lags[table], candidate_s),
            ),
        )
    assert learned_cost <= 1.05 * baseline_cost + 100_000


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, tables):
    scans = get_timestamped_scans(tables)
    train_counts = Counter(
        (table, ts.hour)
        for table, ts, inserted_at in scans
        if WEEK <= ts < CUTOFF and inserted_at < CUTOFF
    )
    observed_counts = Counter(
        (table, ts.replace(minute=0, second=0, microsecond=0)) for table, ts, _ in scans
    )
    forecast = collect_sorted(tuning.window_volume_forecast(spark, tables))
    table_hours = [
        (table, CUTOFF + timedelta(hours=hour))
        for table in {table for table, _ in train_counts}
        for hour in range(48)
    ]
    assert [row[:3] for row in forecast] == sorted(
        (*key, observed_counts[key]) for key in table_hours
    )
    assert all(predicted >= 0 for *_, predicted in forecast)
    forecast_error = sum(
        abs(observed - predicted) for _, _, observed, predicted in forecast
    )
    assert forecast_error <= sum(
        abs(observed - train_counts[table, hour_start.hour] / 5)
        for table, hour_start, observed, _ in forecast
    )


def test_holdout_data_does_not_leak_into_training(spark, sample_tables, tmp_path):
    with connect(sample_tables) as connection:
        train_scans = connection.table("parcel_scans").filter(
            f"scanned_at < '{CUTOFF}'"
        )
        train_scans.to_parquet(f"{tmp_path}/parcel_scans.parquet")
    columns_by_job = {
        tuning.learned_delay: ["delay_s"],
        tuning.window_volume_forecast: ["hour_start", "predicted_scans"],
    }
    for job, columns in columns_by_job.items():
        full_result, train_only_result = (
            collect_sorted(job(spark, tables_dir), "table_name", *columns)
            for tables_dir in (sample_tables, str(tmp_path))
        )
        assert full_result == train_only_result
