"""Tests for window and offset assignment."""

from datetime import UTC, date
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tablefeed.jobs import windows as window_jobs
from tablefeed.operators import offsets
from tablefeed.operators.rows import filter_time_range
from tablefeed.operators.windows import assign_windows, build_window_schedule
from tablefeed.settings import InvalidOption, Windows
from tests.support import (
    START_MS,
    EXPECTED_TICK_FEED,
    TICK_SCHEMA,
    TICKS,
    at,
    connect,
    create_df,
    ms,
    get_physical_plan,
    collect_sorted,
)

MINUTE_WINDOWS = Windows(START_MS)


@pytest.fixture
def ticks(spark):
    return create_df(spark, TICK_SCHEMA, TICKS)


@pytest.fixture
def feed(ticks):
    return offsets.assign_offsets(
        assign_windows(ticks, "ts", MINUTE_WINDOWS, range(5)), "ts", ["id"]
    )


@pytest.mark.parametrize(
    ("windows", "expected"),
    [
        (Windows(START_MS, 60, 60), [[2, 3, 4, 5], [5, 6], [], [7], [9]]),
        (Windows(START_MS, 60, 60, half_open=True), [[2, 3, 4], [5, 6], [], [7], [9]]),
        (Windows(ms(0.555), 60, 60), [[2, 3, 4, 5], [5, 6], [], [7], [9]]),
        (Windows(START_MS, 120, 60), [[2, 3, 4, 5, 6], [5, 6], [7], [7, 9]]),
        (Windows(START_MS, 90, 60), [[2, 3, 4, 5, 6], [5, 6], [7], [7]]),
        (Windows(START_MS, 30, 120), [[2, 3, 4], [], []]),
        (Windows(START_MS, 30, 120, half_open=True), [[2], [], []]),
    ],
)
def test_assigns_rows_to_windows(ticks, windows, expected):
    actual = collect_sorted(
        assign_windows(ticks, "ts", windows, range(len(expected))), "window_id", "id"
    )
    assert actual == [
        (window_id, row_id)
        for window_id, row_ids in enumerate(expected)
        for row_id in row_ids
    ]


def test_assigns_only_requested_windows(ticks):
    assert collect_sorted(
        assign_windows(ticks, "ts", MINUTE_WINDOWS, range(1, 4)), "window_id", "id"
    ) == [(1, 5), (1, 6), (3, 7)]
    assert collect_sorted(assign_windows(ticks, "ts", MINUTE_WINDOWS, range(0))) == []


def test_tz_aware_timestamps_are_independent_of_session_timezone(spark):
    tz_aware_df = create_df(
        spark,
        "id bigint, ts timestamp",
        [(row_id, ts and ts.replace(tzinfo=UTC)) for row_id, ts in TICKS],
    )
    actual = collect_sorted(
        assign_windows(tz_aware_df, "ts", MINUTE_WINDOWS, range(5)), "window_id", "id"
    )
    assert actual == [
        (window_id, row_id) for _, window_id, row_id in EXPECTED_TICK_FEED
    ]


def test_date_is_treated_as_midnight(spark):
    dates_df = create_df(spark, "day date", [(date(2024, 1, 2),)])
    assert collect_sorted(
        assign_windows(dates_df, "day", Windows(START_MS, 86400, 86400), range(3)),
        "window_id",
    ) == [(0,), (1,)]


def test_time_filter_truncates_bounds_to_seconds_but_not_row_timestamps(ticks):
    assert collect_sorted(filter_time_range(ticks, "ts", ms(0.9), ms(60.9)), "id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_time_filter_rejects_negative_bounds_and_non_temporal_columns(ticks):
    with pytest.raises(InvalidOption, match="lower bound"):
        filter_time_range(ticks, "ts", -1, START_MS)
    with pytest.raises(InvalidOption, match="timestamp or date"):
        filter_time_range(ticks, "id", 0, START_MS)


def test_windowing_avoids_shuffle_and_pushes_down_time_filter(spark, sample_tables):
    plan = get_physical_plan(window_jobs.sliding_windows(spark, sample_tables))
    assert "Exchange" not in plan
    assert (
        "PushedFilters: [IsNotNull(scanned_at), GreaterThanOrEqual(scanned_at" in plan
    )
    assert "ReadSchema: struct<scan_id:bigint,scanned_at:timestamp_ntz>" in plan


def test_long_schedule_is_distributed_across_partitions(spark):
    schema = "table_name string, group_name string, start_ms bigint, size_s int, jump_s int, delay_s int"
    consumers_df = create_df(
        spark,
        schema,
        [("t", "fast", START_MS, 1, 1, 0), ("t", "stuck", START_MS, 1, 0, 0)],
    )
    schedule_df = build_window_schedule(consumers_df, ms(100_000))
    assert collect_sorted(
        schedule_df.agg(
            F.count("*"), F.count_distinct("window_id"), F.max("window_end_ms")
        )
    ) == [(100_000, 100_000, ms(100_000))]
    assert schedule_df.select(F.spark_partition_id()).distinct().count() > 1


def test_offsets_are_ordered_by_window_time_and_key(feed):
    assert collect_sorted(feed, "row_offset", "window_id", "id") == EXPECTED_TICK_FEED


def test_offsets_are_independent_of_input_order_and_partitioning(spark):
    rng = Random(1)
    rows = 5 * list(
        product([at(0), at(1), at(60)], [None, "a", "B"], [{"k": 0}, {"k": 1}])
    )

    def collect_with_offsets(num_partitions: int) -> list[tuple]:
        df = create_df(
            spark,
            "ts timestamp_ntz, tag string, extra map<string,int>",
            rng.sample(rows, len(rows)),
        )
        windowed_df = assign_windows(
            df.repartition(num_partitions), "ts", MINUTE_WINDOWS, range(2)
        )
        return collect_sorted(
            offsets.assign_offsets(windowed_df, "ts", after=2**40),
            "row_offset",
            *windowed_df.columns,
        )

    baseline = collect_with_offsets(1)
    assert collect_with_offsets(7) == baseline
    assert [row[0] for row in baseline] == list(
        range(2**40 + 1, 2**40 + 1 + len(baseline))
    )


def test_window_ledger_includes_empty_windows(ticks):
    ledger_df = offsets.build_window_ledger(ticks, "ts", MINUTE_WINDOWS, range(5))
    columns = [
        "window_id",
        "window_start_ms",
        "window_end_ms",
        "row_count",
        "start_offset",
        "end_offset",
    ]
    assert collect_sorted(ledger_df, *columns) == [
        (0, ms(0), ms(60), 4, -1, 3),
        (1, ms(60), ms(120), 2, 3, 5),
        (2, ms(120), ms(180), 0, 5, 5),
        (3, ms(180), ms(240), 1, 5, 6),
        (4, ms(240), ms(300), 1, 6, 7),
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [(3, 6, [4, 5, 6]), (None, 1, [0, 1]), (6, None, [7]), (5, 2, [])],
)
def test_slice_is_start_exclusive_and_end_inclusive(feed, start, end, expected):
    assert collect_sorted(offsets.slice_feed(feed, start, end), "row_offset") == [
        (offset,) for offset in expected
    ]


def test_chunks_do_not_cross_batch_boundaries(feed):
    chunked_df = offsets.with_chunk_number(
        feed.withColumn("batch_no", (F.col("row_offset") > 3).cast("long")), 3
    )
    assert [
        chunk for _, chunk in collect_sorted(chunked_df, "row_offset", "chunk_no")
    ] == [0, 0, 0, 1, 0, 0, 0, 1]


@pytest.mark.parametrize("writers", [1, 8])
def test_ordered_feed_is_globally_sorted_across_files(spark, tables, tmp_path, writers):
    reported_rows = collect_sorted(
        window_jobs.ordered_feed(spark, tables, str(tmp_path), writers)
    )
    with connect(tables) as connection:
        expected = connection.sql("""
            SELECT hour, scan_id, scanned_at
            FROM range(168) hours(hour) JOIN parcel_scans ON scanned_at - TIMESTAMP '2019-04-18'
                BETWEEN to_hours(hour) AND to_hours(hour + 1)
            ORDER BY hour, scanned_at, scan_id
            """).fetchall()
        rows_by_file = [
            connection.sql(
                f"SELECT window_id, (value ->> 'scan_id')::BIGINT, scanned_at FROM '{path}'"
            ).fetchall()
            for path in sorted(tmp_path.glob("feed/*.parquet"))
        ]
    written_rows = [
        (*row, file_no)
        for file_no, rows in enumerate(filter(None, rows_by_file))
        for row in rows
    ]
    assert [row[:3] for row in written_rows] == expected
    assert reported_rows == [
        (position, *row) for position, row in enumerate(written_rows)
    ]
    assert min(writers, 2) <= len(rows_by_file) <= writers
