"""Reads are balanced, shared between groups, and scale with the requested range. Uses embedded databases."""

import json
import sqlite3
import uuid
from collections import Counter
from contextlib import closing
from dataclasses import replace
from datetime import UTC, date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import FileSelector
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablefeed.files import exists
from tablefeed.operators.rows import rows_to_json
from tablefeed.settings import FeedSpec, InvalidOption, Options, Windows
from tablefeed.sources.arrow_json import encode_json_objects
from tablefeed.sources.arrow_scans import ParquetScan, scan_from_options
from tablefeed.sources.counts import BRANCHES, count_windows
from tablefeed.sources.slices import build_slice_predicates
from tablefeed.sources.stream import start_rate_limited_query, table_stream
from tablefeed.sources.tables import FileTable, JdbcTable
from tablefeed.streaming.config import enable_shared_reads
from tablefeed.streaming.feed import catch_up_all, drain
from tablefeed.streaming.live_table import run_until_caught_up
from tablefeed.streaming.shared_reads import SharedReadCache
from tests.feeds import (
    EXPECTED_LEDGER,
    insert_ticks,
    get_recorded_windows,
    sent,
    make_tick_feed,
)
from tests.support import (
    START_MS,
    EXPECTED_TICK_FEED,
    TICK_SCHEMA,
    TICKS,
    at,
    create_df,
    in_order,
    ms,
    collect_sorted,
)

# A third of the rows share one timestamp and a sixth have a null timestamp. The key distribution is heavily skewed.
BULK_ROWS = [
    (n**3, at(30.25) if n % 3 == 0 else None if n % 6 == 1 else at(n / 7))
    for n in range(240)
]
quarter_day_seconds_strategy = st.integers(1, 9).map(lambda quarters: 21_600 * quarters)


@pytest.fixture(scope="module")
def bulk_table(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    create_df(spark, TICK_SCHEMA, BULK_ROWS).write.option(
        "preferTimestampNTZ", True
    ).jdbc(url, "bulk")
    return JdbcTable(url, "bulk", connections=8, key_columns=("id",))


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(0, 3), st.sampled_from([None, "a", "B", "it's"])
        )
    ),
    st.integers(1, 9),
)
def test_each_row_matches_exactly_one_slice_even_if_inserted_after_planning(
    rows, num_slices
):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE t (a, b)")
        conn.executemany("INSERT INTO t VALUES (?, ?)", rows)
        predicates = build_slice_predicates(
            lambda sql: conn.execute(sql).fetchall(),
            "t",
            "1 = 1",
            ["a", "b"],
            num_slices,
        )
        conn.executemany(
            "INSERT INTO t VALUES (?, ?)", [(None, None), (-1, "z"), (2, None), (9, "")]
        )
        row_ids = [
            row_id
            for predicate in predicates
            for (row_id,) in conn.execute(f"SELECT rowid FROM t WHERE {predicate}")
        ]
    assert (
        sorted(row_ids) == list(range(1, len(rows) + 5))
        and len(predicates) <= num_slices
    )


def test_jdbc_scan_balances_partitions_with_skewed_timestamps(spark, bulk_table):
    rows = collect_sorted(
        bulk_table.scan(spark, "ts", ms(0), ms(60)).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    assert [row[:2] for row in rows] == [row for row in BULK_ROWS if row[1]]
    assert Counter(row[2] for row in rows) == dict.fromkeys(range(8), 25)


def test_streaming_scan_balances_splits_with_skewed_timestamps(tmp_path):
    with closing(sqlite3.connect(tmp_path / "t.db")) as conn, conn:
        conn.execute("CREATE TABLE t (id INTEGER, ts TEXT)")
        conn.executemany(
            "INSERT INTO t VALUES (?, ?)",
            [(key, ts and str(ts)) for key, ts in BULK_ROWS],
        )
    options = {
        "module": "sqlite3",
        "connect": json.dumps([f"{tmp_path}/t.db"]),
        "tableName": "t",
        "timeColumn": "ts",
    }
    scan = scan_from_options(Options({**options, "keyColumns": "id"}))
    span = (ms(0) // 1000, ms(60) // 1000)
    assert [
        sum(map(len, scan.read(split, *span, scan.schema())))
        for split in scan.splits(*span)
    ] == [25] * 8


def test_jdbc_and_file_history_produce_same_balanced_slices(
    spark, bulk_table, tmp_path
):
    create_df(spark, TICK_SCHEMA, BULK_ROWS).write.parquet(f"{tmp_path}/t")
    history_rows = in_order(
        (ts, key) for key, ts in BULK_ROWS if ts is None or ts < at(31)
    )
    expected = [
        ((12 * row_number - 1) // len(history_rows), *row)
        for row_number, row in enumerate(history_rows, 1)
    ]
    for table in (bulk_table, FileTable(f"{tmp_path}/t")):
        assert (
            collect_sorted(
                table.history(spark, "ts", ["id"], ms(31.9), 12),
                "slice_no",
                "row.ts",
                "row.id",
            )
            == expected
        )


def get_expected_window_counts(
    timestamps: list, windows: Windows, window_ids: range
) -> list[int]:
    bounds = [
        [
            at((get_bound(k) - START_MS) // 1000)
            for get_bound in (windows.start_of, windows.end_of)
        ]
        for k in window_ids
    ]
    non_null = [ts for ts in timestamps if ts]
    return [
        sum(low <= ts < high or ts == high and not windows.half_open for ts in non_null)
        for low, high in bounds
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.none() | st.integers(-4, 900).map(lambda half_seconds: at(half_seconds / 2))
    ),
    st.builds(
        Windows,
        st.integers(ms(0), ms(3)),
        st.integers(1, 5),
        st.integers(1, 5),
        half_open=st.booleans(),
    ),
    st.builds(range, st.integers(0, 3), st.integers(0, 400)),
)
def test_count_windows_handles_arbitrary_windows_with_bounded_query_count(
    timestamps, windows, window_ids
):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE t (ts TEXT)")
        conn.executemany(
            "INSERT INTO t VALUES (?)", [(ts and str(ts),) for ts in timestamps]
        )

        def fetch_all(statements):
            assert len(statements) <= 1 + 2 * len(window_ids) // BRANCHES**2
            return [row for statement in statements for row in conn.execute(statement)]

        assert count_windows(
            fetch_all, "t", "ts", windows, window_ids
        ) == get_expected_window_counts(timestamps, windows, window_ids)


@pytest.mark.parametrize(
    ("size_s", "jump_s", "half_open"), [(1, 1, False), (7, 2, True), (1, 3, False)]
)
def test_jdbc_window_counts_are_pushed_down_and_match_file_counts(
    spark, bulk_table, tmp_path, monkeypatch, size_s, jump_s, half_open
):
    create_df(spark, TICK_SCHEMA, BULK_ROWS).write.parquet(f"{tmp_path}/t")
    monkeypatch.delattr(JdbcTable, "scan")
    windows = Windows(ms(0.4), size_s, jump_s, half_open=half_open)
    window_ids = range(1, 300)
    for table in (bulk_table, FileTable(f"{tmp_path}/t")):
        assert table.window_counts(
            spark, "TS", windows, window_ids
        ) == get_expected_window_counts(
            [ts for _, ts in BULK_ROWS], windows, window_ids
        )


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.none() | st.integers(-1, 40).map(lambda days: at(86_400 * days))),
    st.builds(
        Windows,
        st.integers(ms(-2), ms(2)),
        quarter_day_seconds_strategy,
        quarter_day_seconds_strategy,
        half_open=st.booleans(),
    ),
    st.builds(range, st.integers(0, 3), st.integers(0, 150)),
)
def test_count_windows_handles_date_column_with_arbitrary_windows(
    timestamps, windows, window_ids
):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE t (due TEXT)")
        conn.executemany(
            "INSERT INTO t VALUES (?)", [(ts and str(ts.date()),) for ts in timestamps]
        )

        def fetch_all(statements):
            return [row for statement in statements for row in conn.execute(statement)]

        assert count_windows(
            fetch_all, "t", "due", windows, window_ids, True
        ) == get_expected_window_counts(timestamps, windows, window_ids)


def test_jdbc_window_counts_treat_dates_as_midnight(spark, bulk_table, monkeypatch):
    dates_df = create_df(
        spark, "due date", [(date(2024, 1, day),) for day in (1, 2, 2)]
    )
    dates_df.write.jdbc(bulk_table.url, "dues")
    monkeypatch.delattr(JdbcTable, "scan")
    half_day_windows = Windows(START_MS, size_s=43_200, jump_s=43_200)
    assert JdbcTable(bulk_table.url, "dues", 1).window_counts(
        spark, "due", half_day_windows, range(4)
    ) == [1, 2, 2, 0]


def test_jdbc_feed_limits_rows_per_batch_using_database_counts(
    spark, bulk_table, tmp_path
):
    create_df(spark, TICK_SCHEMA, TICKS).write.option("preferTimestampNTZ", True).jdbc(
        bulk_table.url, "ticks"
    )
    feed = make_tick_feed(
        spark, tmp_path, path=None, url=bulk_table.url, connections=1, rowsPerBatch=3
    )
    positions = []
    replace(feed, on_batch=positions.append).catch_up(ms(600))
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )
    assert [(position.window_id, position.end_offset) for position in positions] == [
        (0, 3),
        (3, 6),
        (4, 7),
    ]


def test_shared_reads_scan_each_row_once_and_preserve_group_offsets(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    class RowCountingTable(FileTable):
        def scan(self, *args):
            df = super().scan(*args)
            return df.mapInArrow(count_rows, df.schema)

    group_options = {
        "a": {},
        "b": {"windowsPerBatch": 3},
        "c": {"startTime": ms(60), "delay": "6 minutes"},
    }
    feeds = [
        make_tick_feed(
            spark,
            tmp_path,
            groupName=name,
            checkpointLocation=f"{tmp_path}/{name}",
            **options,
        )
        for name, options in group_options.items()
    ]
    catch_up_all(
        enable_shared_reads(
            [replace(feed, table=RowCountingTable(feed.table.path)) for feed in feeds]
        ),
        ms(600),
    )
    assert list(map(sent, feeds)) == [
        EXPECTED_TICK_FEED,
        EXPECTED_TICK_FEED,
        [(0, 0, 5), (1, 0, 6), (2, 2, 7)],
    ]
    assert rows_read.value == len({row_id for _, _, row_id in EXPECTED_TICK_FEED})


def test_shared_reads_scan_boundary_row_once_when_later_span_is_read_first(
    spark, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    class RowCountingTable(FileTable):
        def scan(self, *args):
            df = super().scan(*args)
            return df.mapInArrow(count_rows, df.schema)

    early_spec, late_spec = (
        FeedSpec("ticks", "ts", Windows(ms(start_s)), group=str(start_s))
        for start_s in (0, 60)
    )
    cache = SharedReadCache(
        spark,
        RowCountingTable(make_tick_feed(spark, tmp_path).table.path),
        [early_spec, late_spec],
    )
    assert collect_sorted(cache.rows(late_spec, range(1), ms(600)), "id") == [
        (5,),
        (6,),
    ]
    assert collect_sorted(cache.rows(early_spec, range(1), ms(600)), "id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert rows_read.value == 5


def test_group_with_longer_delay_does_not_reuse_stale_cached_read(spark, tmp_path):
    feed = make_tick_feed(spark, tmp_path)
    no_delay_spec, other_no_delay_spec, delayed_spec = (
        FeedSpec("ticks", "ts", Windows(START_MS, delay_s=delay_s), group=str(group))
        for group, delay_s in enumerate([0, 0, 600])
    )
    cache = SharedReadCache(
        spark, feed.table, [no_delay_spec, other_no_delay_spec, delayed_spec]
    )
    initial_df = cache.rows(no_delay_spec, range(1), ms(60))
    cache.advance(no_delay_spec, 1)
    insert_ticks(feed, (10, at(45)))
    assert cache.rows(other_no_delay_spec, range(1), ms(61)).count() == 4
    cache.advance(other_no_delay_spec, 1)
    assert cache.rows(delayed_spec, range(1), ms(660)).count() == 5
    assert not any(exists(spark, file) for file in initial_df.inputFiles())


def test_bounded_run_delivers_full_month_after_failure(spark, tmp_path):
    pq.write_table(
        pa.table({"ts": [at(86_400 * day + 1) for day in range(31)]}),
        tmp_path / "t.parquet",
    )

    def build_writer(days: int, condition: str = "true"):
        options = {
            "path": f"{tmp_path}/t.parquet",
            "timeColumn": "ts",
            "startTime": START_MS,
            "windowsPerBatch": 5,
        }
        df = table_stream(spark, {**options, "asOf": ms(86_400 * days)}).where(
            f"assert_true({condition}) IS NULL"
        )
        return df.writeStream.options(
            checkpointLocation=f"{tmp_path}/checkpoint", path=f"{tmp_path}/out"
        )

    build_writer(20).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20
    with pytest.raises(StreamingQueryException):
        run_until_caught_up(build_writer(22, condition="ts IS NULL"))
    run_until_caught_up(build_writer(31))
    assert spark.read.parquet(f"{tmp_path}/out").count() == 31


def test_backfill_keeps_committed_batches_after_failure_and_runs_until_caught_up(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"ts": [at(86_400 * day + 1) for day in range(31)]}),
        tmp_path / "t.parquet",
    )
    table_options = {
        "path": f"{tmp_path}/t.parquet",
        "timeColumn": "ts",
        "startTime": START_MS,
        "delay": "0 seconds",
    }
    daily_options = {
        **table_options,
        "windowSize": "24 hours",
        "windowJump": "24 hours",
    }

    def build_writer(df, condition: str = "true"):
        stream_writer = df.where(
            f"assert_true({condition}) IS NULL"
        ).writeStream.trigger(availableNow=True)
        return stream_writer.options(
            checkpointLocation=f"{tmp_path}/checkpoint", path=f"{tmp_path}/out"
        )

    def run_backfill(days: int, limit: int, condition: str = "true") -> list[int]:
        options = {**daily_options, "asOf": ms(86_400 * days), "windowsPerBatch": limit}
        query = start_rate_limited_query(
            spark, options, lambda df: build_writer(df, condition), poll="0 seconds"
        )
        drain(query)
        return [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    def read_output_window_ids() -> list[int]:
        return [
            window_id
            for (window_id,) in collect_sorted(
                spark.read.parquet(f"{tmp_path}/out"), "window_id"
            )
        ]

    with pytest.raises(StreamingQueryException):
        run_backfill(20, limit=4, condition="window_id != 9")
    assert read_output_window_ids() == list(range(8))
    assert run_backfill(20, limit=5) == [4, 5, 3]
    assert run_backfill(10, limit=5) == []
    run_until_caught_up(
        build_writer(table_stream(spark, {**daily_options, "asOf": ms(86_400 * 27)}))
    )
    assert run_backfill(31, limit=3) == [3, 1]
    assert read_output_window_ids() == list(range(31))
    with pytest.raises(InvalidOption):
        run_backfill(31, limit=0)


@pytest.mark.parametrize(("above", "listings"), [("", 2), ("depot=a%2Fb/", 3)])
def test_batch_lists_only_date_partitions_in_range(
    tmp_path, monkeypatch, above, listings
):
    for day in range(-400, 5):
        partition_dir = tmp_path / f"{above}day={at(86_400 * day).date()}"
        partition_dir.mkdir(parents=True)
        for name in ("part.parquet", "_SUCCESS"):
            (partition_dir / name).write_bytes(b"planning opens no file")
    scan = scan_from_options(
        Options({"path": str(tmp_path), "timeColumn": "ts", "dateColumn": "day"})
    )
    list_calls = []
    parquet, filesystem, root = scan._locate()

    class FileSystemSpy:
        def get_file_info(self, paths_or_selector):
            list_calls.extend(
                [paths_or_selector] * isinstance(paths_or_selector, FileSelector)
            )
            return filesystem.get_file_info(paths_or_selector)

    monkeypatch.setattr(
        ParquetScan, "_locate", lambda _: (parquet, FileSystemSpy(), root)
    )
    partitions = [
        fragment.partition
        for split in scan.splits(ms(60) // 1000, ms(86_400) // 1000)
        for fragment in split
    ]
    assert partitions == [
        {**({"depot": "a/b"} if above else {}), "day": f"2024-01-0{day}"}
        for day in (1, 2)
    ]
    assert len(list_calls) == listings


def test_json_encoding_of_added_columns_matches_spark(spark):
    columns = {
        "n": [0, -7, None, 2**62],
        "x": [0.0, 3.0, float("-inf"), 0.1],
        "price": [None, Decimal("1.50"), Decimal("-0.01"), None],
        "paid": [None, True, False, None],
        'odd "name"': [None, 'a"b\\c\n\t\x01', "é\U0001f4e6", ""],
        "seal": [None, b"\x01\x02", b"", None],
        "day": [None, date(2024, 2, 29), None, None],
        "seen": [None, at(0.5).replace(tzinfo=UTC), at(0).replace(tzinfo=UTC), None],
        "tags": [["x"], ["a", None], [], None],
        "place": [
            None,
            {"lane": 1, "row": None},
            {"lane": None, "row": None},
            {"lane": 2, "row": "b"},
        ],
        "counts": pa.array(
            [[("z", 0)], [("a", 1), ("b", None)], [], None],
            pa.map_(pa.string(), pa.int64()),
        ),
    }
    (batch,) = pa.table(columns).slice(1).to_batches()
    encoded = encode_json_objects(
        dict(zip(batch.schema.names, batch.columns))
    ).to_pylist()
    expected_df = rows_to_json(
        spark.createDataFrame(pa.table(columns)).where("n IS NULL OR n != 0")
    )
    assert sorted(encoded) == [value for (value,) in collect_sorted(expected_df)]
    assert encode_json_objects({"nothing": pa.nulls(2)}).to_pylist() == [None, None]
