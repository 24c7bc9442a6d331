"""Tests for ledger storage and the operators that read the ledger, using the five-minute tick dataset."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablefeed.operators import cells, commits, ledger, recovery
from tablefeed.operators.ledger import PUT_SCHEMA, REPAIR_SCHEMA
from tablefeed.operators.rows import to_timed_rows
from tablefeed.settings import Consumer
from tablefeed.sources import ledger_store
from tablefeed.sources.ledger_store import Ledger, LedgerConflict
from tests.support import (
    START,
    EXPECTED_TICK_FEED,
    TICK_SCHEMA,
    TICKS,
    at,
    create_df,
    ms,
    collect_sorted,
)

G1 = Consumer("ticks", "g1")
CONSUMER_SCHEMA = "table_name string, group_name string"
OFFSET_RANGES = [(-1, 3), (3, 5), (5, 5), (5, 6), (6, 7)]


def make_ledger_put(
    put_id: int, window_id: int, start: int, end: int, consumer: Consumer = G1
) -> tuple:
    return (
        put_id,
        *consumer,
        ms(60 * window_id),
        ms(60 * window_id + 60),
        start,
        end,
        -1,
        7,
        -1,
        at(60 * window_id + 360),
    )


@pytest.fixture
def puts(spark):
    return create_df(
        spark,
        PUT_SCHEMA,
        [
            make_ledger_put(window_id, window_id, *offsets)
            for window_id, offsets in enumerate(OFFSET_RANGES)
        ],
    )


@pytest.fixture
def store(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


def make_source_df(spark, ticks=TICKS):
    ticks_df = create_df(spark, TICK_SCHEMA, ticks).withColumn(
        "table_name", F.lit("ticks")
    )
    return to_timed_rows(ticks_df, "ts", "id", "ts")


def make_commit_log_df(spark, *offsets: int):
    schema = f"{CONSUMER_SCHEMA}, commit_seq bigint, committed_offset bigint, committed_at timestamp_ntz"
    return create_df(
        spark, schema, [(*G1, seq, offset, START) for seq, offset in enumerate(offsets)]
    )


def buffer(spark, *offsets: int):
    schema = f"{CONSUMER_SCHEMA}, row_offset bigint, payload string"
    return create_df(
        spark, schema, [(*G1, offset, f"held {offset}") for offset in offsets]
    )


def test_keeps_both_records_when_empty_window_shares_ledger_key(store, puts):
    store.upsert(puts)
    keys = [
        key
        for _, key in collect_sorted(store.records(), "window_start_ms", "ledger_key")
    ]
    assert keys == [f"ticks|g1|{end:020d}" for _, end in OFFSET_RANGES]


def test_upsert_keeps_highest_put_id_regardless_of_load_order(spark, store, puts):
    store.upsert(create_df(spark, PUT_SCHEMA, [make_ledger_put(9, 4, 6, 8)]))
    store.upsert(puts)
    store.upsert(puts)
    assert collect_sorted(store.records(), "put_id", "end_offset") == [
        (0, 3),
        (1, 5),
        (2, 5),
        (3, 6),
        (9, 8),
    ]


def test_position_reads_per_consumer_and_shared_loads(spark, store, puts):
    assert store.position(G1) is None
    store.upsert(puts)
    assert store.position(G1).end_offset == 7
    assert store.position(Consumer("ticks", "G1")) is None
    for put_id, window_id in [(5, 5), (20_000, 6)]:
        position = store.advance(
            G1,
            create_df(spark, PUT_SCHEMA, [make_ledger_put(put_id, window_id, 7, 7)]),
            put_id,
        )
        assert store.position(G1) == position
    assert (position.window_start_ms, position.end_offset, position.last_put_id) == (
        ms(360),
        7,
        20_000,
    )


def test_incomplete_load_is_ignored(store, puts, tmp_path):
    store.advance(G1, puts.where("put_id < 2"), 0)
    puts.write.parquet(
        str(tmp_path / "ledger" / G1.label / f"{1:016d}" / "_draft-unfinished")
    )
    assert store.position(G1).end_offset == 5
    assert store.puts().count() == 2


def test_restart_and_replay_read_only_relevant_loads_in_large_ledger(
    store, puts, tmp_path
):
    store.advance(G1, puts.limit(1), 0)
    (template_path,) = (tmp_path / "ledger").glob("*/*/*/*.parquet")
    template_table = pq.read_table(template_path)
    for batch in range(1, 2500):
        overrides = {
            "put_id": 10 * batch,
            "window_start_ms": ms(60 * batch),
            "end_offset": 4 * batch + 3,
        }
        row = {
            **template_table.to_pylist()[0],
            **overrides,
            "start_offset": 4 * batch - 1,
        }
        load_dir = (
            template_path.parents[2]
            / f"{batch // 1000:016d}"
            / f"{10 * batch:020d}-{4 * batch:020d}"
        )
        load_dir.mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([row], template_table.schema),
            load_dir / "part.parquet",
        )
    assert store.position(G1).end_offset == 9999
    records_df = store.records_between(G1, 3997, 4004)
    assert collect_sorted(records_df, "end_offset") == [(3999,), (4003,), (4007,)]
    assert len(records_df.inputFiles()) == 3


def test_reads_load_directories_without_offset_suffix(store, puts, tmp_path):
    store.advance(G1, puts, 0)
    (load_dir,) = (tmp_path / "ledger").glob("*/*/*")
    load_dir.rename(load_dir.with_name(f"{0:020d}"))
    assert store.records_between(G1, 2, 4).count() == puts.count()


def test_shared_loads_are_compacted_to_stay_within_limit(monkeypatch, store, puts):
    monkeypatch.setattr(ledger_store, "OPEN_LOADS", 2)
    for put_id in [*range(5), 0]:
        store.upsert(puts.where(F.col("put_id") == put_id).coalesce(1))
        assert len({file.rpartition("/")[0] for file in store.puts().inputFiles()}) <= 2
    assert collect_sorted(store.records().select(*puts.columns)) == collect_sorted(puts)


def test_replay_prunes_date_partitions(spark, puts, tmp_path):
    ticks_df = create_df(
        spark, TICK_SCHEMA, [*TICKS, (20, at(-86_400)), (21, at(86_400))]
    ).withColumn("day", F.to_date("ts"))
    ticks_df.withColumn("table_name", F.lit("ticks")).write.parquet(
        f"{tmp_path}/t", partitionBy="day"
    )
    source_df = to_timed_rows(
        spark.read.parquet(f"{tmp_path}/t"), "ts", "id", "ts", date_column="day"
    )
    # Corrupt the files in the other partitions so that reading any of them fails the test.
    for file in tmp_path.glob("t/day=*/*.parquet"):
        if file.parent.name != "day=2024-01-01":
            file.write_bytes(b"ruined")
    replayed_df = recovery.replay(
        puts, make_commit_log_df(spark, 3), source_df
    ).messages
    assert collect_sorted(replayed_df, "row_offset", "row_id") == [
        (4, 5),
        (5, 6),
        (6, 7),
        (7, 9),
    ]
    assert (
        collect_sorted(
            recovery.prefilter_by_windows(
                source_df, puts.withColumn("table_name", F.lit("other"))
            )
        )
        == []
    )


def test_duplicate_writer_raises_ledger_conflict(store, puts):
    store.advance(G1, puts, 0)
    with pytest.raises(LedgerConflict):
        store.advance(G1, puts, 0)


def test_new_consumer_position_defaults_to_start_time(spark, puts):
    consumers_df = create_df(
        spark, f"{CONSUMER_SCHEMA}, start_ms bigint", [(*G1, 5), ("ticks", "g", 5)]
    )
    actual = collect_sorted(
        ledger.get_latest_positions(consumers_df, puts),
        "group_name",
        "end_offset",
        "read_until_ms",
        "is_new",
    )
    assert actual == [("g", -1, 5, True), ("g1", 7, ms(300), False)]


def test_puts_round_trip_through_cells_unless_overwritten(puts):
    cells_df = cells.to_cells(puts)
    writes_df = cells.from_cells(cells_df.withColumn("version_ms", F.lit(ms(0))))
    columns = [*ledger.CONSUMER_KEY, *cells.QUALIFIERS]
    assert collect_sorted(cells.writes_to_puts(writes_df), *columns) == collect_sorted(
        puts.where("put_id != 1"), *columns
    )
    assert collect_sorted(
        cells_df.where("overwritten_windows = 1").select("row_key").distinct()
    ) == [(f"ticks|g1|{5:020d}",)]


def test_prune_ledger_is_idempotent(spark, puts):
    commit_log_df = make_commit_log_df(spark, 5)
    pruned_df = ledger.prune_ledger(puts, commit_log_df, keep_from_ms=ms(10**6))
    assert collect_sorted(pruned_df, "put_id", "reason") == [
        (3, "pending"),
        (4, "position"),
    ]
    assert collect_sorted(
        ledger.prune_ledger(pruned_df.drop("reason"), commit_log_df, ms(10**6))
    ) == collect_sorted(pruned_df)


def test_out_of_order_commit_is_flagged_and_later_commits_still_apply(spark):
    applied_df = commits.apply_commits(make_commit_log_df(spark, 3, 3, 5, 3, 6))
    outcomes = [
        row[1:]
        for row in collect_sorted(
            applied_df, "commit_seq", "outcome", "released_offsets"
        )
    ]
    assert outcomes == [
        ("advanced", 4),
        ("repeated", 0),
        ("advanced", 2),
        ("out_of_order", 0),
        ("advanced", 1),
    ]
    assert collect_sorted(commits.final_positions(applied_df)) == [(*G1, 6)]


def test_missing_offsets_are_reported_as_ranges_of_any_size(spark, puts):
    extended_puts_df = puts.union(
        create_df(spark, PUT_SCHEMA, [make_ledger_put(5, 5, 7, 10**15)])
    )
    missing_df = recovery.find_missing_offsets(
        extended_puts_df, make_commit_log_df(spark), buffer(spark, 0, 1, 2, 3, 7)
    )
    assert collect_sorted(missing_df, "first_offset", "last_offset") == [
        (4, 6),
        (8, 10**15),
    ]


def test_offset_lookup_skips_empty_windows(spark, puts):
    actual_df = recovery.offset_lookup(buffer(spark, 3, 4, 5, 6, 8), puts)
    expected = [(3, ms(0)), (4, ms(60)), (5, ms(60)), (6, ms(180)), (8, None)]
    assert collect_sorted(actual_df, "row_offset", "window_start_ms") == expected


@pytest.mark.parametrize("committed", [[], [4]])
def test_replay_restores_uncommitted_offsets(spark, puts, committed):
    messages_df, changed_windows_df = recovery.replay(
        puts, make_commit_log_df(spark, *committed), make_source_df(spark)
    )
    expected = [
        (offset, row_id, True)
        for offset, _, row_id in EXPECTED_TICK_FEED
        if offset > max(committed, default=-1)
    ]
    assert collect_sorted(messages_df, "row_offset", "row_id", "intact") == expected
    assert collect_sorted(changed_windows_df) == []


def test_replay_reports_windows_with_rows_added_or_all_rows_deleted(spark, puts):
    _, changed_windows_df = recovery.replay(
        puts,
        make_commit_log_df(spark),
        make_source_df(spark, [*TICKS[:-1], (10, at(45))]),
    )
    assert collect_sorted(
        changed_windows_df, "window_start_ms", "recorded_rows", "present_rows"
    ) == [(ms(0), 4, 5), (ms(240), 1, 0)]


def test_buffered_row_takes_precedence_over_replayed_row(spark, puts):
    replayed_df = recovery.replay(
        puts, make_commit_log_df(spark, 5), make_source_df(spark)
    ).messages
    merged_df = recovery.merge_replayed(buffer(spark, 2, 6), replayed_df, "id")
    actual = [
        (offset, origin, value[:7])
        for offset, origin, value in collect_sorted(
            merged_df, "row_offset", "origin", "value"
        )
    ]
    assert actual == [
        (2, "held", "held 2"),
        (6, "both", "held 6"),
        (7, "replayed", '{"id":9'),
    ]


def test_open_batch_recovery_omits_unrecoverable_offsets_in_changed_window(spark, puts):
    schema = (
        f"{CONSUMER_SCHEMA}, batch_no bigint, start_offset bigint, end_offset bigint"
    )
    batch_log_df = create_df(spark, schema, [(*G1, 0, None, 6)])
    source_df = make_source_df(spark, [*TICKS, (10, at(45))])
    batch = recovery.recover_open_batches(
        batch_log_df, make_commit_log_df(spark, 0), buffer(spark, 1), puts, source_df
    )
    assert collect_sorted(batch.messages, "row_offset", "row_id") == [
        (1, None),
        (4, 5),
        (5, 6),
        (6, 7),
    ]
    assert collect_sorted(
        recovery.find_offset_gaps(batch.wanted, batch.messages),
        "first_offset",
        "last_offset",
    ) == [(2, 3)]


@pytest.mark.parametrize(
    "repaired, gaps, chain",
    [
        ([4, 5, 5, 8, 9], [], (5, 11)),
        ([4, 5, 8], [(ms(180), 1)], (3, 8)),
        ([4, 5, 7, 8, 9], [(ms(120), -1)], (2, 7)),
        ([], [(ms(60), 2), (ms(120), 1), (ms(180), 1)], (1, 3)),
    ],
)
def test_repairs_fill_only_matching_offset_gaps_between_windows(
    spark, repaired, gaps, chain
):
    offset_ranges = [(-1, 3), (5, 7), (8, 8), (9, 10), (10, 11)]
    puts_df = create_df(
        spark,
        PUT_SCHEMA,
        [
            make_ledger_put(window_id, window_id, *offsets)
            for window_id, offsets in enumerate(offset_ranges)
        ],
    )
    consumers_df = create_df(
        spark, f"{CONSUMER_SCHEMA}, start_ms bigint, jump_s int", [(*G1, ms(0), 60)]
    )
    other_group_repair = ("ticks", "g2", 9, 1, at(0))
    repairs_df = create_df(
        spark,
        REPAIR_SCHEMA,
        [*((*G1, offset, 1, at(0)) for offset in repaired), other_group_repair],
    )
    assert (
        collect_sorted(
            ledger.find_continuity_breaks(puts_df, consumers_df, repairs_df),
            "window_start_ms",
            "offset_gap",
        )
        == gaps
    )
    assert collect_sorted(
        ledger.find_safe_resume_points(consumers_df, puts_df, repairs_df),
        "chain_windows",
        "safe_offset",
    ) == [chain]
