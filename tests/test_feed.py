"""Tests that a feed delivers each window once with stable offsets across restarts, crashes and clock skew."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tablefeed.operators.ledger import REPAIR_SCHEMA
from tablefeed.settings import FeedSpec, SettingsChanged, Windows, now_ms
from tablefeed.sources.ledger_store import Ledger, LedgerConflict
from tablefeed.sources.sinks import KafkaTopics, TopicFolder
from tablefeed.sources.stream import DueWindowsSource, register
from tablefeed.sources.tables import FileTable
from tablefeed.streaming.feed import Feed, SourceChanged, catch_up_all, follow
from tablefeed.streaming.sent_keys import SentKeyStore
from tests.feeds import (
    EXPECTED_LEDGER,
    MESSAGE_SCHEMA,
    crash,
    fail_before_ledger_write,
    insert_ticks,
    get_recorded_windows,
    sent,
    summarize_messages,
    with_spec,
    with_windows,
    with_new_checkpoint,
)
from tests.support import (
    START_MS,
    EXPECTED_TICK_FEED,
    TICKS,
    at,
    create_df,
    ms,
    collect_sorted,
)


@pytest.fixture
def feed(spark, tmp_path):
    spec = FeedSpec("ticks", "ts", Windows(START_MS), ("id",), group="g1")
    paths = [
        str(tmp_path / name) for name in ("ticks", "topic", "ledger", "checkpoint")
    ]
    tick_feed = Feed(
        spark,
        spec,
        FileTable(paths[0]),
        TopicFolder(paths[1]),
        Ledger(spark, paths[2]),
        paths[3],
    )
    insert_ticks(tick_feed, *TICKS)
    return tick_feed


def test_backfill_sends_and_records_all_due_windows_within_batch_limit(feed):
    positions = []
    limited_feed = replace(
        with_spec(feed, windows_per_batch=2), on_batch=positions.append
    )
    limited_feed.catch_up(ms(600))
    limited_feed.catch_up(ms(600))
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )
    assert [(position.window_id, position.end_offset) for position in positions] == [
        (1, 5),
        (3, 6),
        (4, 7),
    ]
    first_message = collect_sorted(
        feed.sink.read(feed.spark, MESSAGE_SCHEMA), "row_offset", "key", "value"
    )[0]
    assert first_message == (0, None, '{"id":2,"ts":"2024-01-01 00:00:00.000000"}')


def test_restart_ignores_new_start_time_clock_rollback_and_late_rows(feed):
    feed.catch_up(ms(420))
    assert sent(feed) == EXPECTED_TICK_FEED[:6]
    insert_ticks(feed, (10, at(45)))
    for clock_ms in (ms(360), ms(600)):
        with_windows(feed, start_ms=clock_ms).catch_up(clock_ms)
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )


def test_sliding_feed_resumes_at_next_window_after_checkpoint_loss(feed):
    sliding_feed = with_windows(feed, size_s=120)
    sliding_feed.catch_up(ms(420))
    with_new_checkpoint(with_windows(sliding_feed, start_ms=ms(500))).catch_up(ms(600))
    ids_by_window = [[2, 3, 4, 5, 6], [5, 6], [7], [7, 9]]
    assert [row[1:] for row in sent(feed)] == [
        (i, row_id) for i, ids in enumerate(ids_by_window) for row_id in ids
    ]
    assert get_recorded_windows(feed) == [(0, -1, 4), (1, 4, 6), (2, 6, 7), (3, 7, 9)]


def test_retried_batch_overwrites_previous_output(feed):
    fail_before_ledger_write(feed, ms(420))
    insert_ticks(feed, (10, at(45)))
    feed.catch_up(ms(420))
    assert sent(feed) == [
        (0, 0, 2),
        (1, 0, 3),
        (2, 0, 4),
        (3, 0, 10),
        (4, 0, 5),
        (5, 1, 5),
        (6, 1, 6),
    ]
    assert get_recorded_windows(feed) == [(0, -1, 4), (1, 4, 6)]


def test_kafka_retry_never_reuses_offset_for_different_row(feed, tmp_path):
    kafka_sink = KafkaTopics(
        {"path": f"{tmp_path}/broker"}, 2, f"{tmp_path}/outbox", format="parquet"
    )
    feed = replace(with_spec(feed, rows_per_batch=6), sink=kafka_sink)
    fail_before_ledger_write(feed, ms(600))
    insert_ticks(feed, (10, at(45)))
    feed.catch_up(ms(600))
    records = (
        feed.spark.read.parquet(f"{tmp_path}/broker")
        .select("value", "headers.value")
        .collect()
    )
    received = [
        (int(headers[-1]), json.loads(value)["id"]) for value, headers in records
    ]
    assert sorted(received) == sorted(
        (offset, row_id)
        for offset, _, row_id in EXPECTED_TICK_FEED + EXPECTED_TICK_FEED[:6]
    )
    assert get_recorded_windows(feed) == EXPECTED_LEDGER


def test_row_limit_splits_batches_at_window_boundaries(feed):
    positions = []
    replace(with_spec(feed, rows_per_batch=3), on_batch=positions.append).catch_up(
        ms(600)
    )
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )
    assert [(position.window_id, position.end_offset) for position in positions] == [
        (0, 3),
        (3, 6),
        (4, 7),
    ]


def test_feed_resumes_after_repair_offsets_and_replay_reports_unrecoverable_repair(
    feed,
):
    feed.catch_up(ms(420))
    feed.ledger.add_repairs(
        create_df(feed.spark, REPAIR_SCHEMA, [(*feed.spec.consumer, 6, 99, at(430))]),
        "repair",
    )
    feed.catch_up(ms(600))
    assert sent(feed) == [*EXPECTED_TICK_FEED[:6], (7, 3, 7), (8, 4, 9)]
    assert summarize_messages(feed.verified_replay(-1, 99).messages) == sent(feed)
    with pytest.raises(SourceChanged, match="the repair at offset 6"):
        feed.replay(-1, 99)


def test_overlapping_windows_capture_late_row_and_deduplicate_keys_across_crash(feed):
    lookback_feed = with_spec(with_windows(feed, size_s=120), once_per_key=True)
    lookback_feed.catch_up(ms(420))
    insert_ticks(feed, (10, at(45)), (11, at(100)))
    fail_before_ledger_write(lookback_feed, ms(540))
    with_new_checkpoint(lookback_feed).catch_up(ms(540))
    lookback_feed = replace(lookback_feed, checkpoint=f"{feed.checkpoint}-third")
    lookback_feed.catch_up(ms(600))
    first_seen = [(0, 2), (0, 3), (0, 4), (0, 5), (0, 6), (1, 11), (2, 7), (3, 9)]
    assert sent(feed) == [
        (offset, *message) for offset, message in enumerate(first_seen)
    ]
    schema = "row_key struct<id: bigint>, row_time timestamp_ntz"
    sent_keys_df = SentKeyStore(feed.ledger, feed.spec.consumer).read(
        ms(240), ms(300), schema
    )
    assert collect_sorted(sent_keys_df, "row_key.id") == [(9,)]


def test_concurrent_feeds_use_separate_sources(feed):
    assert register(feed.spark, DueWindowsSource) != register(
        feed.spark, DueWindowsSource
    )
    feeds = [
        replace(with_spec(feed, group=f"g{n}"), checkpoint=f"{feed.checkpoint}-{n}")
        for n in range(8)
    ]
    catch_up_all(feeds, ms(600))
    assert [sent(group_feed) for group_feed in feeds] == [EXPECTED_TICK_FEED] * 8


def test_folder_sink_with_keep_first_preserves_offsets_from_first_attempt(feed):
    feed = replace(feed, sink=replace(feed.sink, keep_first=True))
    fail_before_ledger_write(feed, ms(420))
    assert (sent(feed), get_recorded_windows(feed)) == (EXPECTED_TICK_FEED[:6], [])
    insert_ticks(feed, (10, at(45)))
    feed.catch_up(ms(600))
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )


def test_recorded_but_uncommitted_batch_is_not_resent(feed):
    with pytest.raises(StreamingQueryException, match="the job is killed"):
        replace(feed, on_batch=crash).catch_up(ms(420))
    feed.catch_up(ms(600))
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )


def test_read_error_fails_feed_without_losing_windows(feed):
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        replace(feed, table=FileTable(f"{feed.table.path}-gone")).catch_up(ms(600))
    feed.catch_up(ms(600))
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )


def test_resume_rejects_changed_window_settings_or_different_ledger(feed):
    feed.catch_up(ms(420))
    for overrides in ({"size_s": 120}, {"jump_s": 30}):
        with pytest.raises(SettingsChanged):
            with_windows(feed, **overrides).catch_up(ms(600))
    with pytest.raises(StreamingQueryException, match="bounds"):
        with_windows(feed, half_open=True).catch_up(ms(600))
    with pytest.raises(StreamingQueryException, match="start with a new checkpoint"):
        replace(feed, ledger=Ledger(feed.spark, f"{feed.ledger.path}-empty")).catch_up(
            ms(600)
        )
    assert sent(feed) == EXPECTED_TICK_FEED[:6]


def test_consumer_groups_sharing_ledger_and_topic_are_isolated(feed):
    delayed_feed = with_new_checkpoint(
        with_windows(with_spec(feed, group="G1"), delay_s=540)
    )
    catch_up_all([feed, delayed_feed], ms(600))
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )
    assert (sent(delayed_feed), get_recorded_windows(delayed_feed)) == (
        EXPECTED_TICK_FEED[:4],
        EXPECTED_LEDGER[:1],
    )


def test_replay_reproduces_sent_offsets_unless_source_window_changed(feed):
    feed.catch_up(ms(600))
    restarted_feed = with_windows(feed, start_ms=now_ms())
    assert summarize_messages(restarted_feed.replay(-1, 99)) == EXPECTED_TICK_FEED
    insert_ticks(feed, (10, at(45)))
    assert summarize_messages(restarted_feed.replay(4, 6)) == EXPECTED_TICK_FEED[5:7]
    with pytest.raises(
        SourceChanged, match="window 0 had 4 rows when it was sent and has 5 now"
    ):
        restarted_feed.replay(2, 6)
    with pytest.raises(LedgerConflict):
        restarted_feed.replay(7, 9)


def test_live_feed_waits_for_window_release_time(feed):
    live_feed = with_windows(
        feed, start_ms=now_ms(), size_s=1, jump_s=1, delay_s=1, half_open=True
    )
    start = datetime.fromtimestamp(
        live_feed.spec.windows.start_ms // 1000, UTC
    ).replace(tzinfo=None)
    insert_ticks(
        feed,
        *(
            (20 + second, start + timedelta(seconds=second))
            for second in (-1, 0, 2, 3600)
        ),
    )

    def stop_after_three_windows(position) -> None:
        assert now_ms() >= live_feed.spec.windows.release_of(position.window_id)
        if position.window_id >= 2:
            crash(position)

    with pytest.raises(StreamingQueryException, match="the job is killed"):
        follow(
            [replace(live_feed, on_batch=stop_after_three_windows)],
            poll="100 milliseconds",
        )
    assert sent(feed) == [(0, 0, 20), (1, 2, 22)]
    assert feed.spark.streams.active == []
