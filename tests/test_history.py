"""Tests that replay restores snapshots, repairs and history across window changes, or reports mismatches."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablefeed.settings import InvalidOption, SettingsChanged
from tablefeed.sources.ledger_store import Ledger, LedgerConflict
from tablefeed.sources.tables import CatalogTable
from tablefeed.streaming.feed import SourceChanged
from tests.feeds import (
    fail_before_ledger_write,
    insert_ticks,
    get_recorded_windows,
    sent,
    summarize_messages,
    make_tick_feed,
    with_windows,
)
from tests.support import (
    EXPECTED_TICK_FEED,
    TICK_SCHEMA,
    TICKS,
    at,
    create_df,
    ms,
    collect_sorted,
)


class FailingRepairsLedger(Ledger):
    def add_repairs(self, *args):
        raise OSError("the ledger is out")


def with_source_rows(feed, rows):
    """Return a copy of the feed whose source table has the given rows and an extra all-null column."""
    create_df(
        feed.spark, f"{TICK_SCHEMA}, added map<string, int>", rows
    ).createOrReplaceTempView("changed_ticks")
    return replace(feed, table=CatalogTable("changed_ticks"))


def test_replay_restores_repairs_and_detects_changes_with_same_row_count(
    spark, tmp_path
):
    feed = make_tick_feed(spark, tmp_path)
    late_rows = [(10, at(60)), (11, at(70))]
    feed.catch_up(ms(420))
    insert_ticks(feed, *late_rows)
    received_df = create_df(spark, TICK_SCHEMA, TICKS)
    with pytest.raises(OSError, match="the ledger is out"):
        replace(feed, ledger=FailingRepairsLedger(spark, feed.ledger.path)).repair(
            received_df
        )
    feed.catch_up(ms(600))
    feed.repair(received_df)
    expected = [
        *EXPECTED_TICK_FEED[:6],
        (6, 0, 10),
        (7, 1, 10),
        (8, 1, 11),
        (9, 3, 7),
        (10, 4, 9),
    ]
    assert sent(feed) == summarize_messages(feed.replay(-1, 99)) == expected

    # Update one repaired row and one sent row in place, and replace a third with a new row.
    changed_feed = with_source_rows(
        feed, [*TICKS[:6], late_rows[0], (11, at(71)), (7, at(196)), (12, at(299.999))]
    )
    messages_df, mismatches_df = changed_feed.verified_replay(2, 99)
    assert summarize_messages(messages_df) == expected[3:8]
    assert collect_sorted(mismatches_df, "first_offset", "window_id", "repaired") == [
        (8, 1, True),
        (9, 3, False),
        (10, 4, False),
    ]
    with pytest.raises(SourceChanged, match="window 3 has other content"):
        changed_feed.replay(8, 9)


def test_snapshot_is_sent_once_before_half_open_windows_and_is_replayable(
    spark, tmp_path
):
    feed = make_tick_feed(
        spark, tmp_path, startTime=ms(30.5), windowSize="30 seconds", bounds="half_open"
    )
    feed = with_windows(feed, jump_s=30)
    with pytest.raises(InvalidOption, match="not due"):
        feed.snapshot(2, ms(330))
    for _ in range(2):
        feed.snapshot(2, ms(331))
    with_windows(feed, start_ms=ms(500)).catch_up(ms(391))
    expected = [
        (0, None, 8),
        (1, None, 1),
        (2, None, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 6),
    ]
    assert sent(feed) == summarize_messages(feed.replay(-1, 99)) == expected
    assert get_recorded_windows(feed) == [(-1, -1, 2), (0, 2, 4), (1, 4, 6)]


def test_empty_snapshot_is_recorded(spark, tmp_path):
    feed = with_source_rows(make_tick_feed(spark, tmp_path), TICKS[1:3])
    feed.snapshot(64, ms(300))
    assert (sent(feed), get_recorded_windows(feed)) == ([], [(-1, -1, -1)])


def test_window_change_must_be_explicit_and_keeps_earlier_offsets_replayable(
    spark, tmp_path
):
    feed = make_tick_feed(spark, tmp_path)
    resized_feed = with_windows(feed, size_s=180, jump_s=120)
    with pytest.raises(LedgerConflict, match="nothing to change"):
        resized_feed.change_windows()
    feed.catch_up(ms(360))
    with pytest.raises(SettingsChanged):
        resized_feed.catch_up(ms(660))
    assert resized_feed.change_windows().start_ms == ms(60)
    with pytest.raises(SettingsChanged):
        feed.catch_up(ms(660))

    fail_before_ledger_write(resized_feed, ms(660))
    with pytest.raises(LedgerConflict, match="not recorded"):
        feed.change_windows()
    resized_feed.catch_up(ms(660))
    expected = [
        *EXPECTED_TICK_FEED[:4],
        (4, 0, 5),
        (5, 0, 6),
        (6, 0, 7),
        (7, 1, 7),
        (8, 1, 9),
    ]
    assert sent(feed) == summarize_messages(resized_feed.replay(-1, 99)) == expected
    bounds_s = [
        (F.col(bound) - ms(0)) / 1000 for bound in ("window_start_ms", "window_end_ms")
    ]
    assert collect_sorted(feed.ledger.puts().select(*bounds_s)) == [
        (0, 60),
        (60, 240),
        (180, 360),
    ]
