"""Retention keeps a running feed's storage bounded over time."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablefeed import files
from tablefeed.operators.messages import DEDUP_COLUMNS, build_feed_messages
from tablefeed.settings import Consumer, FeedSpec, Windows
from tablefeed.sources import folders
from tablefeed.sources.buffer import CommitRefused
from tablefeed.sources.ledger_store import Ledger
from tablefeed.streaming.sent_keys import SentKeyStore
from tests.feeds import (
    EXPECTED_LEDGER,
    MESSAGE_SCHEMA,
    fail_before_ledger_write,
    get_recorded_windows,
    summarize_messages,
    make_tick_feed,
)
from tests.support import (
    START_MS,
    EXPECTED_TICK_FEED,
    at,
    create_df,
    ms,
    collect_sorted,
)


def read_column_from_disk(directory: Path, column: str = "row_offset") -> list:
    tables = (pq.ParquetFile(file).read() for file in directory.rglob("*.parquet"))
    return sorted(value for table in tables for value in table[column].to_pylist())


def test_commit_deletes_only_committed_messages_and_invalid_commit_deletes_none(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    feed = make_tick_feed(
        spark, tmp_path, bufferFolder=f"{tmp_path}/buffer", rowsPerSegment=3
    )
    buffer = feed.sink
    feed.catch_up(ms(420))
    for offset in (-1, 0, 0, 1, 2, 3):
        buffer.commit(offset)
        assert read_column_from_disk(tmp_path / "buffer") == list(range(offset + 1, 6))

    fail_before_ledger_write(feed, ms(600))
    for offset in (2, 6):
        with pytest.raises(CommitRefused, match="from 3 to 5"):
            buffer.commit(offset)
    assert (buffer.committed(), summarize_messages(buffer.read(MESSAGE_SCHEMA))) == (
        3,
        EXPECTED_TICK_FEED[4:6],
    )

    feed.catch_up(ms(660))
    assert summarize_messages(buffer.read(MESSAGE_SCHEMA)) == EXPECTED_TICK_FEED[4:]
    buffer.commit(7)
    assert [path.name for path in Path(buffer.path).rglob("*")] == [
        "_commits",
        f"{8:020d}",
    ]
    assert (
        get_recorded_windows(feed) == [*EXPECTED_LEDGER, (5, 7, 7)]
        and set(checkpoint_dir.glob("*/rdd-*")) <= initial_checkpoints
    )
    assert (
        collect_sorted(feed.ledger.puts(), "committed_offset")
        == [(-1,)] * 2 + [(3,)] * 4
    )


def test_commit_from_another_process_hides_messages_and_reports_expired_files(
    spark, tmp_path, monkeypatch
):
    feed = make_tick_feed(
        spark,
        tmp_path,
        bufferFolder=f"{tmp_path}/buffer",
        rowsPerSegment=3,
        storage="objects",
    )
    feed.catch_up(ms(600))
    monkeypatch.setattr(files, "_temporary", set())
    feed.sink.commit(3)
    assert summarize_messages(feed.sink.read(MESSAGE_SCHEMA)) == EXPECTED_TICK_FEED[4:]
    assert [read_column_from_disk(Path(directory)) for directory in feed.expired()] == [
        [0, 1, 2],
        [3, 4, 5],
    ]


def test_batch_writes_only_new_keys_and_deletes_expired_keys(spark, tmp_path):
    feed = make_tick_feed(
        spark, tmp_path, windowSize="3 minutes", oncePerKey=True, windowsPerBatch=1
    )
    snapshots = []
    keys_dir = tmp_path / "ledger" / "_sent_keys"
    replace(
        feed,
        on_batch=lambda _: snapshots.append(
            read_column_from_disk(keys_dir, "row_time")
        ),
    ).catch_up(ms(720))
    timestamps = [at(60), at(60.5), at(195), at(299.999)]
    assert snapshots == [
        timestamps[:2],
        timestamps[:3],
        timestamps,
        timestamps[2:],
        timestamps[3:],
    ]


def test_sent_key_store_lists_only_date_partitions_in_range(
    spark, tmp_path, monkeypatch
):
    store = SentKeyStore(Ledger(spark, str(tmp_path)), Consumer("t", "g"))
    start_day = START_MS // 86_400_000
    list_calls = []
    for past_day in range(start_day - 900, start_day):
        (
            tmp_path / "_sent_keys" / store.consumer.label / "by_day" / str(past_day)
        ).mkdir(parents=True)
    monkeypatch.setattr(
        folders, "list_names", lambda *args: list_calls.append(args) or []
    )
    store.read(ms(60), ms(86_460), "row_time timestamp_ntz")
    assert len(list_calls) == 2


def test_null_key_rows_are_each_sent_once_including_late_duplicates(spark):
    spec = FeedSpec(
        "t", "ts", Windows(START_MS, size_s=180), ("id", "part"), once_per_key=True
    )
    schema = "id bigint, part bigint, ts timestamp_ntz, note string"
    rows = [
        (1, 1, at(130), "a"),
        *((None, 1, at(130), note) for note in "bcc"),
        (1, None, at(130), "d"),
    ]
    empty_df = build_feed_messages(
        create_df(spark, schema, []), spec, range(1), 0
    ).select(*DEDUP_COLUMNS)
    first_df = build_feed_messages(
        create_df(spark, schema, rows), spec, range(2), 0, sent=empty_df
    )
    late_rows = [(1, 1, at(131), "changed"), rows[2], (None, 1, at(130), "e")]
    second_df = build_feed_messages(
        create_df(spark, schema, [*rows, *late_rows]),
        spec,
        range(2, 3),
        0,
        sent=first_df.select(*DEDUP_COLUMNS),
    )
    notes = [
        sorted(value[-3] for (value,) in collect_sorted(df, "value"))
        for df in (first_df, second_df)
    ]
    assert notes == [list("abccd"), list("ce")]
