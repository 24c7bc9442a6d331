"""Tests for atomic writes, rename-free commits, and failover between two job instances sharing a ledger."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tablefeed import files
from tablefeed.settings import Consumer, SettingsChanged
from tablefeed.sources import folders
from tablefeed.sources.folders import LoadStore, load
from tablefeed.sources.ledger_store import Ledger, LedgerConflict
from tablefeed.sources.sinks import RecordedTopic
from tablefeed.streaming.lease import Claim, Lease, LeaseLost, find_open_claim
from tests.feeds import (
    EXPECTED_LEDGER,
    fail_before_ledger_write,
    insert_ticks,
    get_recorded_windows,
    sent,
    summarize_messages,
    make_tick_feed,
    with_windows,
    with_new_checkpoint,
)
from tests.support import EXPECTED_TICK_FEED, at, ms, collect_sorted


def received(feed) -> list[tuple]:
    """Return (sender, offset, id) for each record in a single-partition topic, in log order."""
    records = collect_sorted(
        feed.sink.read(feed.spark), "position", "headers.value", "value"
    )
    assert [record[0] for record in records] == list(range(len(records)))
    return [
        (headers[-1].decode(), int(headers[-2]), json.loads(value)["id"])
        for _, headers, value in records
    ]


def make_job_instance(spark, base_dir, sender: str, **options):
    instance_options = {"sender": sender, "checkpointLocation": f"{base_dir}/{sender}"}
    return make_tick_feed(
        spark,
        base_dir,
        brokerFolder=f"{base_dir}/broker",
        topicPartitions=1,
        **instance_options,
        **options,
    )


def test_concurrent_marker_writers_all_return_the_stored_value(spark, tmp_path):
    with ThreadPoolExecutor(6) as pool:
        for name in range(10):
            returned_values = set(
                pool.map(
                    lambda line: files.write_marker_if_absent(
                        spark, f"{tmp_path}/{name}", line
                    ),
                    "abcdef",
                )
            )
            assert returned_values == {files.read_marker(spark, f"{tmp_path}/{name}")}


def test_partially_written_marker_is_ignored_and_does_not_block_writes(spark, tmp_path):
    (tmp_path / "note").write_text("half a li")
    assert files.read_marker(spark, f"{tmp_path}/note") is None
    assert [
        files.write_marker_if_absent(spark, f"{tmp_path}/note", line)
        for line in ("first", "second")
    ] == ["first", "first"]


def test_markers_work_through_hadoop_filesystem_streams(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.notes.link./all", tmp_path.as_uri()
    )
    assert [
        files.write_marker_if_absent(spark, "viewfs://notes/all/a/note", line)
        for line in ("é", "other")
    ] == ["é", "é"]
    assert not files.create(spark, "viewfs://notes/all/a/note")


@pytest.mark.parametrize("renames", [True, False])
def test_publish_is_atomic_and_only_temporary_loads_can_be_discarded(
    spark, tmp_path, renames
):
    def fail() -> None:
        raise OSError("killed")

    store = LoadStore(spark, str(tmp_path), renames)
    with pytest.raises(OSError, match="killed"):
        store.publish(spark.range(1), "shelf/a", fail)
    assert (store.listed("shelf"), store.find("shelf/a")) == ({}, None)
    assert [
        store.publish(spark.range(row_count), "shelf/a") for row_count in (2, 3)
    ] == [True, False]
    store.publish(spark.range(4), "shelf/b", is_temporary=True)
    for name in "ab":
        store.discard(f"shelf/{name}")
    assert collect_sorted(
        load(
            spark,
            list(LoadStore(spark, str(tmp_path)).listed("shelf").values()),
            "id long",
        )
    ) == [(0,), (1,)]


def test_load_is_committed_if_writer_crashes_right_after_writing_marker(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "create", lambda *_: False)
    store = LoadStore(spark, str(tmp_path), renames=False)
    store.publish(spark.range(1), "a")
    assert store.listed() == {"a": store.find("a")}


def test_object_store_commits_messages_with_ledger_records_without_renames(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(folders, "rename")
    feed = make_tick_feed(spark, tmp_path, storage="objects")
    fail_before_ledger_write(feed, ms(420))
    assert list(tmp_path.glob("topics/ticks/_attempts/*/*.parquet")) and (
        sent(feed),
        get_recorded_windows(feed),
    ) == ([], [])
    with_new_checkpoint(feed).catch_up(ms(600))
    assert (sent(feed), get_recorded_windows(feed)) == (
        EXPECTED_TICK_FEED,
        EXPECTED_LEDGER,
    )
    assert summarize_messages(feed.replay(4, 6)) == EXPECTED_TICK_FEED[5:7]
    assert (
        len(feed.expired()) == 1
        and Ledger(spark, feed.ledger.path).position(feed.spec.consumer).end_offset == 7
    )


def test_object_store_is_detected_from_uri_scheme(spark, tmp_path):
    # The bucket is a placeholder and is never accessed.
    feed = make_tick_feed(
        spark,
        tmp_path,
        ledger="s3a://example/ledger",
        topicFolder="s3a://example/topics",
    )
    assert isinstance(feed.sink, RecordedTopic) and not feed.ledger.renames


def test_takeover_enforces_open_claim_and_fences_old_lease(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    consumer = Consumer("t", "g")
    claim = Claim("windows", 0, 60, 60, 0, 2)
    old_lease = Lease.take(ledger, consumer)
    old_lease.claim(None, claim)
    Lease.take(ledger, Consumer("t", "other"))
    old_lease.check()
    new_lease = Lease.take(ledger, consumer)
    with pytest.raises(LeaseLost):
        old_lease.claim(None, claim)
    with pytest.raises(LedgerConflict, match="is claimed as"):
        new_lease.claim(None, claim._replace(stop_window=5))
    new_lease.claim(None, find_open_claim(ledger, consumer, None))


def test_fenced_instance_stops_sending_and_rejected_start_does_not_take_over(
    spark, tmp_path
):
    old_feed = make_job_instance(spark, tmp_path, "a", windowsPerBatch=1)
    new_feed = make_job_instance(spark, tmp_path, "b")

    def attempt_takeover(position) -> None:
        if position.window_id == 0:
            with pytest.raises(SettingsChanged):
                with_windows(new_feed, size_s=120).catch_up(ms(600))
        else:
            new_feed.catch_up(ms(600))

    with pytest.raises(StreamingQueryException, match="has taken over"):
        replace(old_feed, on_batch=attempt_takeover).catch_up(ms(600))
    assert received(new_feed) == [
        ("ab"[window_id > 1], offset, row_id)
        for offset, window_id, row_id in EXPECTED_TICK_FEED
    ]
    assert get_recorded_windows(new_feed) == EXPECTED_LEDGER and not list(
        tmp_path.glob("ledger/_outbox/*")
    )


def test_new_instance_resends_uncommitted_batch_unchanged_and_reports_expired_outbox(
    spark, tmp_path, monkeypatch
):
    old_feed = make_job_instance(spark, tmp_path, "a")
    new_feed = make_job_instance(spark, tmp_path, "b", startTime=ms(30))
    fail_before_ledger_write(old_feed, ms(420))
    insert_ticks(old_feed, (10, at(45)))
    monkeypatch.setattr(files, "_temporary", set())
    assert new_feed.expired() == []
    new_feed.catch_up(ms(600))
    assert [record[1:] for record in received(new_feed)] == [
        (offset, row_id)
        for offset, _, row_id in EXPECTED_TICK_FEED[:6] + EXPECTED_TICK_FEED
    ]
    assert (
        new_feed.expired()
        == [str(path) for path in tmp_path.glob("ledger/_outbox/*")]
        != []
    )
