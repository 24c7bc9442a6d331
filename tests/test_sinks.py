"""Writes to topics and stored tables are safe to retry."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tablefeed.files import list_names
from tablefeed.operators.messages import build_feed_messages
from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.settings import FeedSpec, Windows
from tablefeed.sources.folders import publish_once, save
from tablefeed.sources.sinks import KafkaTopics, TopicFolder
from tablefeed.sources.upsert_table import UpsertTable
from tablefeed.streaming.landing import Replica
from tests.support import (
    START_MS,
    TICK_SCHEMA,
    TICKS,
    configured,
    create_df,
    ms,
    collect_sorted,
)


@pytest.fixture
def messages(spark):
    spec = FeedSpec("ticks", "ts", Windows(START_MS), ("id",), topic="clock")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return build_feed_messages(
            create_df(spark, TICK_SCHEMA, TICKS), spec, range(5), ms(600)
        )


def read_rows_per_file(directory) -> list[list[dict]]:
    return [
        rows
        for path in sorted(directory.glob("*.parquet"))
        if (rows := pq.read_table(path).to_pylist())
    ]


def test_topic_folder_writes_batch_once_in_offset_order(messages, tmp_path):
    topic = TopicFolder(str(tmp_path), keep_first=True)
    topic.publish(messages, "batch")
    assert topic.publish(messages.limit(1), "batch").count() == 8
    rows_per_file = read_rows_per_file(tmp_path / "batch")
    assert len(rows_per_file) > 1
    assert [row["row_offset"] for rows in rows_per_file for row in rows] == list(
        range(8)
    )


def test_latest_batch_attempt_replaces_earlier_attempts(spark, messages, tmp_path):
    topic = TopicFolder(str(tmp_path))
    for batch_name, row_count in [("a", 8), ("b", 1), ("a", 5), ("a", 2)]:
        assert (
            topic.publish(
                messages.where(F.col("row_offset") < row_count), batch_name
            ).count()
            == row_count
        )
    assert collect_sorted(topic.read(spark, "row_offset bigint")) == [(0,), (0,), (1,)]


@pytest.mark.parametrize(
    ("partitions", "expected"),
    [(1, [list(range(8))]), (2, [[0, 1, 2, 6, 7], [3, 4, 5]])],
)
def test_each_kafka_partition_is_written_by_one_task_in_offset_order(
    messages, tmp_path, partitions, expected
):
    sink = KafkaTopics(
        {"path": str(tmp_path)},
        partitions,
        f"{tmp_path}/_outbox",
        rows_per_chunk=3,
        format="parquet",
    )
    sink.publish(messages.orderBy(F.desc("row_offset")), "batch")
    records_per_task = read_rows_per_file(tmp_path)
    assert [
        [int(record["headers"][-1]["value"]) for record in records]
        for records in records_per_task
    ] == expected
    for partition, records in enumerate(records_per_task):
        assert {
            (record["topic"], record["partition"], record["key"]) for record in records
        } == {("clock", partition, None)}


def test_failed_write_leaves_no_output(spark, tmp_path):
    with pytest.raises(PySparkException):
        publish_once(
            spark.range(8).select(F.assert_true(F.col("id") < 7).cast("int")),
            f"{tmp_path}/batch",
        )
    assert list_names(spark, str(tmp_path)) == []
    assert publish_once(spark.range(8), f"{tmp_path}/batch")


def test_save_raises_if_path_exists(spark, tmp_path):
    save(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save(spark.range(1), f"{tmp_path}/table")


def test_upsert_remains_idempotent_after_compaction(spark, tmp_path):
    def create_load_df(load_no: int):
        return create_df(
            spark, "key int, version int", [(load_no % 3, load_no), (9, -load_no)]
        )

    table = UpsertTable(
        spark,
        str(tmp_path),
        create_load_df(0).schema,
        lambda df: get_top_row_per_key(df, ["key"], ["version"]),
    )
    assert collect_sorted(table.read()) == []
    for load_no in range(7):
        assert table.upsert(create_load_df(load_no), load_no)
        table.compact(keep=2)
        assert len(list_names(spark, table.path)) - len(table.superseded()) <= 2
    assert not table.upsert(create_load_df(99), 1)
    assert collect_sorted(table.read()) == [(0, 6), (1, 4), (2, 5), (9, 0)]


def test_replica_deduplicates_reapplied_messages(spark, messages, tmp_path):
    replica = Replica(create_df(spark, TICK_SCHEMA, []), ["id"], str(tmp_path))
    for load_no in range(2):
        replica.apply(messages, load_no)
    assert collect_sorted(replica.read()) == [*TICKS[1:7], TICKS[8]]
