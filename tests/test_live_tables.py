"""Tests that streaming output is independent of arrival order, batch boundaries, restarts and retries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablefeed.jobs import streams
from tablefeed.jobs.carrier import CLOCK_MS
from tablefeed.jobs.statements import load_statement
from tablefeed.settings import epoch_ms
from tests.support import assert_matches_sql, connect

STREAMED_TABLES = ["parcel_scans", "topic_records", "ledger_puts", "offset_commits"]
NUM_INPUT_CHUNKS = 3


def write_input_chunk(source_dir: str, input_dir: Path, chunk_id: int) -> None:
    """Write one third of each streamed table to the input directory. The source rows are already shuffled."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(list(range(chunk_id, len(table), NUM_INPUT_CHUNKS))),
            input_dir / f"{name}.parquet" / f"{chunk_id}.parquet",
        )
    pq.write_table(
        pq.read_table(f"{source_dir}/feed_consumers.parquet"),
        input_dir / "feed_consumers.parquet",
    )


def delete_last_checkpoint_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and its commit."""
    commits_dir = out_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_topic_dedup,
        streams.stream_mirror_upsert,
        streams.stream_consumer_progress,
        streams.stream_topic_throughput,
        streams.stream_delivery_watch,
    ],
)
def test_incremental_runs_with_retry_match_single_run(spark, odd_tables, tmp_path, job):
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    for chunk_id in range(NUM_INPUT_CHUNKS):
        write_input_chunk(odd_tables, input_dir, chunk_id)
        actual_df = job(spark, str(input_dir), str(out_dir))
        if chunk_id == 1:
            delete_last_checkpoint_commit(out_dir)
    assert_matches_sql(actual_df, load_statement(job.__name__), odd_tables)


def test_enriched_invoices_are_independent_of_stream_arrival_order(
    spark, odd_tables, tmp_path
):
    lagging_clock_ms = epoch_ms("2019-04-20 00:05")
    streams.stream_table_enrich(
        spark, odd_tables, str(tmp_path), (CLOCK_MS, lagging_clock_ms)
    )
    delete_last_checkpoint_commit(tmp_path)
    actual_df = streams.stream_table_enrich(spark, odd_tables, str(tmp_path))
    assert_matches_sql(actual_df, load_statement("stream_table_enrich"), odd_tables)


def test_every_record_is_ingested_or_quarantined(spark, odd_tables, tmp_path):
    ingested_count = (
        streams.stream_topic_dedup(spark, odd_tables, str(tmp_path))
        .groupBy()
        .sum("copies")
        .first()[0]
    )
    with connect(odd_tables) as connection:
        quarantined_count = len(
            connection.sql(f"FROM '{tmp_path}/_unreadable/*/*.parquet'")
        )
        assert quarantined_count > 0
        assert ingested_count + quarantined_count == len(
            connection.table("topic_records")
        )
