"""Tests for the jobs' side outputs: ledgers, reports and quarantine tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablefeed.jobs import audits, feeds, ledger, recovery, topics
from tablefeed.jobs.carrier import CLOCK_MS, CarrierDataset
from tablefeed.jobs.statements import expand_includes, load_statement
from tablefeed.operators.ledger import CONSUMER_KEY, RECORD_KEY
from tablefeed.operators.topics import parse_valid_records
from tablefeed.sources.ledger_store import Ledger
from tablefeed.sources.sinks import TopicFolder
from tablefeed.streaming import fleet
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    return lambda job: job(spark, odd_tables, str(tmp_path))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def new_puts(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger")).puts


@pytest.fixture
def check(odd_tables):
    """Return a helper that asserts a DataFrame matches a SQL query's result and is not empty."""

    def assert_matches_nonempty(df, sql: str) -> None:
        assert assert_matches_sql(df, expand_includes(sql), odd_tables) > 0

    return assert_matches_nonempty


def test_table_to_topic_records_all_windows_and_is_idempotent(run, new_puts, check):
    run(feeds.table_to_topic)
    check(run(feeds.table_to_topic), load_statement("table_to_topic"))
    check(
        new_puts().select("window_id", "start_offset", "end_offset"),
        f"""
        WITH counts AS (SELECT window_id, count(*) AS n FROM ({load_statement("table_to_topic")}) GROUP BY ALL),
        totals AS (
            SELECT window_id, coalesce(n, 0) AS n, coalesce(sum(n) OVER (ORDER BY window_id), 0)::BIGINT AS total
            FROM range(9918) windows(window_id) LEFT JOIN counts USING (window_id)
        )
        SELECT window_id, total - n - 1 AS start_offset, total - 1 AS end_offset FROM totals
        """,
    )


def test_resume_records_all_new_windows_and_is_idempotent(run, new_puts, stored, check):
    run(feeds.resume_from_ledger)
    check(run(feeds.resume_from_ledger), load_statement("resume_from_ledger"))
    check(
        new_puts().select(*RECORD_KEY, "start_offset", "end_offset"),
        f"""
        WITH ${{newest}},
        feeds AS (
            SELECT table_name, group_name, size_s, jump_s, delay_s, TIMESTAMP '2019-04-25 00:05:00' AS clock,
                coalesce(window_start_ms + 1000::BIGINT * jump_s, start_ms) AS start_ms,
                coalesce(end_offset, -1) AS base
            FROM feed_consumers LEFT JOIN newest USING (table_name, group_name)
            WHERE size_s > 0 AND jump_s > 0
        ),
        ${{windows}},
        totals AS (
            SELECT table_name, group_name, window_start_ms, count(scan_id) AS n,
                base + sum(count(scan_id)) OVER (PARTITION BY table_name, group_name ORDER BY window_start_ms) AS total
            FROM windows LEFT JOIN ({load_statement("resume_from_ledger")}) USING (table_name, group_name, window_start_ms)
            GROUP BY table_name, group_name, window_start_ms, base
        )
        SELECT * EXCLUDE (n, total), (total - n)::BIGINT AS start_offset, total::BIGINT AS end_offset FROM totals
        """,
    )
    assert collect_sorted(stored("skipped"), "group_name") == [
        ("backwards",),
        ("no jump",),
        ("no size",),
    ]


def test_resent_rows_are_recorded_as_repairs_and_resume_starts_at_next_offset(
    spark, odd_tables, tmp_path, run, new_puts, check
):
    run(feeds.resend_missed_rows)
    store = Ledger(spark, str(tmp_path / "ledger"))
    carrier = CarrierDataset(spark, odd_tables)
    check(
        store.repairs().select(*CONSUMER_KEY, "row_offset", "row_id"),
        f"SELECT table_name, group_name, row_offset, scan_id AS row_id FROM ({load_statement('resend_missed_rows')})",
    )
    # Window records are unchanged, so the count audit and replay return the same results as before.
    assert new_puts().count() == 0

    sink = TopicFolder(str(tmp_path / "again"))
    delivered_df = parse_valid_records(carrier.records, "scan_id")
    tables = carrier.consumers, carrier.puts, carrier.commits, carrier.scans
    assert (
        fleet.resend_missed(*tables, delivered_df, sink, store, CLOCK_MS + 1).count()
        == 0
    )
    repaired_df = (
        store.repairs()
        .groupBy(*CONSUMER_KEY)
        .agg(F.max("row_offset").alias("repaired"))
    )
    resumed_df = (
        run(feeds.resume_from_ledger)
        .groupBy(*CONSUMER_KEY)
        .agg(F.min("row_offset").alias("resumed"))
    )
    offset_pairs = collect_sorted(
        repaired_df.join(resumed_df, list(CONSUMER_KEY)), "repaired", "resumed"
    )
    assert offset_pairs and all(
        last_repaired + 1 == first_resumed
        for last_repaired, first_resumed in offset_pairs
    )


def test_import_stores_valid_writes_and_quarantines_cells_of_invalid_writes(
    run, new_puts, stored, check
):
    run(ledger.ledger_import)
    writes_sql = load_statement("ledger_import")
    check(
        new_puts().select(*RECORD_KEY, "end_offset"),
        f"SELECT table_name, group_name, window_start_ms, end_offset FROM ({writes_sql}) WHERE verdict = 'ok'",
    )
    check(
        stored("quarantine").select(
            "row_key", "qualifier", "version_ms", "cell_value", "verdict"
        ),
        f"""
        SELECT DISTINCT ledger_cells.*, verdict
        FROM ledger_cells JOIN ({writes_sql}) USING (row_key, version_ms) WHERE verdict <> 'ok'
        """,
    )


def test_exported_cells_are_sorted_by_key(run, tmp_path):
    run(ledger.ledger_export)
    cells_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("cells/*.parquet"))
    ]
    keys = [
        (cell["row_key"], cell["qualifier"])
        for cells in cells_by_file
        for cell in cells
    ]
    assert keys == sorted(set(keys))


def test_rewind_stores_ledger_and_commits_as_of_cutoffs(run, new_puts, stored, check):
    run(ledger.rewind_to_time)
    cutoffs_sql = load_statement("rewind_to_time")
    check(
        new_puts().select("put_id"),
        f"""
        WITH ${{records}}
        SELECT put_id FROM records LEFT JOIN ({cutoffs_sql}) USING (table_name, group_name)
        WHERE resume_ms IS NULL OR window_start_ms < resume_ms
        """,
    )
    check(
        stored("commits"),
        f"""
        WITH ${{commits}}
        SELECT table_name, group_name, coalesce(new_commit, done) AS committed_offset
        FROM commits FULL JOIN ({cutoffs_sql}) USING (table_name, group_name)
        """,
    )


def test_commit_offsets_writes_final_positions_and_errors(run, stored, check):
    run(recovery.commit_offsets)
    check(
        stored("positions"),
        """
        SELECT table_name, group_name, greatest(max(committed_offset), -1) AS committed_offset
        FROM offset_commits GROUP BY ALL
        """,
    )
    check(
        stored("errors"),
        f"FROM ({load_statement('commit_offsets')}) WHERE outcome = 'out_of_order'",
    )


def test_requested_offsets_are_recovered_in_order_or_reported(
    run, stored, check, tmp_path
):
    recovered_df = run(recovery.recover_open_batch).select(*CONSUMER_KEY, "row_offset")
    unrecovered_df = stored("unrecovered").selectExpr(
        *CONSUMER_KEY, "explode(sequence(first_offset, last_offset))"
    )
    check(
        recovered_df.union(unrecovered_df),
        """
        WITH ${commits}
        SELECT table_name, group_name,
            unnest(range(greatest(coalesce(start_offset, -1), coalesce(done, -1)) + 1, end_offset + 1)) AS row_offset
        FROM (SELECT DISTINCT ON (table_name, group_name) * FROM batch_ranges ORDER BY batch_no DESC)
        LEFT JOIN commits USING (table_name, group_name)
        """,
    )
    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("messages/*.parquet"))
    ]
    written = [
        (row["table_name"], row["group_name"], row["row_offset"])
        for rows in rows_by_file
        for row in rows
    ]
    assert written == collect_sorted(recovered_df)
    assert stored("changed_windows").count() > 0


def test_rejected_launches_are_quarantined_with_raw_options_and_reason(
    run, stored, check
):
    run(audits.validate_feed_options)
    check(
        stored("quarantine"),
        f"""
        SELECT feed_launches.*, bad_option
        FROM feed_launches JOIN ({load_statement("validate_feed_options")}) USING (launch_id) WHERE bad_option IS NOT NULL
        """,
    )


def test_invalid_messages_are_quarantined_with_payload(run, stored, check):
    run(topics.topic_decode)
    check(
        stored("decoded/table=quarantine").select("topic_offset", "payload", "verdict"),
        f"""
        SELECT topic_offset, payload, verdict
        FROM topic_records JOIN ({load_statement("topic_decode")}) USING (topic, topic_partition, topic_offset)
        WHERE verdict <> 'ok'
        """,
    )
