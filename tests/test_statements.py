"""Tests that every job expressible in plain SQL returns exactly the same result as its SQL statement."""

import pytest

from tablefeed.cli import discover_jobs
from tablefeed.jobs.statements import list_sql_jobs, load_statement
from tablefeed.plans import numbering
from tests.support import assert_matches_sql, configured

# Together, these jobs cover every join and row numbering operation that selects its strategy by input size.
SIZE_DEPENDENT_JOBS = [
    "batch_window_spans",
    "commit_latency",
    "delivery_reconciliation",
    "feed_coverage",
    "ledger_continuity_audit",
    "offset_lookup",
    "recover_open_batch",
    "replay",
    "resend_missed_rows",
    "resume_from_ledger",
]


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_with_small_input_optimizations_disabled(
    spark, monkeypatch, odd_tables, job
):
    monkeypatch.setattr(numbering, "SMALL_GROUP", 0)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        assert (
            assert_matches_sql(
                discover_jobs()[job](spark, odd_tables), load_statement(job), odd_tables
            )
            > 0
        )


def test_only_jobs_without_a_single_exact_result_lack_sql_statements():
    assert set(discover_jobs()) - set(list_sql_jobs()) == {
        "balanced_backfill_slices",
        "lateness_quantiles",
        "learned_delay",
        "ordered_feed",
        "topic_duplicate_estimate",
        "window_volume_forecast",
    }
