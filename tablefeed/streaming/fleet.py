"""Resume, repair and replay all configured consumers in bulk, using only the state in the ledger.

As in a single feed, messages are published before the ledger is updated. If a run fails between the
two steps, retry with the same clock value: a broker receives the same messages again, and a folder
sink, which must be set to ``keep_first``, retains the messages it already has.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame

from tablefeed.operators import fleet
from tablefeed.operators.ledger import RECORD_KEY
from tablefeed.operators.messages import to_json_messages
from tablefeed.operators.recovery import rows_in_windows
from tablefeed.operators.verified import VerifiedReplay, verified_replay
from tablefeed.plans.staging import pin
from tablefeed.sources.ledger_store import Ledger
from tablefeed.sources.sinks import Sink


def resume_all(
    consumers: DataFrame,
    puts: DataFrame,
    rows: DataFrame,
    sink: Sink,
    ledger: Ledger,
    clock_ms: int,
    condition: Column | None = None,
) -> DataFrame:
    """Catch up every consumer from its position in ``puts`` and return the published messages.

    ``condition`` filters the messages. It can reference the row, its window bounds and its consumer's settings.
    """
    restart_points = pin(
        fleet.get_restart_points(consumers, puts, ledger.repairs(), clock_ms)
    )
    published = sink.publish(
        fleet.build_catch_up_messages(restart_points, rows, clock_ms, condition),
        f"resume-{clock_ms}",
    )
    ledger.upsert(fleet.build_catch_up_puts(restart_points, published, clock_ms))
    return published


def resend_missed(
    consumers: DataFrame,
    puts: DataFrame,
    commits: DataFrame,
    rows: DataFrame,
    delivered: DataFrame,
    sink: Sink,
    ledger: Ledger,
    clock_ms: int,
) -> DataFrame:
    """Publish the rows of committed windows that are missing from ``delivered`` and return the messages.

    Their offsets are stored as repairs, so existing window records are unchanged. A running feed
    does not see these repairs, so stop the consumers first.
    """
    repairs = ledger.repairs()
    batch_name = f"resend-{clock_ms}"
    missed_rows = fleet.find_missed_rows(
        pin(fleet.get_repair_points(consumers, puts, repairs)),
        puts,
        commits,
        rows,
        delivered,
    )
    published = sink.publish(
        fleet.build_repair_messages(missed_rows, repairs, clock_ms), batch_name
    )
    ledger.add_repairs(published, batch_name)
    return published


def resend_late(
    consumers: DataFrame,
    rows: DataFrame,
    sent_messages: DataFrame,
    sink: Sink,
    ledger: Ledger,
    clock_ms: int,
) -> DataFrame:
    """Backfill every recorded window with its late-arriving rows and return the published messages.

    ``sent_messages`` holds the messages already sent for those windows. Unlike :func:`resend_missed`, this sends
    a row once per window that is missing it, so a replay can still verify every window. Stop the consumers first.
    """
    puts = ledger.puts()
    repairs = ledger.repairs()
    key_columns = [*RECORD_KEY, "row_id"]
    repair_points = pin(fleet.get_repair_points(consumers, puts, repairs))
    sent_keys = sent_messages.select(key_columns).union(repairs.select(key_columns))
    published = sink.publish(
        fleet.build_late_messages(repair_points, puts, rows, sent_keys, clock_ms),
        f"late-{clock_ms}",
    )
    ledger.add_repairs(published, f"late-{clock_ms}")
    return published


def replay_all(
    offset_ranges: DataFrame, rows: DataFrame, sink: Sink, ledger: Ledger, clock_ms: int
) -> VerifiedReplay:
    """Republish the messages whose source rows are unchanged and return them with a report of the mismatches.

    ``offset_ranges`` lists each consumer, its ``topic`` and the offsets to replay: ``after < offset <= until``.
    """
    read_window_rows = partial(rows_in_windows, rows.drop("inserted_at"))
    order_columns = ["row_time", "row_id"]
    verified_rows, mismatches = verified_replay(
        offset_ranges,
        ledger.records(),
        ledger.repairs(),
        read_window_rows,
        order_columns,
        ["topic"],
    )
    messages = to_json_messages(
        verified_rows, clock_ms, "window_start_ms", "repaired", "row_id"
    )
    return VerifiedReplay(sink.publish(messages, f"replay-{clock_ms}"), mismatches)
