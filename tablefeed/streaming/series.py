"""Determine where a consumer resumes: its current window series and the next window in it.

The series is fixed by the consumer's first run. It can only be replaced by an explicit *series change*,
stored alongside the ledger, so that a misconfiguration can never shift a consumer's windows.
"""

from __future__ import annotations

import json
from dataclasses import replace
from typing import NamedTuple

from tablefeed.files import list_names, write_marker_if_absent, read_marker
from tablefeed.operators.ledger import SNAPSHOT_WINDOW_ID
from tablefeed.settings import FeedSpec, Windows
from tablefeed.sources.ledger_store import (
    Ledger,
    LedgerConflict,
    Position,
    get_resume_offset_and_put_id,
)
from tablefeed.streaming.lease import Claim, Lease, find_open_claim


class RestartState(NamedTuple):
    """A consumer's state as loaded from the ledger. ``next_start_ms`` is None for a new consumer."""

    windows: Windows
    position: Position | None
    next_start_ms: int | None
    claim: Claim | None
    changes: int


class _SeriesChange(NamedTuple):
    """A new window series that takes effect at ``put_id``."""

    put_id: int
    start_ms: int
    size_s: int
    jump_s: int


def load_restart_state(ledger: Ledger, spec: FeedSpec) -> RestartState:
    """Load a consumer's stored series with the delay and bounds of ``spec``, whose start applies only to new consumers.

    Raises :class:`~tablefeed.settings.SettingsChanged` if the spec has a different window size or jump.
    """
    windows = spec.windows
    position = ledger.position(spec.consumer)
    claim, (change_count, latest_change) = find_open_claim(
        ledger, spec.consumer, position
    ), _load_latest_change(ledger, spec)
    if (
        latest_change
        and latest_change.put_id == get_resume_offset_and_put_id(position)[1]
    ):
        size_and_jump = (latest_change.size_s, latest_change.jump_s)
        next_start_ms = latest_change.start_ms
        next_window_id = 0
    elif position and position.window_id == SNAPSHOT_WINDOW_ID:
        size_and_jump = (
            (claim.size_s, claim.jump_s) if claim else (windows.size_s, position.jump_s)
        )
        next_start_ms = position.window_end_ms
        next_window_id = 0
    elif position:
        # An externally written record has no window ID or jump, so a new series starts after it.
        size_and_jump = (
            position.window_end_ms - position.window_start_ms
        ) // 1000, position.jump_s or windows.jump_s
        next_start_ms = position.window_start_ms + 1000 * windows.jump_s
        next_window_id = 0 if position.window_id is None else position.window_id + 1
    elif claim:
        size_and_jump = (claim.size_s, claim.jump_s)
        next_start_ms = claim.start_ms
        next_window_id = 0
    else:
        return RestartState(windows, None, None, None, change_count)
    windows.check_continues(*size_and_jump, windows.half_open)
    series = replace(
        windows, start_ms=next_start_ms - 1000 * windows.jump_s * next_window_id
    )
    return RestartState(series, position, next_start_ms, claim, change_count)


def record_series_change(ledger: Ledger, spec: FeedSpec) -> Windows:
    """Record that a consumer switches to the spec's window size and jump, starting at the end of its last window."""
    Lease.take(ledger, spec.consumer)
    position = ledger.position(spec.consumer)
    if position is None:
        raise LedgerConflict(
            f"{spec.consumer} has read no window yet, so there is nothing to change"
        )
    if find_open_claim(ledger, spec.consumer, position):
        raise LedgerConflict(
            f"{spec.consumer} has a batch that is not recorded; run it with its old windows first"
        )
    change = _SeriesChange(
        position.last_put_id + 1,
        position.window_end_ms,
        spec.windows.size_s,
        spec.windows.jump_s,
    )
    change_json = json.dumps(change._asdict())
    if (
        write_marker_if_absent(
            ledger.spark,
            f"{_changes_path(ledger, spec)}/{_load_latest_change(ledger, spec)[0] + 1}",
            change_json,
        )
        != change_json
    ):
        raise LedgerConflict(
            f"another change of the windows of {spec.consumer} came first"
        )
    return replace(spec.windows, start_ms=change.start_ms)


def _load_latest_change(
    ledger: Ledger, spec: FeedSpec
) -> tuple[int, _SeriesChange | None]:
    folder = _changes_path(ledger, spec)
    for version in sorted(
        (int(name) for name in list_names(ledger.spark, folder) if name.isdigit()),
        reverse=True,
    ):
        if change_json := read_marker(ledger.spark, f"{folder}/{version}"):
            return version, _SeriesChange(**json.loads(change_json))
    return 0, None


def _changes_path(ledger: Ledger, spec: FeedSpec) -> str:
    return f"{ledger.path}/_changes/{spec.consumer.label}"
