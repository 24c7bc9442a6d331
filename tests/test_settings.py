"""Options are validated before any read, and window arithmetic matches brute-force enumeration."""

from itertools import count, takewhile

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablefeed.settings import (
    Consumer,
    FeedSpec,
    InvalidOption,
    SettingsChanged,
    Windows,
    epoch_ms,
    now_ms,
)
from tablefeed.sources.stream import memberships
from tests.support import START_MS, ms

REQUIRED_OPTIONS = {"tableName": "ticks", "timeColumn": "ts"}

windows_strategy = st.builds(
    Windows,
    start_ms=st.integers(0, 5000),
    size_s=st.integers(1, 9),
    jump_s=st.integers(1, 9),
    delay_s=st.integers(0, 9),
    half_open=st.booleans(),
)


def test_missing_options_use_defaults():
    before_ms = now_ms()
    spec = FeedSpec.from_options(REQUIRED_OPTIONS)
    assert (spec.group, spec.topic, spec.key_columns) == ("GroupName", "ticks", ())
    assert spec.windows == Windows(
        spec.windows.start_ms, size_s=60, jump_s=60, delay_s=300, half_open=False
    )
    assert before_ms <= spec.windows.start_ms <= now_ms()


def test_options_accept_legacy_aliases_and_are_case_insensitive():
    spec = FeedSpec.from_options(
        {
            "TABLENAME": "ticks",
            "timestampParamterName": "ts",
            "indexParamterName": "a, b",
            "windowsize": " 2 HOURS ",
        }
    )
    assert (spec.time_column, spec.key_columns, spec.windows.size_s) == (
        "ts",
        ("a", "b"),
        7200,
    )


@pytest.mark.parametrize(
    ("option", "text"),
    [
        ("tableName", None),
        # Synthetic SQL injection attempt.
        ("tableName", "ticks; DROP TABLE ticks"),
        ("tableName", "ticks\n"),
        ("timeColumn", "1st"),
        ("keyColumns", "id,"),
        ("groupName", "a|b"),
        ("groupName", ""),
        ("topic", ".."),
        ("topic", "a/b"),
        ("windowSize", "1 day"),
        ("windowSize", "0 seconds"),
        ("windowJump", "-1 minutes"),
        ("delay", "5"),
        ("delay", "٣ minutes"),
        ("startTime", "-1"),
        ("bounds", "open"),
        ("windowsPerBatch", "0"),
    ],
)
def test_invalid_option_raises_error_with_option_name(option, text):
    with pytest.raises(InvalidOption, match=option):
        FeedSpec.from_options({**REQUIRED_OPTIONS, option: text})


def test_naive_timestamps_are_parsed_as_utc():
    assert (
        epoch_ms("2024-01-01")
        == epoch_ms("2024-01-01 05:45+05:45")
        == 1_704_067_200_000
    )


@pytest.mark.parametrize(("clock_s", "due"), [(0, 0), (359.999, 0), (360, 1), (480, 3)])
def test_delay_applies_to_first_window(clock_s, due):
    assert Windows(START_MS).due(ms(clock_s)) == range(due)


def test_delay_preserves_subsecond_start_time():
    windows = Windows(ms(0.555))
    assert (windows.due(ms(360.554)), windows.due(ms(360.555))) == (range(0), range(1))


@given(windows_strategy, st.integers(0, 60_000))
def test_windows_are_due_once_release_time_is_reached(windows, clock_ms):
    assert list(windows.due(clock_ms)) == list(
        takewhile(lambda k: windows.release_of(k) <= clock_ms, count())
    )


@given(windows_strategy, st.integers(0, 60_000))
def test_first_from_returns_first_window_starting_at_or_after_timestamp(
    windows, timestamp_ms
):
    assert windows.first_from(timestamp_ms) == next(
        k for k in count() if windows.start_of(k) >= timestamp_ms
    )


@given(
    windows_strategy,
    st.lists(st.tuples(st.integers(-3, 60), st.integers(-1, 1))),
    st.integers(0, 3),
    st.integers(0, 9),
)
def test_memberships_match_brute_force(windows, time_parts, first_id, num_windows):
    micros = [1_000_000 * second + delta_us for second, delta_us in time_parts]
    window_ids = range(first_id, first_id + num_windows)

    def window_contains(window_id: int, ts: int) -> bool:
        low, high = (
            bound // 1000 * 1_000_000
            for bound in (windows.start_of(window_id), windows.end_of(window_id))
        )
        return low <= ts < high or (ts == high and not windows.half_open)

    expected = [
        (row_index, k)
        for row_index, ts in enumerate(micros)
        for k in window_ids
        if window_contains(k, ts)
    ]
    assert (
        list(zip(*memberships(np.array(micros, "int64"), windows, window_ids)))
        == expected
    )


def test_only_start_and_delay_can_change_on_resume():
    Windows(5, delay_s=0).check_continues(60, 60, half_open=False)
    for saved_settings in [(61, 60, False), (60, 61, False), (60, 60, True)]:
        with pytest.raises(SettingsChanged):
            Windows(5).check_continues(*saved_settings)


def test_consumer_labels_are_path_safe_and_unique_ignoring_case():
    labels = [
        Consumer(table, group).label
        for table in ("t", "T")
        for group in ("g", "G", "../g")
    ]
    assert len({label.lower() for label in labels}) == len(labels)
    assert not any("/" in label for label in labels)
