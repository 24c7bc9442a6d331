"""Feed settings and the option validation that runs before any data is read."""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

# Option validation patterns, valid in both Python and Spark SQL.
IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
QUALIFIED_NAME_PATTERN = f"{IDENTIFIER_PATTERN}(?:[.]{IDENTIFIER_PATTERN}){{0,2}}"
GROUP_NAME_PATTERN = "[^|]+"
TOPIC_NAME_PATTERN = "(?![.]{1,2}$)[A-Za-z0-9._-]{1,249}"
NUMBER_PATTERN = "[0-9]{1,15}"
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600}
DURATION_PATTERN = f"(?i) *({NUMBER_PATTERN}) ({'|'.join(UNIT_SECONDS)})s? *"

# Default option values.
DEFAULT_GROUP = "GroupName"
DEFAULT_ROWS_PER_CHUNK = 100
DEFAULT_SIZE_S = 60
DEFAULT_JUMP_S = 60
DEFAULT_DELAY_S = 300
DEFAULT_WINDOWS_PER_BATCH = 7 * 24 * 60

# Legacy option names still used by existing job configs, mapped to their current names.
OPTION_ALIASES = {
    "timestampParamterName": "timeColumn",
    "indexParamterName": "keyColumns",
    "numPartitions": "rowsPerChunk",
}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class InvalidOption(ValueError):
    """An option is missing, malformed or out of range."""


class SettingsChanged(RuntimeError):
    """A feed was restarted with settings that are incompatible with its saved position."""


def now_ms() -> int:
    """Return the current wall-clock time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def epoch_ms(text: str) -> int:
    """Parse an ISO date or timestamp to epoch milliseconds, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


def format_timestamp(timestamp_ms: int) -> str:
    """Format epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss``, floored to the second."""
    return f"{_EPOCH + timedelta(seconds=timestamp_ms // 1000):%Y-%m-%d %H:%M:%S}"


def dates_between(start_ms: int, end_ms: int) -> list[str]:
    """Return the UTC dates between two timestamps, inclusive, as ``yyyy-MM-dd``."""
    day_ms = 24 * 3600 * 1000
    return [
        format_timestamp(day * day_ms)[:10]
        for day in range(start_ms // day_ms, end_ms // day_ms + 1)
    ]


def validate_option(option: str, text: str | None, pattern: str) -> re.Match[str]:
    """Return the full match of an option value against ``pattern``, or raise :class:`InvalidOption`."""
    if text is None:
        raise InvalidOption(f"{option} is required")
    match = re.fullmatch(pattern, text, re.ASCII)
    if match is None:
        raise InvalidOption(f"{option} must match {pattern!r}, got {text!r}")
    return match


def validate_minimum(option: str, value: int, minimum: int) -> None:
    """Raise :class:`InvalidOption` if ``value`` is below ``minimum``."""
    if value < minimum:
        raise InvalidOption(f"{option} must be at least {minimum}, got {value}")


class Options:
    """Typed access to string options. Names are case-insensitive, as they are in Spark."""

    def __init__(self, options: Mapping[str, object]):
        aliases = {old.lower(): new.lower() for old, new in OPTION_ALIASES.items()}
        self._values = {
            aliases.get(name.lower(), name.lower()): value
            for name, value in options.items()
            if value is not None
        }

    def text(self, name: str, default: str | None = None) -> str | None:
        value = self._values.get(name.lower())
        return default if value is None else str(value)

    def required(self, name: str) -> str:
        return validate_option(name, self.text(name), ".+")[0]

    def names(self, name: str) -> tuple[str, ...]:
        """Parse an option given as a list or a comma-separated string."""
        value = self._values.get(name.lower()) or ()
        return tuple(
            part.strip()
            for part in (value.split(",") if isinstance(value, str) else value)
        )

    def section(self, name: str) -> dict[str, str]:
        """Return a nested section of pass-through options, with values as strings."""
        return {
            key: str(value) for key, value in self._values.get(name.lower(), {}).items()
        }

    def number(self, name: str, default: int | None = None) -> int | None:
        text = self.text(name)
        return (
            default
            if text is None
            else int(validate_option(name, text, NUMBER_PATTERN)[0])
        )

    def flag(self, name: str) -> bool:
        return (
            validate_option(name, self.text(name, "false"), "(?i)true|false")[0].lower()
            == "true"
        )

    def seconds(self, name: str, default: int) -> int:
        """Parse a duration such as ``5 minutes`` into seconds."""
        text = self.text(name)
        if text is None:
            return default
        count, unit = validate_option(name, text, DURATION_PATTERN).groups()
        return int(count) * UNIT_SECONDS[unit.lower()]


@dataclass(frozen=True)
class Windows:
    """A series of time windows, numbered from 0.

    Window ``k`` starts ``k * jump_s`` after ``start_ms`` and lasts ``size_s``. It contains the rows
    between its bounds, each floored to the second. Both bounds are inclusive, so a row on a shared
    boundary belongs to two windows, unless ``half_open`` makes the end exclusive. A window is due
    ``delay_s`` after its unfloored end, which gives slow inserts time to become visible.
    """

    start_ms: int
    size_s: int = DEFAULT_SIZE_S
    jump_s: int = DEFAULT_JUMP_S
    delay_s: int = DEFAULT_DELAY_S
    half_open: bool = False

    def __post_init__(self) -> None:
        validate_minimum("startTime", self.start_ms, 0)
        validate_minimum("windowSize", self.size_s, 1)
        validate_minimum("windowJump", self.jump_s, 1)
        validate_minimum("delay", self.delay_s, 0)

    @classmethod
    def from_options(cls, options: Options) -> Windows:
        bounds = validate_option(
            "bounds", options.text("bounds", "closed"), "closed|half_open"
        )[0]
        return cls(
            start_ms=options.number("startTime", now_ms()),
            size_s=options.seconds("windowSize", DEFAULT_SIZE_S),
            jump_s=options.seconds("windowJump", DEFAULT_JUMP_S),
            delay_s=options.seconds("delay", DEFAULT_DELAY_S),
            half_open=bounds == "half_open",
        )

    def as_options(self) -> dict[str, object]:
        """Serialize to options. This is the inverse of :meth:`from_options`."""
        return {
            "startTime": self.start_ms,
            "windowSize": f"{self.size_s} seconds",
            "windowJump": f"{self.jump_s} seconds",
            "delay": f"{self.delay_s} seconds",
            "bounds": "half_open" if self.half_open else "closed",
        }

    def start_of(self, window_id: int) -> int:
        """Return the unfloored start of a window, in epoch ms."""
        return self.start_ms + 1000 * self.jump_s * window_id

    def end_of(self, window_id: int) -> int:
        """Return the unfloored end of a window, in epoch ms."""
        return self.start_of(window_id) + 1000 * self.size_s

    def release_of(self, window_id: int) -> int:
        """Return the time at which a window becomes due, in epoch ms."""
        return self.end_of(window_id) + 1000 * self.delay_s

    def due(self, clock_ms: int) -> range:
        """Return the IDs of all windows that are due as of ``clock_ms``."""
        return range(
            max(0, (clock_ms - self.release_of(0)) // (1000 * self.jump_s) + 1)
        )

    def first_from(self, timestamp_ms: int) -> int:
        """Return the ID of the first window that starts at or after ``timestamp_ms``."""
        return max(0, -((self.start_ms - timestamp_ms) // (1000 * self.jump_s)))

    def span(self, window_ids: range) -> tuple[int, int]:
        """Return the start of the first window and the end of the last window in ``window_ids``."""
        return self.start_of(window_ids.start), self.end_of(
            max(window_ids.start, window_ids.stop - 1)
        )

    def check_continues(self, size_s: int, jump_s: int, half_open: bool) -> None:
        """Raise :class:`SettingsChanged` if the saved position used different window settings."""
        saved_options = Windows(
            self.start_ms, size_s, jump_s, self.delay_s, half_open
        ).as_options()
        for option, value in self.as_options().items():
            if value != saved_options[option]:
                raise SettingsChanged(
                    f"the saved position has {option} {saved_options[option]}, not {value}; "
                    "ask for a change of windows first, or use a new group and checkpoint"
                )


class Consumer(NamedTuple):
    """A table reader that tracks its own offsets and position."""

    table: str
    group: str

    @property
    def label(self) -> str:
        """A directory name unique to this consumer, regardless of the characters and case in its group name."""
        return (
            f"t.{self.table}.{hashlib.sha256('|'.join(self).encode()).hexdigest()[:16]}"
        )


@dataclass(frozen=True)
class FeedSpec:
    """Read and publish settings for one consumer, identified by table and group.

    Timestamp ties are broken by ``key_columns`` and then by all other columns, so offsets are
    deterministic across re-reads. ``topic`` defaults to the table name. A batch has at most
    ``windows_per_batch`` windows and is split at window boundaries to stay within ``rows_per_batch``.
    With ``once_per_key``, only the first window containing a key emits it, so overlapping windows catch
    late inserts without producing duplicates. With ``snapshot_slices``, a new consumer first receives a
    snapshot of all rows before its start time, read in that many slices.
    """

    table: str
    time_column: str
    windows: Windows
    key_columns: tuple[str, ...] = ()
    group: str = DEFAULT_GROUP
    topic: str | None = None
    windows_per_batch: int = DEFAULT_WINDOWS_PER_BATCH
    rows_per_batch: int | None = None
    once_per_key: bool = False
    snapshot_slices: int | None = None

    def __post_init__(self) -> None:
        if self.topic is None:
            object.__setattr__(self, "topic", self.table)
        validate_option("tableName", self.table, IDENTIFIER_PATTERN)
        validate_option("timeColumn", self.time_column, IDENTIFIER_PATTERN)
        for column in self.key_columns:
            validate_option("keyColumns", column, IDENTIFIER_PATTERN)
        validate_option("groupName", self.group, GROUP_NAME_PATTERN)
        validate_option("topic", self.topic, TOPIC_NAME_PATTERN)
        validate_minimum("windowsPerBatch", self.windows_per_batch, 1)
        if self.rows_per_batch is not None:
            validate_minimum("rowsPerBatch", self.rows_per_batch, 1)
        if self.snapshot_slices is not None:
            validate_minimum("snapshotSlices", self.snapshot_slices, 1)
        if self.once_per_key and not self.key_columns:
            raise InvalidOption("oncePerKey needs keyColumns")

    @property
    def consumer(self) -> Consumer:
        return Consumer(self.table, self.group)

    @classmethod
    def from_options(cls, raw_options: Mapping[str, object]) -> FeedSpec:
        """Build a spec from raw config file or command-line options."""
        options = Options(raw_options)
        return cls(
            table=options.text("tableName"),
            time_column=options.text("timeColumn"),
            windows=Windows.from_options(options),
            key_columns=options.names("keyColumns"),
            group=options.text("groupName", DEFAULT_GROUP),
            topic=options.text("topic"),
            windows_per_batch=options.number(
                "windowsPerBatch", DEFAULT_WINDOWS_PER_BATCH
            ),
            rows_per_batch=options.number("rowsPerBatch"),
            once_per_key=options.flag("oncePerKey"),
            snapshot_slices=options.number("snapshotSlices"),
        )
