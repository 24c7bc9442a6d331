"""Command-line interface to run configured feeds, inspect a ledger, or run a job."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tablefeed.jobs import (
    audits,
    feeds,
    ledger,
    recovery,
    streams,
    topics,
    tuning,
    windows,
)
from tablefeed.operators.ledger import CONSUMER_KEY, get_latest_puts
from tablefeed.session import build_session
from tablefeed.settings import (
    DEFAULT_GROUP,
    Consumer,
    InvalidOption,
    SettingsChanged,
    epoch_ms,
    now_ms,
    format_timestamp,
)
from tablefeed.sources.buffer import CommitRefused, MessageBuffer
from tablefeed.sources.folders import save
from tablefeed.sources.ledger_store import Ledger, LedgerConflict
from tablefeed.streaming.config import feeds_from_config
from tablefeed.streaming.feed import Feed, SourceChanged, catch_up_all, follow

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Expected errors exit with a message instead of a stack trace."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablefeed").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (
        CommitRefused,
        InvalidOption,
        LedgerConflict,
        SettingsChanged,
        SourceChanged,
    ) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: the functions in the job modules that require only ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (
            feeds,
            windows,
            ledger,
            recovery,
            audits,
            topics,
            streams,
            tuning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Job) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablefeed", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument(
        "config", type=Path, help="a TOML file with the feeds' options"
    )
    follow_parser.add_argument(
        "--poll", default="1 second", help="how often to look at the clock"
    )

    catch_up_parser = add_command("catch-up", _catch_up)
    catch_up_parser.add_argument(
        "config", type=Path, help="a TOML file with the feeds' options"
    )
    catch_up_parser.add_argument(
        "--clock",
        type=epoch_ms,
        help="an ISO time, UTC unless it names a zone; by default now",
    )

    def add_feed_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "config", type=Path, help="a TOML file with the feeds' options"
        )
        subparser.add_argument("table", help="the feed's tableName")
        subparser.add_argument(
            "--group", default=DEFAULT_GROUP, help="the feed's groupName"
        )
        return subparser

    replay_parser = add_feed_command("replay", _replay)
    replay_parser.add_argument(
        "start",
        type=int,
        help="the last offset that is not wanted; -1 for the beginning",
    )
    replay_parser.add_argument("end", type=int, help="the last offset that is wanted")
    replay_parser.add_argument(
        "--report", help="send what is intact, and list the rest in this new folder"
    )

    repair_parser = add_feed_command("repair", _repair)
    repair_parser.add_argument(
        "received",
        help="a Parquet table with the key columns of the rows that did arrive",
    )
    repair_parser.add_argument(
        "--since",
        type=epoch_ms,
        default=0,
        help="an ISO time before which rows are left alone",
    )

    add_feed_command("commit", _commit).add_argument(
        "offset", type=int, help="the last offset that is done"
    )
    add_feed_command("change-windows", _change_windows)
    add_command("expired", _list_expired).add_argument(
        "config", type=Path, help="a TOML file with the feeds' options"
    )

    positions_parser = add_command("positions", _show_positions)
    positions_parser.add_argument("ledger", help="the ledger's folder")
    positions_parser.add_argument(
        "--rows", type=int, default=100, help="how many consumers to print"
    )

    add_command("jobs", _list_jobs)

    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="name",
        help="one of the names that 'jobs' lists",
    )
    job_parser.add_argument("data", help="the folder with the carrier's tables")
    job_parser.add_argument(
        "--out", help="the folder for the job's own tables, topics and checkpoints"
    )
    job_parser.add_argument(
        "--result",
        help="a new folder for the whole result; without it, the first rows are printed",
    )
    return parser


def _follow(arguments: argparse.Namespace) -> None:
    """Run all configured feeds continuously on wall-clock time until one fails."""
    follow(_load_feeds(arguments.config), arguments.poll)


def _catch_up(arguments: argparse.Namespace) -> None:
    """Publish all due windows of every configured feed, then exit."""
    catch_up_all(_load_feeds(arguments.config), arguments.clock)


def _replay(arguments: argparse.Namespace) -> None:
    """Republish an offset range of a feed by re-reading its source table."""
    feed = _get_selected_feed(arguments)
    if arguments.report:
        messages_df, report_df = feed.verified_replay(arguments.start, arguments.end)
        save(report_df, arguments.report)
    else:
        messages_df = feed.replay(arguments.start, arguments.end)
    feed.sink.publish(messages_df, f"replay-{feed.spec.consumer.label}-{now_ms()}")


def _repair(arguments: argparse.Namespace) -> None:
    """Backfill the rows that a feed's windows missed, using new offsets."""
    feed = _get_selected_feed(arguments)
    feed.repair(feed.spark.read.parquet(arguments.received), arguments.since)


def _commit(arguments: argparse.Namespace) -> None:
    """Commit an offset for a feed that writes to a buffer."""
    buffer = _get_selected_feed(arguments).sink
    if not isinstance(buffer, MessageBuffer):
        raise InvalidOption("only a feed with a bufferFolder takes commits")
    buffer.commit(arguments.offset)


def _change_windows(arguments: argparse.Namespace) -> None:
    """Migrate a feed to the window size and jump in its current configuration."""
    print(
        f"the new windows start at {format_timestamp(_get_selected_feed(arguments).change_windows().start_ms)} UTC"
    )


def _list_expired(arguments: argparse.Namespace) -> None:
    """List expired directories from earlier runs that are safe to delete."""
    for feed in _load_feeds(arguments.config):
        for directory in feed.expired():
            print(directory)


def _show_positions(arguments: argparse.Namespace) -> None:
    """Show the current position of each consumer in a ledger."""
    latest_puts_df = get_latest_puts(Ledger(build_session(), arguments.ledger).puts())
    positions_df = latest_puts_df.select(
        *CONSUMER_KEY, "window_id", "window_end_ms", "end_offset", "written_at"
    )
    positions_df.orderBy(*CONSUMER_KEY).show(arguments.rows, truncate=False)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the available jobs with a summary of each."""
    for name, job in discover_jobs().items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a job on a directory of tables."""
    job = discover_jobs()[arguments.name]
    job_kwargs = {"out_dir": arguments.out} if arguments.out else {}
    if job_kwargs and "out_dir" not in inspect.signature(job).parameters:
        raise InvalidOption(
            f"{arguments.name} writes nothing of its own; use --result to keep what it returns"
        )
    result_df = job(
        build_session(f"tablefeed {arguments.name}"), arguments.data, **job_kwargs
    )
    if arguments.result:
        save(result_df, arguments.result)
    else:
        result_df.show()


def _get_selected_feed(arguments: argparse.Namespace) -> Feed:
    consumer = Consumer(arguments.table, arguments.group)
    feed = next(
        (
            feed
            for feed in _load_feeds(arguments.config)
            if feed.spec.consumer == consumer
        ),
        None,
    )
    if feed is None:
        raise InvalidOption(f"{consumer} is not configured in {arguments.config}")
    return feed


def _load_feeds(path: Path) -> list[Feed]:
    return feeds_from_config(
        build_session(), tomllib.loads(path.read_text(encoding="utf-8"))
    )
