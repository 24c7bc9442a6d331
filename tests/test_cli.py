"""End-to-end CLI tests, from a configuration file to messages in an output directory."""

import pytest

from tablefeed import cli
from tablefeed.settings import InvalidOption
from tablefeed.sources.folders import load
from tablefeed.sources.sinks import KafkaTopics
from tablefeed.sources.tables import JdbcTable
from tablefeed.streaming.config import feeds_from_config
from tests.support import START_MS, TICK_SCHEMA, TICKS, create_df, collect_sorted


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


@pytest.fixture
def config(spark, tmp_path):
    create_df(spark, TICK_SCHEMA, TICKS).write.parquet(f"{tmp_path}/ticks")
    path = tmp_path / "feeds.toml"
    path.write_text(f"""
        tableName = "ticks"
        path = "{tmp_path}/ticks"
        timeColumn = "ts"
        keyColumns = ["id"]
        startTime = {START_MS}
        ledger = "{tmp_path}/ledger"
        checkpoints = "{tmp_path}/checkpoints"
        topicFolder = "{tmp_path}/topics"

        [[feeds]]
        topic = "all"

        [[feeds]]
        groupName = "spot"
        topic = "some"
        windowSize = "30 seconds"
        windowJump = "2 minutes"
        """)
    return path


def test_catch_up_positions_and_replay_commands(spark, config, tmp_path, capsys):
    def read_offsets(topic: str) -> list[int]:
        return [
            offset
            for (offset,) in collect_sorted(
                load(spark, [f"{tmp_path}/topics/{topic}"], "row_offset bigint")
            )
        ]

    cli.main(["catch-up", str(config), "--clock", "2024-01-01 00:10"])
    assert (read_offsets("all"), read_offsets("some")) == (list(range(8)), [0, 1, 2])

    cli.main(["positions", f"{tmp_path}/ledger"])
    assert "|ticks|spot|2|1704067470000|2|" in capsys.readouterr().out.replace(" ", "")

    cli.main(["replay", str(config), "ticks", "0", "2", "--group", "spot"])
    assert read_offsets("some") == [0, 1, 1, 2, 2]


def test_commit_and_change_windows_commands_on_buffered_feed(
    spark, config, tmp_path, capsys
):
    config.write_text(
        config.read_text()
        .replace("topicFolder", "bufferFolder")
        .partition("[[feeds]]")[0]
    )
    cli.main(["catch-up", str(config), "--clock", "2024-01-01 00:07"])
    cli.main(["commit", str(config), "ticks", "3"])
    assert collect_sorted(load(spark, [f"{tmp_path}/topics"], "row_offset bigint")) == [
        (4,),
        (5,),
    ]
    with pytest.raises(SystemExit, match="2"):
        cli.main(["commit", str(config), "ticks", "2"])
    config.write_text(f'{config.read_text()}windowSize = "1 hour"')
    cli.main(["change-windows", str(config), "ticks"])
    cli.main(["expired", str(config)])
    assert (
        capsys.readouterr().out == "the new windows start at 2024-01-01 00:02:00 UTC\n"
    )


def test_invalid_feed_config_fails_before_any_feed_starts(config, tmp_path, capsys):
    config.write_text(config.read_text().replace("2 minutes", "2 days"))
    with pytest.raises(SystemExit, match="2"):
        cli.main(["catch-up", str(config)])
    assert "windowJump must match" in capsys.readouterr().err
    assert not (tmp_path / "checkpoints").exists()


def test_builds_jdbc_source_and_kafka_sink_from_options(spark):
    # Dummy hostnames and credentials.
    options = {
        "url": "jdbc:sqlserver://db.invalid",
        "namespace": "dbo",
        "tableName": "ticks",
        "timeColumn": "ts",
        "reader": {"password": "secret"},
        "kafka": {"bootstrap.servers": "broker.invalid:9092"},
        "numPartitions": 50,
        "topicPartitions": 6,
        "ledger": "ledger",
        "checkpointLocation": "checkpoint",
    }
    (feed,) = feeds_from_config(spark, options)
    assert feed.table == JdbcTable(
        options["url"], "dbo.ticks", properties={"password": "secret"}
    )
    assert feed.sink == KafkaTopics(
        {"kafka.bootstrap.servers": "broker.invalid:9092"}, 6, "ledger/_outbox", 50
    )
    assert "secret" not in repr(feed)
    with pytest.raises(InvalidOption, match="topicPartitions is required"):
        feeds_from_config(spark, {**options, "topicPartitions": None})
    with pytest.raises(InvalidOption, match="configured 2 times"):
        feeds_from_config(spark, {**options, "feeds": [{"topic": "a"}, {"topic": "b"}]})


def test_lists_and_runs_jobs_by_name(spark, odd_tables, tmp_path, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.discover_jobs()
    )
    cli.main(
        [
            "job",
            "commit_offsets",
            odd_tables,
            "--out",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result")) == collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/applied")
    )
