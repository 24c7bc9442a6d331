"""Tests that database, file and catalog sources return the same rows. Uses embedded databases, not servers."""

import json
import sqlite3
import uuid
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tablefeed.operators.rows import rows_to_json
from tablefeed.settings import InvalidOption, Options
from tablefeed.sources.arrow_scans import scan_from_options
from tablefeed.sources.stream import table_stream
from tablefeed.sources.tables import CatalogTable, FileTable, JdbcTable
from tablefeed.streaming.config import feed_from_options
from tablefeed.streaming.feed import drain
from tests.support import (
    START_MS,
    EXPECTED_TICK_FEED,
    TICK_SCHEMA,
    TICKS,
    at,
    create_df,
    ms,
    get_physical_plan,
    collect_sorted,
)

FIRST_MINUTE_TICKS = TICKS[1:5]
WINDOWED_TICKS = [(window_id, row_id) for _, window_id, row_id in EXPECTED_TICK_FEED]


@pytest.fixture
def derby(spark):
    """Yield the JDBC URL of an in-memory Derby database seeded with TICKS, and a function to execute SQL on it."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        execute = connection.createStatement().execute
        execute("CREATE TABLE ticks (id BIGINT, ts TIMESTAMP)")
        for row_id, ts in TICKS:
            execute(
                f"INSERT INTO ticks VALUES ({row_id}, {f'TIMESTAMP({str(ts)!r})' if ts else 'NULL'})"
            )
        yield url, execute


@pytest.mark.parametrize(
    "slicing",
    [{"connections": 1}, {"connections": 4}, {"connections": 3, "split_column": "id"}],
)
def test_jdbc_scan_returns_each_row_once_regardless_of_partitioning(
    spark, derby, slicing
):
    table = JdbcTable(derby[0], "ticks", **slicing)
    scan_df = table.scan(spark, "ts", ms(0.9), ms(60.9))
    assert collect_sorted(scan_df) == FIRST_MINUTE_TICKS
    assert scan_df.rdd.getNumPartitions() == table.connections
    assert "*GreaterThanOrEqual(TS," in get_physical_plan(scan_df)
    assert collect_sorted(table.scan(spark, "ts", ms(100), ms(100))) == []


def test_jdbc_feed_picks_up_new_rows_and_columns(spark, derby, tmp_path):
    url, execute = derby
    paths = {
        name: str(tmp_path / name) for name in ("topicFolder", "ledger", "checkpoints")
    }
    options = {
        "url": url,
        "tableName": "ticks",
        "timeColumn": "ts",
        "keyColumns": "id",
        "startTime": START_MS,
    }
    feed = feed_from_options(spark, {**options, **paths})
    feed.catch_up(ms(420))
    execute("ALTER TABLE ticks ADD COLUMN note VARCHAR(9)")
    execute("INSERT INTO ticks VALUES (10, '2024-01-01 00:02:30', 'new')")
    feed.catch_up(ms(600))
    payloads = [
        json.loads(value)
        for _, value in collect_sorted(
            feed.sink.read(spark, "row_offset bigint, value string")
        )
    ]
    assert [payload["ID"] for payload in payloads] == [2, 3, 4, 5, 5, 6, 10, 7, 9]
    assert payloads[6] == {"ID": 10, "TS": "2024-01-01 00:02:30.000000", "NOTE": "new"}


def test_jdbc_feed_reads_each_row_once(spark, derby, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    class CountingJdbcTable(JdbcTable):
        def scan(self, *args):
            df = super().scan(*args)
            return df.mapInArrow(count_rows, df.schema)

    paths = {
        name: str(tmp_path / name) for name in ("topicFolder", "ledger", "checkpoints")
    }
    feed = feed_from_options(
        spark,
        {"tableName": "ticks", "timeColumn": "ts", "startTime": START_MS, **paths},
    )
    replace(feed, table=CountingJdbcTable(derby[0], "ticks")).catch_up(ms(600))
    assert rows_read.value == len({row_id for _, row_id in WINDOWED_TICKS})


def test_jdbc_table_rejects_unsafe_identifiers_and_negative_bounds(spark):
    # The SQL injection strings and credentials are dummy test values.
    url = "jdbc:none:secret"
    properties = {"password": "secret"}
    with pytest.raises(InvalidOption, match="tableName"):
        JdbcTable(url, "ticks; DROP TABLE ticks")
    table = JdbcTable(url, "dbo.ticks", properties=properties)
    with pytest.raises(InvalidOption, match="timeColumn"):
        table.scan(spark, "ts OR 1=1", 0, 1)
    with pytest.raises(InvalidOption, match="lower bound"):
        table.scan(spark, "ts", -1, 1)
    assert "secret" not in repr(table)


def test_file_scan_prunes_date_partitions(spark, tmp_path):
    dated_df = create_df(spark, TICK_SCHEMA, TICKS).withColumn("day", F.to_date("ts"))
    dated_df.write.parquet(f"{tmp_path}/t", partitionBy="day")
    scan_df = FileTable(f"{tmp_path}/t", date_column="day").scan(
        spark, "ts", ms(0), ms(60)
    )
    assert collect_sorted(scan_df, "id", "ts") == FIRST_MINUTE_TICKS
    assert {Path(file).parent.name for file in scan_df.inputFiles()} == {
        "day=2024-01-01"
    }
    assert (
        collect_sorted(
            FileTable(f"{tmp_path}/t", date_column="day").scan(
                spark, "ts", ms(10**6), ms(10**6)
            )
        )
        == []
    )


def test_catalog_table_is_read_by_name(spark):
    create_df(spark, TICK_SCHEMA, TICKS).createOrReplaceTempView("ticks")
    assert (
        collect_sorted(CatalogTable("ticks").scan(spark, "ts", ms(0), ms(60)))
        == FIRST_MINUTE_TICKS
    )


def run_stream(spark, base_dir, options: dict, as_of_s: int):
    """Stream a table to Parquet under `base_dir` as of `as_of_s`, and return all output written so far."""
    stream_df = table_stream(
        spark,
        {"timeColumn": "ts", "startTime": START_MS, "asOf": ms(as_of_s), **options},
    )
    drain(
        stream_df.writeStream.option(
            "checkpointLocation", f"{base_dir}/checkpoint"
        ).start(f"{base_dir}/out")
    )
    return spark.read.schema(stream_df.schema).parquet(f"{base_dir}/out")


def test_file_stream_resumes_from_checkpoint(spark, tmp_path):
    (tmp_path / "ticks").mkdir()
    for name, rows in {"a": TICKS[:6], "b": TICKS[6:]}.items():
        table = pa.Table.from_pylist([{"id": row_id, "ts": ts} for row_id, ts in rows])
        pq.write_table(table, tmp_path / "ticks" / f"{name}.parquet", row_group_size=2)
    options = {"path": str(tmp_path / "ticks"), "splitBytes": 500, "windowsPerBatch": 2}
    assert (
        collect_sorted(run_stream(spark, tmp_path, options, 420), "window_id", "id")
        == WINDOWED_TICKS[:6]
    )
    output_df = run_stream(spark, tmp_path, {**options, "startTime": ms(240)}, 600)
    assert collect_sorted(output_df, "window_id", "id") == WINDOWED_TICKS
    assert collect_sorted(output_df)[-1] == (
        4,
        9,
        at(299.999),
        '{"id":9,"ts":"2024-01-01 00:04:59.999000"}',
    )
    with pytest.raises(StreamingQueryException, match="windowSize"):
        run_stream(spark, tmp_path, {**options, "windowSize": "2 minutes"}, 900)


@pytest.mark.parametrize("pruning", [{}, {"dateColumn": "day"}])
def test_file_stream_includes_date_partition_column(spark, tmp_path, pruning):
    dated_df = create_df(spark, TICK_SCHEMA, TICKS).withColumn("day", F.to_date("ts"))
    dated_df.write.parquet(f"{tmp_path}/t", partitionBy="day")
    output_df = run_stream(spark, tmp_path, {"path": f"{tmp_path}/t", **pruning}, 600)
    assert collect_sorted(output_df, "window_id", "id", "day") == [
        (*pair, "2024-01-01") for pair in WINDOWED_TICKS
    ]


def test_file_stream_prunes_date_partitions(spark, tmp_path):
    dated_df = create_df(spark, TICK_SCHEMA, TICKS).withColumn("day", F.to_date("ts"))
    dated_df.write.parquet(f"{tmp_path}/t", partitionBy="day")
    scan = scan_from_options(
        Options({"path": f"{tmp_path}/t", "timeColumn": "ts", "dateColumn": "day"})
    )
    file_slices = [
        file_slice
        for split in scan.splits(ms(0) // 1000, ms(300) // 1000)
        for file_slice in split
    ]
    assert {Path(file_slice.path).parent.name for file_slice in file_slices} == {
        "day=2024-01-01"
    }


def test_single_file_is_split_across_tasks_without_gaps_or_overlap(tmp_path):
    ids = np.arange(400_000)
    table = pa.table({"id": ids, "ts": pa.array(ids, pa.timestamp("us"))})
    pq.write_table(table, tmp_path / "t.parquet", row_group_size=50_000)
    scan = scan_from_options(
        Options(
            {"path": str(tmp_path / "t.parquet"), "timeColumn": "ts", "minTasks": 4}
        )
    )
    task_outputs = [
        pa.concat_tables(scan.read(split, 0, 1, table.schema))
        for split in scan.splits(0, 1)
    ]
    assert [len(rows) for rows in task_outputs] == [100_000] * 4
    assert pa.concat_tables(task_outputs).sort_by("id") == table


def test_database_stream_infers_columns_from_table(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "ticks.db", autocommit=True)) as connection:
        connection.execute(
            'CREATE TABLE ticks (id INTEGER, ts TEXT, "odd name" REAL, unused TEXT)'
        )
        connection.executemany(
            "INSERT INTO ticks VALUES (?, ?, 0.5, NULL)",
            [(row_id, ts and str(ts)) for row_id, ts in TICKS],
        )
    options = {
        "module": "sqlite3",
        "connect": json.dumps([str(tmp_path / "ticks.db")]),
        "tableName": "ticks",
    }
    output_df = run_stream(spark, tmp_path, options, 600)
    assert collect_sorted(output_df, "window_id", "id") == WINDOWED_TICKS
    assert collect_sorted(output_df, "id", "value")[0] == (
        2,
        '{"id":2,"ts":"2024-01-01 00:00:00.000000","odd name":0.5}',
    )


def test_database_stream_uses_declared_types_instead_of_sampling_rows(spark, tmp_path):
    options = {
        "module": "sqlite3",
        "connect": json.dumps([str(tmp_path / "t.db")]),
        "tableName": "t",
    }
    with closing(sqlite3.connect(tmp_path / "t.db", autocommit=True)) as connection:
        connection.execute(
            "CREATE TABLE t (ts DATETIME, n INTEGER, x NUMERIC, price DECIMAL(9, 2), day DATE)"
        )
        stream_df = table_stream(
            spark,
            {"timeColumn": "ts", "startTime": START_MS, "asOf": ms(360), **options},
        )
        rows = [(str(at(1)), None, i, 3, None) for i in range(10_001)]
        connection.execute("BEGIN")
        connection.executemany(
            "INSERT INTO t VALUES (?, ?, ?, ?, ?)",
            [*rows, (str(at(2)), 7, 1.5, 0.1, "2024-01-01")],
        )
        connection.execute("COMMIT")
        connection.execute("ALTER TABLE t ADD COLUMN seal BLOB")
        connection.execute("UPDATE t SET seal = x'0102' WHERE n = 7")
    drain(
        stream_df.writeStream.option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        ).start(f"{tmp_path}/out")
    )
    values = [
        value
        for _, value in collect_sorted(
            spark.read.parquet(f"{tmp_path}/out"), "ts", "value"
        )
    ]
    assert (
        len(values) == 10_002
        and values[0] == '{"ts":"2024-01-01 00:00:01.000000","x":0.0,"price":3.00}'
    )
    expected_last = '{"ts":"2024-01-01 00:00:02.000000","n":7,"x":1.5,"price":0.10,"day":"2024-01-01","seal":"AQI="}'
    assert values[-1] == expected_last


def test_reads_types_from_information_schema_and_rejects_unsupported_types(tmp_path):
    options = {
        "module": "duckdb",
        "connect": json.dumps([str(tmp_path / "t.db")]),
        "timeColumn": "ts",
    }
    with duckdb.connect(tmp_path / "t.db") as connection:
        connection.execute(
            "CREATE TABLE t (ts TIMESTAMP, n INT, price DECIMAL(9, 3), paid BOOL, note TEXT, x REAL)"
        )
        connection.execute("CREATE TABLE odd (ts TIMESTAMP, span INTERVAL)")
    expected_types = [
        pa.timestamp("us"),
        pa.int64(),
        pa.decimal128(9, 3),
        pa.bool_(),
        pa.string(),
        pa.float64(),
    ]
    assert (
        scan_from_options(Options({**options, "tableName": "main.t"})).schema().types
        == expected_types
    )
    with pytest.raises(InvalidOption, match="give a schema"):
        scan_from_options(Options({**options, "tableName": "odd"})).schema()


def test_output_includes_columns_added_by_later_file(spark, tmp_path):
    (tmp_path / "t").mkdir()
    pq.write_table(pa.table({"id": [1], "ts": [at(1)]}), tmp_path / "t" / "a.parquet")
    options = {
        "path": f"{tmp_path}/t",
        "timeColumn": "ts",
        "startTime": START_MS,
        "asOf": ms(360),
    }
    stream_df = table_stream(spark, options)
    new_columns = {
        "memo": ["é"],
        "rate": [float("nan")],
        "seen": [at(0.5)],
        "tags": [[1, None]],
    }
    pq.write_table(
        pa.table({"id": [2], "ts": [at(2)], **new_columns}),
        tmp_path / "t" / "b.parquet",
    )

    scan_df = FileTable(f"{tmp_path}/t").scan(spark, "ts", ms(0), ms(60))
    assert collect_sorted(scan_df, "id", "memo") == [(1, None), (2, "é")]
    assert "memo" in table_stream(spark, options).columns
    drain(
        stream_df.writeStream.option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        ).start(f"{tmp_path}/out")
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out"), "value"
    ) == collect_sorted(rows_to_json(scan_df))


@pytest.mark.parametrize("unit", ["us", "ms"])
def test_file_scan_prunes_row_groups_on_sorted_timestamp_ntz_column(
    spark, tmp_path, unit
):
    timestamps = pa.array(START_MS // 1000 + np.arange(500_000), pa.timestamp("s"))
    pq.write_table(
        pa.table({"ts": timestamps.cast(pa.timestamp(unit))}),
        tmp_path / "t.parquet",
        row_group_size=10_000,
    )
    scan_df = FileTable(f"{tmp_path}/t.parquet").scan(
        spark, "ts", ms(123_000), ms(123_060)
    )
    assert len(scan_df.collect()) == 61
    scan_node = scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() == 10_000


def test_window_column_option_resolves_window_id_name_collision(spark, tmp_path):
    create_df(spark, TICK_SCHEMA, TICKS).withColumnRenamed(
        "id", "window_id"
    ).write.parquet(f"{tmp_path}/t")
    with pytest.raises(PySparkException, match="windowColumn"):
        run_stream(spark, tmp_path, {"path": f"{tmp_path}/t"}, 600)
    output_df = run_stream(
        spark, tmp_path, {"path": f"{tmp_path}/t", "windowColumn": "minute"}, 600
    )
    assert collect_sorted(output_df, "minute", "window_id") == WINDOWED_TICKS


def test_stream_rejects_invalid_option_on_load(spark, sample_tables):
    options = {
        "path": f"{sample_tables}/gate_readings.parquet",
        "timeColumn": "read_at",
        "windowSize": "1 day",
    }
    with pytest.raises(PySparkException, match="windowSize"):
        table_stream(spark, options)
