"""Shared test helpers for building small DataFrames and checking results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablefeed.settings import epoch_ms

START = datetime(2024, 1, 1)
START_MS = epoch_ms("2024-01-01")


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    """Return the time ``seconds`` after ``START`` in epoch milliseconds."""
    return START_MS + round(1000 * seconds)


TICK_SCHEMA = "id bigint, ts timestamp_ntz"
# Cases in order: before START, at START, a tie, on a shared window boundary, just past that boundary,
# after an empty window, a null timestamp, and at the end of the last window.
TICKS = [
    (1, at(-0.001)),
    (2, at(0)),
    (3, at(30)),
    (4, at(30)),
    (5, at(60)),
    (6, at(60.5)),
    (7, at(195)),
    (8, None),
    (9, at(299.999)),
]
# Expected (offset, window, id) of each message in the first five minutes of TICKS.
EXPECTED_TICK_FEED = [
    (0, 0, 2),
    (1, 0, 3),
    (2, 0, 4),
    (3, 0, 5),
    (4, 1, 5),
    (5, 1, 6),
    (6, 3, 7),
    (7, 4, 9),
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that timestamps are left unchanged."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, in the same order as :func:`collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same schema and rows as the DuckDB query result, and return the row count."""
    with connect(data_dir) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        extra_rows = connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
        missing_rows = connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
        assert (in_order(extra_rows)[:3], in_order(missing_rows)[:3]) == ([], [])
        return len(expected)
