"""Streaming sources that emit a table's time windows as they become due.

The checkpointed offset is the ID of the next window. It depends only on the clock, so
planning a batch reads no rows, and every batch consists of complete windows.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablefeed.functions.json_rows import encode_row, named
from tablefeed.plans.tasks import register_pickle_by_value
from tablefeed.settings import (
    DEFAULT_WINDOWS_PER_BATCH,
    InvalidOption,
    Options,
    Windows,
    validate_minimum,
    now_ms,
)
from tablefeed.sources.arrow_scans import NEW_COLUMNS_FIELD, scan_from_options
from tablefeed.sources.tables import FileTable


def table_stream(
    spark: SparkSession,
    options: Mapping[str, object],
    schema: StructType | str | None = None,
    json_column: str = "value",
) -> DataFrame:
    """Read a table as an append stream of ``window_id``, the table's columns and the row as JSON in ``json_column``.

    The schema is inferred from the table unless ``schema`` is given. A stream's schema is fixed, so columns
    added later appear only in the JSON and must be encoded in Python until the next restart. Each batch
    includes all due windows, so a run with the ``availableNow`` trigger ends only once it has caught up.
    Use :func:`start_rate_limited_query` to split a long backfill. See :class:`TableSource` for the options.
    """
    return _load(spark, TableSource, options, schema, json_column)


def start_rate_limited_query(
    spark: SparkSession,
    options: Mapping[str, object],
    build_writer: Callable[[DataFrame], DataStreamWriter],
    schema: StructType | str | None = None,
    json_column: str = "value",
    poll: str = "1 second",
) -> StreamingQuery:
    """Start a query from ``build_writer`` on a :func:`table_stream`, with at most ``windowsPerBatch`` windows per batch.

    Batches commit independently, so a failure late in a long backfill loses only the current batch. They run back to
    back until no window is due, then the query polls. This overrides the writer's trigger, because a bounded trigger
    would stop after the first batch. For a bounded run, set ``asOf`` and stop after ``processAllAvailable``.
    The limit can change between runs, and checkpoints are interchangeable with those of a plain stream.
    """
    windows_per_batch = Options(options).number(
        "windowsPerBatch", DEFAULT_WINDOWS_PER_BATCH
    )
    validate_minimum("windowsPerBatch", windows_per_batch, 1)
    return (
        build_writer(_load(spark, _LimitedTableSource, options, schema, json_column))
        .trigger(processingTime=poll)
        .start()
    )


def _load(
    spark: SparkSession,
    source: type[TableSource],
    options: Mapping[str, object],
    schema: StructType | str | None,
    json_column: str,
) -> DataFrame:
    reader = spark.readStream.format(register(spark, source))
    reader = reader.option("minTasks", spark.sparkContext.defaultParallelism).options(
        **options
    )
    if schema is None and Options(options).text("path"):
        schema = _infer_file_schema(spark, Options(options))
    if schema is not None:
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = reader.option("columns", table_schema.json())
    df = reader.load()
    base_json = encode_row(F.struct(*map(named, df.columns[1:-1])))
    # The time column is never null, so the JSON object is never empty and appending a comma is safe.
    merged_json = F.concat(
        F.left(base_json, F.length(base_json) - 1),
        F.lit(","),
        F.substr(NEW_COLUMNS_FIELD, F.lit(2)),
    )
    return df.withColumn(
        json_column,
        F.when(F.col(NEW_COLUMNS_FIELD).isNull(), base_json).otherwise(merged_json),
    ).drop(NEW_COLUMNS_FIELD)


def register(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a data source under a unique format name for a single query, and return that name.

    Queries must not share a registration. On query start, Spark mutates the registration's environment
    variable map without a lock, which corrupts any task that another query is serialising concurrently.
    """
    format_name = f"{source.name()}_{uuid.uuid4().hex}"
    register_pickle_by_value()
    spark.dataSource.register(
        type(source.__name__, (source,), {"name": classmethod(lambda _: format_name)})
    )
    return format_name


class TableSource(DataSource):
    """A streaming source that reads the rows of each due window on the executors.

    Specify the table with ``path`` and an optional ``dateColumn`` (Parquet), or with ``module``, ``connect`` and
    ``tableName`` (DB-API). ``timeColumn`` is the event-time column. Windows are defined by ``startTime``,
    ``windowSize``, ``windowJump``, ``delay`` and ``bounds``. ``asOf`` freezes the clock at a time in epoch ms.
    ``splitBytes`` and ``minTasks``, or ``connections`` and ``keyColumns``, control read partitioning.
    ``windowColumn`` renames ``window_id`` for tables that already have a column with that name.

    ``windowsPerBatch`` applies only with :func:`start_rate_limited_query`, which sets the trigger. Spark does not expose
    the trigger to Python sources and executes a bounded run as a single batch, so any limit would end it early.
    """

    @classmethod
    def name(cls) -> str:
        return "tablefeed"

    def schema(self) -> StructType:
        options = Options(self.options)
        Windows.from_options(options)
        scan = scan_from_options(options)
        if schema_json := options.text("columns"):
            table_schema = StructType.fromJson(json.loads(schema_json))
        else:
            table_schema = from_arrow_schema(scan.schema(), prefer_timestamp_ntz=True)
        if options.text("timeColumn") not in table_schema.names:
            raise InvalidOption(f"timeColumn must be one of {table_schema.names}")
        return _build_stream_schema(table_schema, options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _RowReader(Options(self.options), schema)


class _LimitedTableSource(TableSource):
    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        options = Options(self.options)
        return _RowReader(
            options,
            schema,
            options.number("windowsPerBatch", DEFAULT_WINDOWS_PER_BATCH),
        )


class DueWindowsSource(DataSource):
    """A streaming source that emits one row per batch with its window range, leaving the read to ``foreachBatch``.

    This lets a feed use Spark's built-in JDBC and file readers and re-infer the schema for every batch.
    It accepts the window options of :class:`TableSource`, ``windowsPerBatch`` and ``resumeTime``. When there
    is no checkpoint, windows that start before ``resumeTime`` are skipped.
    """

    @classmethod
    def name(cls) -> str:
        return "tablefeed_windows"

    def schema(self) -> str:
        return "start_ms bigint, first_window bigint, stop_window bigint"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        options = Options(self.options)
        return _WindowReader(options, options.number("windowsPerBatch"))


class _WindowReader(DataSourceStreamReader):
    def __init__(self, options: Options, windows_per_batch: int | None = None):
        self.windows = Windows.from_options(options)
        self.clock_ms = options.number("asOf")
        self.resume_ms = options.number("resumeTime")
        self.windows_per_batch = windows_per_batch
        self.planned: int | None = None

    def initialOffset(self) -> dict:
        return self._offset(self._first_window())

    def latestOffset(self) -> dict:
        next_window = self._first_window() if self.planned is None else self.planned
        stop_window = self.windows.due(
            now_ms() if self.clock_ms is None else self.clock_ms
        ).stop
        if self.windows_per_batch:
            stop_window = min(stop_window, next_window + self.windows_per_batch)
        # Keep the offset monotonic if the clock moves backwards; Spark would accept a lower one and replay windows.
        return self._offset(max(next_window, stop_window))

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        # On restart, Spark calls this with the checkpointed offset before requesting a new one.
        self.windows.check_continues(end["size_s"], end["jump_s"], end["half_open"])
        self.windows = replace(self.windows, start_ms=end["start_ms"])
        self.planned = max(self.planned or 0, end["next_window"])
        window_ids = range(start["next_window"], end["next_window"])
        return (
            [
                InputPartition((self.windows, window_ids, split))
                for split in self._splits(window_ids)
            ]
            if window_ids
            else []
        )

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition is not None:
            windows, window_ids, _ = partition.value
            yield windows.start_ms, window_ids.start, window_ids.stop

    def _splits(self, window_ids: range) -> list:
        return [None]

    def _first_window(self) -> int:
        return 0 if self.resume_ms is None else self.windows.first_from(self.resume_ms)

    def _offset(self, next_window: int) -> dict:
        window_config = {
            name: getattr(self.windows, name)
            for name in ("start_ms", "size_s", "jump_s", "half_open")
        }
        return {**window_config, "next_window": next_window}


class _RowReader(_WindowReader):
    def __init__(
        self, options: Options, schema: StructType, windows_per_batch: int | None = None
    ):
        super().__init__(options, windows_per_batch)
        self.scan = scan_from_options(options)
        self.window_column = schema.names[0]
        self.columns = StructType(schema.fields[1:])

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        windows, window_ids, split = partition.value
        for rows in self.scan.read(
            split,
            *_get_span_seconds(windows, window_ids),
            to_arrow_schema(self.columns),
        ):
            timestamps_us = (
                rows[self.scan.time_column]
                .cast(pa.timestamp("us"))
                .cast(pa.int64())
                .to_numpy()
            )
            row_indices, row_window_ids = memberships(
                timestamps_us, windows, window_ids
            )
            yield from rows.take(row_indices).add_column(
                0, self.window_column, pa.array(row_window_ids)
            ).to_batches()

    def _splits(self, window_ids: range) -> list:
        return self.scan.splits(*_get_span_seconds(self.windows, window_ids))


def memberships(
    timestamps_us: np.ndarray, windows: Windows, window_ids: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and window IDs, pairing each epoch timestamp with every window containing it."""
    elapsed_us = timestamps_us - windows.start_ms // 1000 * 1_000_000
    size_us = windows.size_s * 1_000_000
    jump_us = windows.jump_s * 1_000_000
    first_ids = np.maximum(
        -((size_us - elapsed_us - windows.half_open) // jump_us), window_ids.start
    )
    counts = np.maximum(
        np.minimum(elapsed_us // jump_us + 1, window_ids.stop) - first_ids, 0
    )
    row_indices = np.repeat(np.arange(len(timestamps_us)), counts)
    return row_indices, (first_ids - counts.cumsum() + counts)[row_indices] + np.arange(
        len(row_indices)
    )


def _infer_file_schema(spark: SparkSession, options: Options) -> StructType:
    """Infer the schema of files from the start time on, merged by executors. Partition columns are integers or strings."""
    table = FileTable(options.text("path"), date_column=options.text("dateColumn"))
    df = table.days(
        spark, options.number("startTime", now_ms()), options.number("asOf", now_ms())
    )
    partition_columns = {
        name for file in df.inputFiles()[:1] for name in re.findall("/([^/=]+)=", file)
    }
    columns_to_cast = {
        field.name
        for field in df.schema
        if not isinstance(field.dataType, IntegralType)
    } & partition_columns
    return df.withColumns(
        {name: named(name).cast("string") for name in columns_to_cast}
    ).schema


def _build_stream_schema(table_schema: StructType, options: Options) -> StructType:
    window_column = options.text("windowColumn", "window_id")
    if window_column.lower() in map(str.lower, table_schema.names):
        raise InvalidOption(
            f"the table has a column {window_column}; give the window's number another name with windowColumn"
        )
    return StructType(
        [
            StructField(window_column, LongType()),
            *table_schema,
            StructField(NEW_COLUMNS_FIELD, StringType()),
        ]
    )


def _get_span_seconds(windows: Windows, window_ids: range) -> tuple[int, int]:
    start_ms, end_ms = windows.span(window_ids)
    return start_ms // 1000, end_ms // 1000
