"""Table scans that read a time range as Arrow batches inside the streaming source's tasks.

Python workers cannot use the JVM readers, so files are read with PyArrow and databases with
any DB-API module. Planning uses file sizes and row counts; only tasks read rows.
"""

from __future__ import annotations

import importlib
import json
import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa

from tablefeed.settings import (
    IDENTIFIER_PATTERN,
    QUALIFIED_NAME_PATTERN,
    InvalidOption,
    Options,
    validate_minimum,
    validate_option,
    dates_between,
    format_timestamp,
)
from tablefeed.sources.arrow_json import encode_json_objects
from tablefeed.sources.slices import build_slice_predicates

DEFAULT_SPLIT_BYTES = 128 * 2**20
DEFAULT_CONNECTIONS = 8
_MIN_SPLIT_BYTES = 2**19
_FETCH_ROWS = 10_000
# Holds a JSON object with the values of any source columns that are not in the stream's schema.
NEW_COLUMNS_FIELD = "_gained_columns"

# Maps SQL type name patterns to Arrow types. The first match wins.
_DECLARED_TYPES = {
    r"(tiny|small|medium|big)?int(eger|[248])?\b": pa.int64(),
    r"bool|bit\b": pa.bool_(),
    r"real|float|double": pa.float64(),
    r"(n|national )?(var)?char|(n|tiny|medium|long)?text|n?clob|uuid|uniqueidentifier|json|xml|enum": pa.string(),
    r"(tiny|medium|long)?blob|(var)?binary|bytea|image": pa.binary(),
    r"date\b": pa.date32(),
    r"timestamp|(small)?datetime": pa.timestamp("us"),
}
_DECIMAL_PATTERN = (
    r"(?:dec|decimal|numeric|number|money)\b *(?:\( *(\d+) *(?:, *(\d+) *)?\))?"
)


def scan_from_options(options: Options) -> ParquetScan | DatabaseScan:
    """Build a Parquet or database scan from the stream options."""
    time_column = validate_option(
        "timeColumn", options.text("timeColumn"), IDENTIFIER_PATTERN
    )[0]
    if options.text("path"):
        return ParquetScan(
            path=options.text("path"),
            time_column=time_column,
            date_column=options.text("dateColumn"),
            split_bytes=options.number("splitBytes", DEFAULT_SPLIT_BYTES),
            min_tasks=options.number("minTasks", 1),
        )
    if options.text("module"):
        return DatabaseScan(
            module=options.text("module"),
            connect=json.loads(options.text("connect", "{}")),
            table=validate_option(
                "tableName", options.text("tableName"), QUALIFIED_NAME_PATTERN
            )[0],
            time_column=time_column,
            connections=options.number("connections", DEFAULT_CONNECTIONS),
            key_columns=options.names("keyColumns"),
        )
    raise InvalidOption(
        "give either path, for Parquet files, or module and connect, for a database"
    )


class FileSplit(NamedTuple):
    """Every ``step``-th row group of a file starting at ``first``, with the partition values from its path."""

    path: str
    partition: dict[str, str | None]
    first: int
    step: int


@dataclass(frozen=True)
class ParquetScan:
    """A scan of a Parquet file or directory. Each task prunes row groups using their statistics.

    ``date_column`` names a partition column holding the UTC date of each row's timestamp. It enables
    partition pruning, so a batch lists only the directories for its own dates.
    """

    path: str
    time_column: str
    date_column: str | None
    split_bytes: int
    min_tasks: int

    def __post_init__(self) -> None:
        validate_minimum("splitBytes", self.split_bytes, 1)
        validate_minimum("minTasks", self.min_tasks, 1)

    def splits(self, start_s: int, end_s: int) -> list[list[FileSplit]]:
        """Pack file splits into tasks of about ``split_bytes``, or smaller if there would be fewer than ``min_tasks``."""
        _, filesystem, root = self._locate()
        files = list(
            self._files(
                filesystem,
                root.rstrip("/"),
                dates_between(1000 * start_s, 1000 * end_s),
            )
        )
        avg_task_bytes = -(-sum(file.size for file in files) // self.min_tasks)
        task_bytes = min(self.split_bytes, max(avg_task_bytes, _MIN_SPLIT_BYTES))
        tasks, remaining_bytes = [], 0
        for file in sorted(files, key=lambda file: file.path):
            num_splits = -(-file.size // task_bytes)
            for split_index in range(num_splits):
                if remaining_bytes < file.size // num_splits:
                    tasks.append([])
                    remaining_bytes = task_bytes
                tasks[-1].append(
                    FileSplit(
                        file.path,
                        _parse_partition_values(file.path.removeprefix(root)),
                        split_index,
                        num_splits,
                    )
                )
                remaining_bytes -= file.size // num_splits
        return tasks

    def read(
        self, split: list[FileSplit], start_s: int, end_s: int, schema: pa.Schema
    ) -> Iterator[pa.Table]:
        parquet_format, filesystem, _ = self._locate()
        for file_split in split:
            fragment = parquet_format.make_fragment(file_split.path, filesystem)
            time_filter = self._between(
                start_s, end_s, fragment.physical_schema.field(self.time_column).type
            )
            for row_group in fragment.split_by_row_group(time_filter):
                if row_group.row_groups[0].id % file_split.step == file_split.first:
                    for batch in row_group.to_batches(filter=time_filter):
                        partition_columns = {
                            name: pa.repeat(value, len(batch))
                            for name, value in file_split.partition.items()
                        }
                        yield _conform_to_schema(
                            partition_columns
                            | dict(zip(batch.schema.names, batch.columns)),
                            len(batch),
                            schema,
                        )

    def _between(self, start_s: int, end_s: int, time_type: pa.DataType):
        from pyarrow import compute

        lower, upper = (
            pa.scalar(bound_s, pa.timestamp("s")).cast(time_type)
            for bound_s in (start_s, end_s)
        )
        return (compute.field(self.time_column) >= lower) & (
            compute.field(self.time_column) <= upper
        )

    def _files(self, filesystem, root: str, dates: list[str]) -> Iterator:
        """Yield the data files under ``root``, pruning date partitions that are not in ``dates``."""
        from pyarrow.fs import FileSelector, FileType

        if (root_info := filesystem.get_file_info(root)).is_file:
            yield root_info
        elif self.date_column is None:
            entries = filesystem.get_file_info(FileSelector(root, recursive=True))
            yield from (
                entry
                for entry in entries
                if entry.is_file and not _is_hidden(entry.path.removeprefix(root))
            )
        else:
            candidates = filesystem.get_file_info(
                [f"{root}/{self.date_column}={date}" for date in dates]
            )
            date_dirs = [
                entry.path for entry in candidates if entry.type == FileType.Directory
            ]
            for date_dir in date_dirs:
                yield from replace(self, date_column=None)._files(
                    filesystem, date_dir, dates
                )
            # If none exist at this level, the date partitions may be nested under another partition column.
            for entry in (
                () if date_dirs else filesystem.get_file_info(FileSelector(root))
            ):
                if not entry.base_name.startswith(
                    f"{self.date_column}="
                ) and not _is_hidden(f"/{entry.base_name}"):
                    yield from self._files(filesystem, entry.path, dates)

    def _locate(self):
        from pyarrow import dataset, fs

        return dataset.ParquetFileFormat(
            coerce_int96_timestamp_unit="us"
        ), *fs.FileSystem.from_uri(self.path)


@dataclass(frozen=True)
class DatabaseScan:
    """A scan of a database table through a DB-API module, in disjoint slices with one connection each.

    With ``key_columns`` the slices have equal row counts; otherwise they cover equal time ranges.
    ``connect`` holds the positional (list) or keyword (dict) arguments for the module's ``connect``.
    """

    module: str
    connect: list | dict = field(repr=False)
    table: str
    time_column: str
    connections: int
    key_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_minimum("connections", self.connections, 1)

    def schema(self) -> pa.Schema:
        """Build the schema from the table's declared column types, since DB-API has no portable type codes."""
        with closing(self._connection()) as connection:
            cursor = connection.cursor()
            cursor.execute(f"SELECT * FROM {self.table} WHERE 1 = 0")
            column_names = [column[0] for column in cursor.description]
            declared_types = self._declared_types(cursor)
        return pa.schema(
            [
                (name, self._column_type(name, declared_types.get(name, "")))
                for name in column_names
            ]
        )

    def splits(self, start_s: int, end_s: int) -> list[str]:
        """Return one SQL predicate per connection."""
        if not self.key_columns:
            duration_s = end_s + 1 - start_s
            boundaries = {
                start_s + duration_s * i // self.connections
                for i in range(self.connections + 1)
            }
            return [
                self._during(*time_range) for time_range in pairwise(sorted(boundaries))
            ]
        with closing(self._connection()) as connection:

            def fetch(query: str) -> list[Sequence]:
                cursor = connection.cursor()
                cursor.execute(query)
                return cursor.fetchall()

            time_filter = self._during(start_s, end_s + 1)
            sort_columns = [
                self._quoted(name)
                for name in dict.fromkeys([self.time_column, *self.key_columns])
            ]
            predicates = build_slice_predicates(
                fetch, self.table, time_filter, sort_columns, self.connections
            )
        return [f"{time_filter} AND {predicate}" for predicate in predicates]

    def read(
        self, split: str, start_s: int, end_s: int, schema: pa.Schema
    ) -> Iterator[pa.Table]:
        with closing(self._connection()) as connection:
            cursor = connection.cursor()
            cursor.execute(f"SELECT * FROM {self.table} WHERE {split}")
            while rows := cursor.fetchmany(_FETCH_ROWS):
                columns = {
                    column[0]: values
                    for column, values in zip(cursor.description, zip(*rows))
                }
                yield _conform_to_schema(columns, len(rows), schema)

    def _during(self, start_s: int, stop_s: int) -> str:
        time_column = self._quoted(self.time_column)
        return f"{time_column} >= '{format_timestamp(1000 * start_s)}' AND {time_column} < '{format_timestamp(1000 * stop_s)}'"

    def _declared_types(self, cursor) -> dict[str, str]:
        *qualifiers, table = self.table.split(".")
        if "sqlite" in self.module:
            cursor.execute(
                f"SELECT name, type FROM pragma_table_xinfo({', '.join(map(repr, [table, *qualifiers]))})"
            )
            return dict(cursor.fetchall())
        schema_filter = (
            f" AND LOWER(table_schema) = '{qualifiers[-1].lower()}'"
            if qualifiers
            else ""
        )
        cursor.execute(
            "SELECT DISTINCT column_name, data_type, numeric_precision, numeric_scale "
            f"FROM information_schema.columns WHERE LOWER(table_name) = '{table.lower()}'{schema_filter}"
        )
        rows = cursor.fetchall()
        if len({row[0] for row in rows}) < len(rows):
            raise InvalidOption(
                f"several schemas have a table {table}; name one in tableName"
            )
        return {
            name: f"{sql_type}({precision},{scale or 0})" if precision else sql_type
            for name, sql_type, precision, scale in rows
        }

    def _column_type(self, name: str, declared_type: str) -> pa.DataType:
        if name == self.time_column:
            return pa.timestamp("us")
        if decimal_match := re.match(_DECIMAL_PATTERN, declared_type, re.IGNORECASE):
            if decimal_match[1]:
                return pa.decimal128(
                    min(int(decimal_match[1]), 38), int(decimal_match[2] or 0)
                )
            # No declared precision: SQLite stores these as doubles. Elsewhere, use Spark's JDBC default.
            return pa.float64() if "sqlite" in self.module else pa.decimal128(38, 18)
        for pattern, data_type in _DECLARED_TYPES.items():
            if re.match(pattern, declared_type, re.IGNORECASE):
                return data_type
        raise InvalidOption(
            f"column {name} is declared as {declared_type!r}, which names no known type; give a schema"
        )

    def _quoted(self, name: str) -> str:
        quote = "`" if re.search("(?i)mysql|mariadb", self.module) else '"'
        return quote + name.replace(quote, 2 * quote) + quote

    def _connection(self):
        connect = importlib.import_module(self.module).connect
        return (
            connect(**self.connect)
            if isinstance(self.connect, dict)
            else connect(*self.connect)
        )


def _conform_to_schema(
    columns: dict[str, pa.Array | Sequence], num_rows: int, schema: pa.Schema
) -> pa.Table:
    """Cast columns to the stream's schema. Missing columns become null; new ones go to :data:`NEW_COLUMNS_FIELD`."""
    if new_columns := {
        name: values for name, values in columns.items() if name not in schema.names
    }:
        columns = {
            **columns,
            NEW_COLUMNS_FIELD: encode_json_objects(
                {name: _infer_array(values) for name, values in new_columns.items()}
            ),
        }
    return pa.Table.from_arrays(
        [_safe_cast(columns.get(f.name, pa.nulls(num_rows)), f.type) for f in schema],
        schema=schema,
    )


def _safe_cast(values: pa.Array | Sequence, data_type: pa.DataType) -> pa.Array:
    """Cast values to ``data_type``, raising if the cast is lossy."""
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    if pa.types.is_decimal(data_type):
        return pa.array(
            [value if value is None else Decimal(str(value)) for value in values],
            data_type,
        )
    if pa.types.is_string(data_type):
        return pa.array(
            [value if value is None else str(value) for value in values], data_type
        )
    return pa.array(values).cast(data_type)


def _infer_array(values: pa.Array | Sequence) -> pa.Array:
    """Build an array with an inferred type, falling back to string for mixed types."""
    try:
        return values if isinstance(values, pa.Array) else pa.array(values)
    except (pa.ArrowInvalid, pa.ArrowTypeError):
        return _safe_cast(values, pa.string())


def _parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse Hive-style partition values from a path."""
    raw_values = {
        unquote(name): unquote(value)
        for name, value in re.findall("([^/=]+)=([^/]*)/", path)
    }
    return {
        name: None if value == "__HIVE_DEFAULT_PARTITION__" else value
        for name, value in raw_values.items()
    }


def _is_hidden(path: str) -> bool:
    """Return whether Spark would skip the file or one of its parent directories as hidden."""
    return bool(re.search(r"/(\.|_[^/=]*(/|$))", path))
