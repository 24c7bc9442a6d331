"""Source tables for a feed: files, catalog tables and JDBC databases.

Each scan resolves the table again, so new files and schema changes are picked up immediately.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from tablefeed.files import exists, list_names
from tablefeed.functions.instants import floor_div, from_ms, to_micros
from tablefeed.functions.json_rows import decode_row, encode_row, named
from tablefeed.operators.offsets import count_per_window
from tablefeed.operators.rows import (
    filter_before_or_null_time,
    get_utc_time,
    filter_time_range,
    to_row_struct,
)
from tablefeed.operators.windows import assign_windows
from tablefeed.plans.numbering import number_rows
from tablefeed.settings import (
    IDENTIFIER_PATTERN,
    QUALIFIED_NAME_PATTERN,
    Windows,
    validate_minimum,
    validate_option,
    dates_between,
    format_timestamp,
)
from tablefeed.sources.counts import count_windows
from tablefeed.sources.slices import build_slice_predicates

# Check date partitions individually up to this many days. Beyond that, listing the table directory once is cheaper.
SHORT_RANGE_DAYS = 32


class Table(Protocol):
    """A source table that can be read by time range."""

    def scan(
        self,
        spark: SparkSession,
        time_column: str,
        low_ms: int,
        high_ms: int,
        open_end: bool = False,
    ) -> DataFrame:
        """Return all columns of the rows between two inclusive bounds, each floored to a whole second.

        With ``open_end`` the upper bound is exclusive, so scans of adjacent ranges do not overlap.
        """

    def history(
        self,
        spark: SparkSession,
        time_column: str,
        key_columns: Sequence[str],
        cutoff_ms: int,
        num_slices: int,
    ) -> DataFrame:
        """Return ``slice_no`` and a ``row`` struct for rows whose time is null or before the cutoff.

        The cutoff is floored to a whole second. Rows are split by time and key into slices of
        roughly equal size, and each slice is read separately.
        """

    def window_counts(
        self, spark: SparkSession, time_column: str, windows: Windows, window_ids: range
    ) -> list[int]:
        """Return the row count of each window in ``window_ids``, in order."""


def validate_scan_args(time_column: str, low_ms: int, high_ms: int) -> None:
    """Reject an unsafe column name or a negative bound before reading any data."""
    validate_option("timeColumn", time_column, IDENTIFIER_PATTERN)
    validate_minimum("the lower bound", low_ms, 0)
    validate_minimum("the upper bound", high_ms, 0)


@dataclass(frozen=True)
class FileTable:
    """A file or directory in any format that Spark can read.

    A scan merges the schemas of the files it lists and skips Parquet row groups and pages that are
    out of range. ``date_column`` is a partition column holding the UTC date of each row's timestamp.
    Set it on large tables so that a scan lists only the date partitions in its range.
    With ``hides_date``, that column is used only for partitioning and is dropped from the output.
    """

    path: str
    format: str = "parquet"
    date_column: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    hides_date: bool = False
    schema: StructType | None = None

    def scan(
        self,
        spark: SparkSession,
        time_column: str,
        low_ms: int,
        high_ms: int,
        open_end: bool = False,
    ) -> DataFrame:
        validate_scan_args(time_column, low_ms, high_ms)
        df = self.days(spark, low_ms, high_ms)
        time_field = next(
            (
                column
                for column in df.schema
                if column.name.lower() == time_column.lower()
            ),
            None,
        )
        if (
            self.format == "parquet"
            and time_field
            and isinstance(time_field.dataType, TimestampNTZType)
        ):
            pushdown_options = {
                **self.options,
                **_build_parquet_filter_options(
                    spark, time_field.name, low_ms // 1000, high_ms // 1000
                ),
            }
            df = replace(self, options=pushdown_options, schema=df.schema).days(
                spark, low_ms, high_ms
            )
        if self.date_column:
            df = df.where(
                F.col(self.date_column).between(
                    *(F.to_date(from_ms(ms)) for ms in (low_ms, high_ms))
                )
            )
        return _apply_time_range(
            self._shown(df), time_column, low_ms, high_ms, open_end
        )

    def days(self, spark: SparkSession, low_ms: int, high_ms: int) -> DataFrame:
        """Read the full date partitions covering a time range, or all files if there is no date column."""
        if paths := self._day_folders(spark, low_ms, high_ms):
            return self._reader(spark).option("basePath", self.path).load(paths)
        return self._reader(spark).load(self.path)

    def history(
        self,
        spark: SparkSession,
        time_column: str,
        key_columns: Sequence[str],
        cutoff_ms: int,
        num_slices: int,
    ) -> DataFrame:
        """Read history in slices that skip data outside their time range.

        Prefer a single slice if the files are not ordered by time.
        """
        df = self._reader(spark).load(self.path)
        return _slice_history(
            replace(self, schema=df.schema),
            self._shown(df),
            time_column,
            key_columns,
            cutoff_ms,
            num_slices,
        )

    def window_counts(
        self, spark: SparkSession, time_column: str, windows: Windows, window_ids: range
    ) -> list[int]:
        return _count_windows_in_spark(self, spark, time_column, windows, window_ids)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format(self.format).options(
            **{"mergeSchema": "true", **self.options}
        )
        return reader.schema(self.schema) if self.schema else reader

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.drop(self.date_column) if self.hides_date and self.date_column else df

    def _day_folders(self, spark: SparkSession, low_ms: int, high_ms: int) -> list[str]:
        """Return the top-level date partition paths in range, falling back to the latest one for its schema."""
        if not self.date_column:
            return []
        candidates = [
            f"{self.date_column}={day}" for day in dates_between(low_ms, high_ms)
        ]
        partitions = (
            [name for name in candidates if exists(spark, f"{self.path}/{name}")]
            if len(candidates) <= SHORT_RANGE_DAYS
            else []
        )
        if not partitions:
            all_partitions = [
                name
                for name in list_names(spark, self.path)
                if re.fullmatch(f"{self.date_column}=[0-9-]+", name)
            ]
            partitions = (
                sorted(set(all_partitions) & set(candidates)) or all_partitions[-1:]
            )
        return [f"{self.path}/{name}" for name in partitions]


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the Spark catalog."""

    name: str

    def __post_init__(self) -> None:
        validate_option("tableName", self.name, QUALIFIED_NAME_PATTERN)

    def scan(
        self,
        spark: SparkSession,
        time_column: str,
        low_ms: int,
        high_ms: int,
        open_end: bool = False,
    ) -> DataFrame:
        validate_scan_args(time_column, low_ms, high_ms)
        spark.catalog.refreshTable(self.name)
        return _apply_time_range(
            spark.table(self.name), time_column, low_ms, high_ms, open_end
        )

    def history(
        self,
        spark: SparkSession,
        time_column: str,
        key_columns: Sequence[str],
        cutoff_ms: int,
        num_slices: int,
    ) -> DataFrame:
        spark.catalog.refreshTable(self.name)
        return _slice_history(
            self,
            spark.table(self.name),
            time_column,
            key_columns,
            cutoff_ms,
            num_slices,
        )

    def window_counts(
        self, spark: SparkSession, time_column: str, windows: Windows, window_ids: range
    ) -> list[int]:
        return _count_windows_in_spark(self, spark, time_column, windows, window_ids)


@dataclass(frozen=True)
class JdbcTable:
    """A database table that executors read over at most ``connections`` JDBC connections.

    With ``key_columns``, the database ranks the rows in range by time and key, so partitions stay balanced
    even when many rows share a timestamp. Otherwise each partition covers an equal time range. An integer
    ``split_column`` overrides both and partitions by equal value ranges, which avoids a sort in the database.
    ``properties`` holds Spark JDBC options and is excluded from ``repr`` because it may contain credentials.
    """

    url: str = field(repr=False)
    name: str
    connections: int = 8
    split_column: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    key_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_option("tableName", self.name, QUALIFIED_NAME_PATTERN)
        validate_minimum("connections", self.connections, 1)
        if self.split_column is not None:
            validate_option("splitColumn", self.split_column, IDENTIFIER_PATTERN)

    def scan(
        self,
        spark: SparkSession,
        time_column: str,
        low_ms: int,
        high_ms: int,
        open_end: bool = False,
    ) -> DataFrame:
        validate_scan_args(time_column, low_ms, high_ms)
        schema = self._read(spark, self.name).schema
        quoted_time = self._quoted(time_column, schema.names)
        range_filter = f"{quoted_time} >= '{format_timestamp(low_ms)}' AND {quoted_time} <= '{format_timestamp(high_ms)}'"
        if self.split_column:
            split_key = self._quoted(self.split_column, schema.names)
            bounds_query = f"(SELECT MIN({split_key}) AS low, MAX({split_key}) AS high FROM {self.name} WHERE {range_filter}) extremes"
            low, high = (
                int(bound or 0) for bound in self._read(spark, bounds_query).first()
            )
            predicates = _build_range_predicates(
                split_key, [str(boundary) for boundary in self._cuts(low, high)]
            )
        elif self.key_columns and self.connections > 1:
            predicates = self._balanced(
                spark,
                schema,
                range_filter,
                [time_column, *self.key_columns],
                self.connections,
            )
        else:
            boundaries = self._cuts(low_ms // 1000, high_ms // 1000)
            predicates = _build_range_predicates(
                quoted_time,
                [f"'{format_timestamp(1000 * boundary)}'" for boundary in boundaries],
            )
        # The predicates only partition the rows. Spark pushes down the time filter in the database's dialect.
        return _apply_time_range(
            self._read(spark, self.name, predicates),
            time_column,
            low_ms,
            high_ms,
            open_end,
        )

    def history(
        self,
        spark: SparkSession,
        time_column: str,
        key_columns: Sequence[str],
        cutoff_ms: int,
        num_slices: int,
    ) -> DataFrame:
        """Read history in slices, using at most ``connections`` concurrent connections."""
        validate_scan_args(time_column, 0, cutoff_ms)
        schema = self._read(spark, self.name).schema
        quoted_time = self._quoted(time_column, schema.names)
        history_filter = f"({quoted_time} IS NULL OR {quoted_time} < '{format_timestamp(cutoff_ms)}')"
        df = self._read(
            spark,
            self.name,
            self._balanced(
                spark, schema, history_filter, [time_column, *key_columns], num_slices
            ),
        )
        # After the coalesce a task reads several slices, but each keeps its original partition ID.
        sliced_df = _pack_slice(
            filter_before_or_null_time(df, time_column, cutoff_ms),
            F.spark_partition_id(),
        )
        return sliced_df.coalesce(self.connections)

    def window_counts(
        self, spark: SparkSession, time_column: str, windows: Windows, window_ids: range
    ) -> list[int]:
        """Count rows per window in the database, falling back to Spark for timezone-aware timestamps.

        Databases differ in how they compare those timestamps with string literals.
        """
        validate_scan_args(time_column, *windows.span(window_ids))
        df = self._read(spark, self.name)
        time_type = df.select(named(time_column)).schema[0].dataType
        if not isinstance(time_type, (TimestampNTZType, DateType)):
            return _count_windows_in_spark(
                self, spark, time_column, windows, window_ids
            )

        def fetch_all(statements: list[str]) -> list[Sequence]:
            result_dfs = (
                self._read(spark, f"({statement}) answer") for statement in statements
            )
            return (
                reduce(DataFrame.union, result_dfs).coalesce(self.connections).collect()
            )

        quoted_time = self._quoted(time_column, df.columns)
        return count_windows(
            fetch_all,
            self.name,
            quoted_time,
            windows,
            window_ids,
            isinstance(time_type, DateType),
        )

    def _balanced(
        self,
        spark: SparkSession,
        schema: StructType,
        condition: str,
        order_by: Sequence[str],
        num_slices: int,
    ) -> list[str]:
        def fetch(statement: str) -> list[Sequence]:
            return [
                list(row.values())
                for row in self._read(spark, f"({statement}) answer")
                .toArrow()
                .to_pylist()
            ]

        # LOB columns cannot be sorted.
        lob_columns = {
            column.name.lower()
            for column in schema
            if "LOB" in column.metadata.get("jdbcClientType", "").upper()
        }
        sort_columns = [
            validate_option("keyColumns", name, IDENTIFIER_PATTERN)[0]
            for name in order_by
            if name.lower() not in lob_columns
        ]
        quoted_columns = list(
            dict.fromkeys(self._quoted(name, schema.names) for name in sort_columns)
        )
        return build_slice_predicates(
            fetch,
            self.name,
            condition,
            quoted_columns,
            num_slices,
            not self.url.startswith("jdbc:derby:"),
        )

    def _read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _cuts(self, low: int, high: int) -> list[int]:
        return sorted(
            {
                low + (high - low) * index // self.connections
                for index in range(self.connections)
            }
            - {low}
        )

    def _quoted(self, name: str, columns: list[str]) -> str:
        """Resolve a validated column name to the database's casing and quote it for the SQL dialect."""
        resolved_name = (
            name
            if name in columns
            else next(
                (column for column in columns if column.lower() == name.lower()), name
            )
        )
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return f"{quote}{resolved_name}{quote}"


def _apply_time_range(
    df: DataFrame, time_column: str, low_ms: int, high_ms: int, open_end: bool
) -> DataFrame:
    df = filter_time_range(df, time_column, low_ms, high_ms)
    return filter_before_or_null_time(df, time_column, high_ms) if open_end else df


def _count_windows_in_spark(
    table: Table,
    spark: SparkSession,
    time_column: str,
    windows: Windows,
    window_ids: range,
) -> list[int]:
    """Implement :meth:`Table.window_counts` by scanning only the time column."""
    times_df = table.scan(spark, time_column, *windows.span(window_ids)).select(
        named(time_column)
    )
    counts_df = count_per_window(
        assign_windows(times_df, time_column, windows, window_ids), window_ids
    )
    return [count for _, count in sorted(counts_df.collect())]


def _slice_history(
    table: Table,
    df: DataFrame,
    time_column: str,
    key_columns: Sequence[str],
    cutoff_ms: int,
    num_slices: int,
) -> DataFrame:
    """Implement :meth:`Table.history` for non-JDBC tables, computing slice boundaries from only the time and key columns."""
    history_df = filter_before_or_null_time(df, time_column, cutoff_ms)
    keys = (named(name).alias(f"key_{index}") for index, name in enumerate(key_columns))
    sort_key = F.struct(
        to_micros(get_utc_time(history_df, time_column)).alias("micros"), *keys
    )
    ranked_df = number_rows(
        history_df.select(sort_key.alias("place")), ["place"], "rank"
    )
    row_count = ranked_df.count()
    sort_key_type = ranked_df.schema["place"].dataType
    boundary_df = ranked_df.where(
        F.col("rank").isin(
            [row_count * index // num_slices for index in range(num_slices)]
        )
        & (F.col("rank") > 0)
    )
    boundaries = sorted(
        boundary_df.select(
            "rank", encode_row(F.col("place")), floor_div(F.col("place.micros"), 1000)
        ).collect()
    )

    slice_dfs = []
    for (_, low_key, low_ms), (_, high_key, high_ms) in pairwise(
        [(0, None, None), *boundaries, (row_count, None, cutoff_ms)]
    ):
        slice_df = history_df
        if low_ms is not None and low_ms >= 0:
            pruned_df = table.scan(df.sparkSession, time_column, low_ms, high_ms + 1000)
            slice_df = filter_before_or_null_time(pruned_df, time_column, cutoff_ms)
        slice_df = (
            slice_df.where(sort_key >= decode_row(F.lit(low_key), sort_key_type))
            if low_key
            else slice_df
        )
        slice_df = (
            slice_df.where(sort_key < decode_row(F.lit(high_key), sort_key_type))
            if high_key
            else slice_df
        )
        slice_dfs.append(_pack_slice(slice_df, F.lit(len(slice_dfs))))
    return reduce(DataFrame.union, slice_dfs)


def _pack_slice(df: DataFrame, slice_no: Column) -> DataFrame:
    return df.select(slice_no.alias("slice_no"), to_row_struct(df).alias("row"))


def _build_parquet_filter_options(
    spark: SparkSession, column: str, low_s: int, high_s: int
) -> dict[str, str]:
    """Build reader options that push a range filter on a ``timestamp_ntz`` column down to Parquet.

    Spark does not push down filters on this type. Files may store milliseconds or microseconds, so the
    predicate accepts the range in either unit and Spark applies the exact filter afterwards.
    """
    parquet = spark._jvm.org.apache.parquet
    filter_api = parquet.filter2.predicate.FilterApi
    parquet_column = filter_api.longColumn(column)

    def build_range_filter(units_per_second: int):
        # Py4J sends values below 2**31 as Java Integers, which a long column does not accept.
        upper_filter = filter_api.ltEq(
            parquet_column, max(high_s * units_per_second, 2**31)
        )
        if low_s * units_per_second < 2**31:
            return upper_filter
        return getattr(filter_api, "and")(
            filter_api.gtEq(parquet_column, low_s * units_per_second), upper_filter
        )

    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration(False)
    parquet.hadoop.ParquetInputFormat.setFilterPredicate(
        hadoop_conf,
        getattr(filter_api, "or")(build_range_filter(10**3), build_range_filter(10**6)),
    )
    conf_key = parquet.hadoop.ParquetInputFormat.FILTER_PREDICATE
    return {conf_key: hadoop_conf.get(conf_key)}


def _build_range_predicates(column: str, boundaries: list[str]) -> list[str] | None:
    """Build JDBC partition predicates such that every row matches exactly one."""
    if not boundaries:
        return None
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
