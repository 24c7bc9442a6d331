"""Spark utilities shared by the operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.functions.json_rows import named
from tablefeed.llm.ragged import SLICE_BYTES, iter_slices
from tablefeed.plans.staging import (
    new_staging_path,
    checkpoint_with_totals,
    get_shuffle_partitions,
)
from tablefeed.plans.tasks import register_pickle_by_value

Built = TypeVar("Built")
Batches = Iterator[pa.RecordBatch]

# Maximum number of ids to broadcast. With a few numeric columns per id, this is tens of megabytes.
BROADCAST_IDS = 1_000_000


def select_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` and any extra columns, to avoid name collisions. Null ids are dropped."""
    doc_id = F.col(id_column).cast("long").alias("doc_id")
    return docs.select(doc_id, F.col(text_column).alias("text"), *extra_columns).where(
        F.col("doc_id").isNotNull()
    )


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting existing columns with the same names."""
    temp_name = temp_column_name()
    docs = docs.withColumn(temp_name, struct_col)
    return docs.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in docs.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_by_id(
    docs: DataFrame,
    lookup_df: DataFrame,
    id_column: str = "doc_id",
    how: str = "left_semi",
) -> DataFrame:
    """Join documents to a narrow lookup table with unique ids. A small table is broadcast to avoid shuffling text."""
    lookup_df, totals = checkpoint_with_totals(lookup_df, rows=F.count("*"))
    return docs.join(
        (
            F.broadcast(lookup_df)
            if totals["rows"] <= BROADCAST_IDS
            else lookup_df.hint("merge")
        ),
        id_column,
        how,
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet to a new shared staging path, so they survive executor loss, and read them back."""
    path = new_staging_path(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action. The enclosed block must materialize everything it computes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 4 MB instead of 64 MB.

    Large batches cause executors to retain native memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "3840KB")


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, shipping this package's code to the executors.

    Each Python step in a stage needs its own worker process, so operators use only one such step per stage.
    """

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    register_pickle_by_value()
    return rows.mapInArrow(apply, schema)


def replace_column(
    rows: DataFrame,
    column: str,
    func: Callable[[pa.Array], list[pa.Array]],
    result_schema: StructType,
) -> DataFrame:
    """Replace a column with the outputs of ``func``, which can be large and so are returned to Spark in slices.

    Existing columns with the same names as the outputs are also replaced.
    """
    dropped_names = {name.lower() for name in (column, *result_schema.names)}
    passthrough_fields = [
        field for field in rows.schema if field.name.lower() not in dropped_names
    ]
    schema = StructType([*passthrough_fields, *result_schema])

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_slices(batch.column(0), SLICE_BYTES)
            ):
                yield pa.record_batch(
                    [*chunk.columns[1:], *func(chunk.column(0))], schema.names
                )
                pa.default_memory_pool().release_unused()

    # Alias the inputs: PySpark resolves them by name and would parse a dot as nested field access.
    passthrough_columns = (
        named(field.name).alias(temp_column_name()) for field in passthrough_fields
    )
    return map_batches(
        rows.select(named(column).alias("replaced"), *passthrough_columns),
        apply,
        schema,
    )


def map_groups(
    rows: DataFrame, key: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on groups of bounded size.

    Byte size is a poor proxy for a group's compute cost, so groups are spread across all shuffle partitions.
    """

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    register_pickle_by_value()
    return (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)
        .groupBy(*key)
        .applyInArrow(apply, schema)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that passes texts to ``func`` in slices, regardless of Spark's batch size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    return make_arrow_udf(apply_in_slices, return_type)


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that operates on Arrow arrays."""

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    register_pickle_by_value()
    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter and field that uses it.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def broadcast_per_worker(
    spark: SparkSession, build: Callable[..., Built], *data: object
) -> Callable[[], Built]:
    """Broadcast data of bounded size and return a getter that builds an object from it once per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = build(*broadcast_var.value["data"])
        return broadcast_var.value["built"]

    return get_or_build


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, which is only needed on the driver. Bare filenames resolve against ``TOKENIZER_DIR``."""
    return (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    ).read_bytes()
