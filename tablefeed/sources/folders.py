"""Parquet directory storage on any file system that Spark supports.

Existing data is never overwritten. Results are written to new paths, and batches that may be
retried are published atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.files import (
    create,
    discard,
    exists,
    list_names,
    mark_temporary,
    write_marker_if_absent,
    read_marker,
    rename,
)
from tablefeed.plans.joins import lookup_join

# Called after a batch is written and before it becomes visible. Raising aborts the commit.
PreCommitCheck = Callable[[], object]

ATTEMPTS_DIR = "_attempts"


@dataclass(frozen=True)
class LoadStore:
    """A write-once store of named batches (loads) under a directory. A partial load is never visible.

    With ``renames``, a load is a subdirectory renamed into place, which any Parquet reader can read.
    Object stores rename a directory file by file, so there the data stays where it was written and the load
    is committed by an atomic put of the marker ``<name>@``, which contains the attempt ID. The empty file
    ``<name>@<attempt>`` repeats the ID so listings need not read the markers. Readers support both layouts.
    """

    spark: SparkSession
    path: str
    renames: bool = True

    def publish(
        self,
        rows: DataFrame,
        name: str,
        check: PreCommitCheck | None = None,
        partition_by: Sequence[str] = (),
        is_temporary: bool = False,
    ) -> bool:
        """Publish rows as ``name``, which may include a subdirectory. If it exists, leave it unchanged and return False."""
        path = f"{self.path}/{name}"
        attempt_id = uuid.uuid4().hex
        if self.renames:
            created_paths = (
                [path] if publish_once(rows, path, check, partition_by) else []
            )
        elif self.find(name):
            created_paths = []
        else:
            _write_and_check(rows, self._attempt(attempt_id), check, partition_by)
            is_first_writer = (
                write_marker_if_absent(self.spark, f"{path}@", attempt_id, is_temporary)
                == attempt_id
            )
            created_paths = (
                [f"{path}@{attempt_id}", self._attempt(attempt_id)]
                if is_first_writer
                else []
            )
            if is_first_writer:
                create(self.spark, created_paths[0])
        for created_path in created_paths if is_temporary else ():
            mark_temporary(created_path)
        return bool(created_paths)

    def find(self, name: str) -> str | None:
        """Return a load's data directory, or None if the load does not exist."""
        path = f"{self.path}/{name}"
        if exists(self.spark, path):
            return path
        attempt_id = read_marker(self.spark, f"{path}@")
        return attempt_id and self._attempt(attempt_id)

    def listed(self, subdir: str | None = None) -> dict[str, str]:
        """Map the name of each load in ``subdir`` (the root by default) to its data directory, sorted by name."""
        prefix = f"{subdir}/" if subdir else ""
        load_dirs = {}
        for entry in list_names(self.spark, f"{self.path}/{prefix}"):
            name, is_marker, attempt_id = entry.partition("@")
            if not is_marker:
                load_dirs[name] = f"{self.path}/{prefix}{name}"
            else:
                load_dirs[name] = (
                    self._attempt(attempt_id) if attempt_id.isalnum() else None
                )
        return {
            name: load_dir
            for name in sorted(load_dirs)
            if (load_dir := load_dirs[name] or self.find(prefix + name))
        }

    def shelved(self, subdir: str) -> list[str]:
        """Return the paths to read to cover the loads in every child directory of ``subdir``."""
        if not exists(self.spark, f"{self.path}/{ATTEMPTS_DIR}"):
            return (
                [f"{self.path}/{subdir}"]
                if exists(self.spark, f"{self.path}/{subdir}")
                else []
            )
        child_dirs = list_names(self.spark, f"{self.path}/{subdir}")
        return [
            load_dir
            for child_dir in child_dirs
            for load_dir in self.listed(f"{subdir}/{child_dir}").values()
        ]

    def discard(self, name: str) -> None:
        """Delete a load if this run published it as temporary."""
        if load_dir := self.find(name):
            marker_path = f"{self.path}/{name}@"
            for path in (
                marker_path + load_dir.rpartition("/")[2],
                marker_path,
                load_dir,
            ):
                discard(self.spark, path)

    def _attempt(self, attempt_id: str) -> str:
        return f"{self.path}/{ATTEMPTS_DIR}/{attempt_id}"


def load(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``. Return an empty DataFrame if there are no paths."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back. Raise if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def publish_once(
    rows: DataFrame,
    path: str,
    check: PreCommitCheck | None = None,
    partition_by: Sequence[str] = (),
) -> bool:
    """Publish rows to ``path`` with an atomic rename. If the path exists, leave it unchanged and return False."""
    spark = rows.sparkSession
    if exists(spark, path):
        return False
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_path = f"{path.rpartition('/')[0]}/{staging_name}"
    _write_and_check(rows, staging_path, check, partition_by)
    if not rename(spark, staging_path, path) and not exists(spark, path):
        raise OSError(f"could not rename {staging_path} to {path}")
    # If another writer won the race, the staging directory either stayed in place or moved inside that writer's output.
    return not (exists(spark, staging_path) or exists(spark, f"{path}/{staging_name}"))


def read_with_file_positions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a directory and add ``file_no`` and ``position`` columns, numbered in file name order.

    Only the per-file row counts go through a single partition.
    """
    df = load(spark, [path], schema).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    file_name_window = Window.orderBy("file_name")
    file_offsets_df = (
        df.groupBy("file_name")
        .count()
        .select(
            "file_name",
            (F.row_number().over(file_name_window) - 1).alias("file_no"),
            (F.sum("count").over(file_name_window) - F.col("count")).alias("_first"),
        )
    )
    return (
        lookup_join(df, file_offsets_df, ["file_name"], "row_index")
        .withColumn("position", F.col("_first") + F.col("row_index"))
        .drop("file_name", "row_index", "_first")
    )


def _write_and_check(
    rows: DataFrame,
    path: str,
    check: PreCommitCheck | None,
    partition_by: Sequence[str],
) -> None:
    rows.write.partitionBy(*partition_by).parquet(path)
    if check:
        check()
