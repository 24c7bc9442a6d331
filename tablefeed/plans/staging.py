"""Checkpoint intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablefeed.files import discard, mark_temporary

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because its machines do not share their temporary folders.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablefeed-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    paths = _scratch_folders.get()
    if paths is not None:
        paths.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        mark_temporary(paths[-1])
    return checkpointed


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints this thread creates in the block on exit, without waiting for garbage collection."""
    paths: list[str] = []
    token = _scratch_folders.set(paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in paths:
            discard(spark, path)


def checkpoint_with_totals(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``rows`` and collect integer aggregates in the same pass. Aggregates over no rows are 0."""
    observation = Observation()
    checkpointed = pin(
        rows.observe(
            observation,
            *(F.coalesce(expr, F.lit(0)).alias(name) for name, expr in metrics.items()),
        )
    )
    return checkpointed, observation.get


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
