"""File utilities for any Hadoop-compatible file system.

These helpers never overwrite, and a process can only delete paths that it created.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from itertools import count, takewhile
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Temporary files and directories created by this process.
_temporary: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _locate(spark, path)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, target: str) -> bool:
    """Rename a path and return whether it succeeded."""
    fs, hadoop_path = _locate(spark, path)
    return fs.rename(hadoop_path, _locate(spark, target)[1])


def create(spark: SparkSession, path: str, content: Callable[[], str] = str) -> bool:
    """Create a file if absent. Only one concurrent writer succeeds; object stores enforce this on close."""
    fs, hadoop_path = _locate(spark, path)
    try:
        if fs.getUri().getScheme() == "file":
            # Hadoop's check-then-create is not atomic for local files, so two racing writers could both succeed.
            local_path = Path(fs.makeQualified(hadoop_path).toUri().getPath())
            local_path.parent.mkdir(parents=True, exist_ok=True)
            stream = local_path.open("xb")
        else:
            stream = fs.create(hadoop_path, False)
        with closing(stream):
            stream.write(content().encode())
    except (FileExistsError, Py4JJavaError):
        if not fs.exists(hadoop_path):
            raise
        return False
    return True


def write_marker_if_absent(
    spark: SparkSession, path: str, line: str, is_temporary: bool = False
) -> str:
    """Write a single-line marker file unless one exists, and return the stored line.

    This is an atomic put-if-absent on every file system. Where partial writes are visible, a crash can leave a file
    with no trailing newline. The next writer then adds a version, reusing any line that has since been completed.
    """
    while (stored_line := read_marker(spark, path)) is None:
        versions = _list_versions(spark, path)

        def build_content() -> str:
            return (
                next(
                    filter(
                        None,
                        (
                            _read_complete_line(spark, version)
                            for version in reversed(versions)
                        ),
                    ),
                    line,
                )
                + "\n"
            )

        if (
            create(spark, _version_path(path, len(versions)), build_content)
            and is_temporary
        ):
            mark_temporary(_version_path(path, len(versions)))
    return stored_line


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the line stored by :func:`write_marker_if_absent`, or None if there is none."""
    versions = _list_versions(spark, path)
    return _read_complete_line(spark, versions[-1]) if versions else None


def mark_temporary(path: str) -> None:
    """Register a path that the caller just created as temporary, so that :func:`discard` can delete it."""
    _temporary.add(path)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a temporary path created by this process. For any other path, do nothing and return False."""
    if path not in _temporary:
        return False
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
    _temporary.discard(path)
    return True


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return list(
        takewhile(
            lambda version: exists(spark, version),
            (_version_path(path, number) for number in count()),
        )
    )


def _version_path(path: str, version_number: int) -> str:
    return f"{path}.{version_number}" if version_number else path


def _read_complete_line(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return content[:-1].decode() if content.endswith(b"\n") else None


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
