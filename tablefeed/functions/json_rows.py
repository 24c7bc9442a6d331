"""Lossless serialization of rows to and from JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's default formats truncate timestamps to milliseconds and convert them to the session time zone.
_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def encode_row(row: Column) -> Column:
    """Serialize a struct to a single-line JSON object, omitting null fields."""
    return F.to_json(row, {**_FORMATS, "ignoreNullFields": "true"})


def decode_row(message: Column, schema: StructType) -> Column:
    """Deserialize a message produced by :func:`encode_row`. A schema mismatch fails the job."""
    return F.from_json(message, schema, {**_FORMATS, "mode": "FAILFAST"})
