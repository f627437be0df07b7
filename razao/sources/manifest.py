"""The manifest of received statement files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED_FORMATS = ("csv", "xlsx", "xls", "pdf", "ofx")
TEXT_FORMATS = ("csv", "txt")
SHEET_FORMATS = ("xlsx", "xls")


def file_format(path: Column | str) -> Column:
    """The path's extension after the last dot, lower-cased ('' when none)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(F.regexp_extract(p, r"\.([^./\\]*)$", 1))


def with_format(statement_files: DataFrame) -> DataFrame:
    return statement_files.withColumn("format", file_format("path"))


def files_of(statement_files: DataFrame, formats) -> DataFrame:
    """Manifest rows whose extension is one of ``formats``."""
    return with_format(statement_files).where(F.col("format").isin(*formats))
