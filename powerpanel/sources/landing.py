"""Landed report files as a binary-file listing (path, modificationTime, length, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_landing_tree(spark: SparkSession, root: str, names: str = "*", since: str | None = None) -> DataFrame:
    """Scan a landing tree recursively as binary files.

    ``names`` (for example ``*.xls``) and ``since``, a UTC time such as
    2025-06-01T00:00:00 that files landed after, filter the listing before any
    content is read.
    """
    reader = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=names)
    if since:
        reader = reader.options(modifiedAfter=since, timeZone="UTC")
    return reader.load(root).select("path", "modificationTime", "length", "content")
