"""Listing the files under a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """Files under ``path`` as rows of path, size and modification time.

    Uses the binary-file source with only metadata columns selected, so file contents are
    never read; the listing itself runs as a distributed job for large folders.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("path").alias("file_path"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"))
