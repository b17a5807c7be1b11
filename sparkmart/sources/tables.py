"""Materialising query results as Parquet tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def save(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` and return its folder.

    ``CREATE OR REPLACE`` without deleting anything: each save writes
    ``<path>/version=<increasing id>``, and ``read_saved`` returns the newest complete one.
    Older versions stay until their owner removes them.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out = f"{path}/version={version}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(out)
    return out


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version saved at ``path`` (one listing, no data read)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if (status.isDirectory() and name.startswith("version=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            done.append(name)
    return f"{path}/{max(done)}" if done else None


def read_saved(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table saved at ``path``."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no saved table at {path}")
    return spark.read.parquet(folder)


def append(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Append ``df`` to the table at ``path``, by position into ``schema`` when given.

    Duplicates are kept, as ``INSERT INTO ... SELECT`` keeps them.
    """
    if schema is not None:
        df = conform(df, schema, by_name=False)
    df.write.mode("append").parquet(path)


def conform(df: DataFrame, schema: T.StructType, by_name: bool = True,
            strict: bool = True) -> DataFrame:
    """Cast ``df`` into ``schema``.

    ``by_name`` matches columns case-insensitively by name (a missing column becomes NULL);
    otherwise columns are taken by position. ``strict`` raises on a value that does not
    convert; otherwise such a value becomes NULL.
    """
    cast = (lambda c, t: c.cast(t)) if strict else (lambda c, t: c.try_cast(t))
    cols: list[Column] = []
    if by_name:
        lower = {c.lower(): c for c in df.columns}
        for f in schema.fields:
            src = lower.get(f.name.lower())
            value = F.col(f"`{src}`") if src is not None else F.lit(None)
            cols.append(cast(value, f.dataType).alias(f.name))
    else:
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
        for src, f in zip(df.columns, schema.fields):
            cols.append(cast(F.col(f"`{src}`"), f.dataType).alias(f.name))
    return df.select(*cols)


def empty_like(df: DataFrame) -> DataFrame:
    """An empty table with the schema of ``df`` (``CREATE TABLE ... LIKE``)."""
    return df.limit(0)
