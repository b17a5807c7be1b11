"""Parquet export, import by field name, and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkmart.sources.tables import conform


def unload(df: DataFrame, path: str, upper_case: bool = True) -> None:
    """Write ``df`` to a Parquet folder; column names are stored upper-cased if asked."""
    out = df.toDF(*[c.upper() for c in df.columns]) if upper_case else df
    out.write.mode("errorifexists").parquet(path)


def load_parquet(spark: SparkSession, path: str, schema: T.StructType,
                 strict: bool = True) -> DataFrame:
    """Read Parquet files into ``schema`` by field name, ignoring case.

    Footers are merged across files, so a field present in only some files is still found;
    a declared column with no field becomes NULL and extra fields are ignored.
    """
    raw = spark.read.option("mergeSchema", "true").parquet(path)
    return conform(raw, schema, by_name=True, strict=strict)


def infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """The merged column layout of a Parquet folder: position, name, type and nullability.

    Footers are read and merged by a Spark job; only the resulting schema (one row per
    column) is returned.
    """
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, type string, nullable boolean")
