"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.session import read_table


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips table."""
    return read_table(spark, data_dir, "trips")


def busiest_station(trips_df: DataFrame, column: str = "start_station_id"):
    """The station id with the most rows (ties to the least id), as a Python value.

    A single aggregate: partial counts map-side, then the top row of the small result.
    """
    row = (trips_df.groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).first())
    return None if row is None else row[0]
