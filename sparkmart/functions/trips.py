"""Rider and calendar expressions for trips, also callable by name from SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.time import ntz


def rider_age(birth_year: Column | str, now=None) -> Column:
    """Year of ``now`` minus the birth year; NULL stays NULL. ``now`` defaults to the clock."""
    by = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    clock = F.localtimestamp() if now is None else ntz(now)
    return (F.year(clock).cast("bigint") - by).cast("bigint")


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday, false on other days and for NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


# SQL bodies of the functions registered by ``register_functions``.
RIDER_AGE_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION rider_age(birth_year BIGINT) RETURNS BIGINT "
    "RETURN CAST(year(localtimestamp()) AS BIGINT) - birth_year")
WEEKEND_RIDE_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION weekend_ride(ts TIMESTAMP_NTZ) RETURNS BOOLEAN "
    "RETURN coalesce(dayofweek(ts) IN (1, 7), false)")


def register_functions(spark: SparkSession) -> list[str]:
    """Register ``rider_age(birth_year)`` and ``weekend_ride(ts)`` as SQL functions.

    They are SQL-bodied temporary functions, so Catalyst inlines them into the plan and no
    Python runs per row.
    """
    spark.sql(RIDER_AGE_SQL)
    spark.sql(WEEKEND_RIDE_SQL)
    return ["rider_age", "weekend_ride"]
