"""Daily count forecasts per entity from its recent history.

Each entity's daily rate is its mean count over the last ``window`` days before the cutoff,
scaled by the recent trend of the whole series (the last window's total over the window
before it). Daily counts of one station are small and Poisson-like, so the forecast is the
median of a Poisson distribution with that rate, which minimises the expected absolute
error: 0 below a rate of ln 2, otherwise about ``rate + 1/3 - 0.02/rate``.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_median(rate: Column) -> Column:
    """Approximate median of a Poisson distribution with mean ``rate``."""
    return F.when(rate < F.lit(math.log(2.0)), F.lit(0.0)).otherwise(
        F.floor(rate + F.lit(1.0 / 3.0) - F.lit(0.02) / rate).cast("double"))


def daily_forecast(events: DataFrame, entity: str, ts: str, cutoff: str, last_day: str,
                   window: int = 28, trend_bounds: tuple[float, float] = (0.25, 2.0)) -> DataFrame:
    """Forecast ``(entity, day, predicted)`` for every entity seen before ``cutoff`` and every
    day from ``cutoff`` to ``last_day``, trained only on events before ``cutoff``."""
    cut = dt.date.fromisoformat(cutoff)
    lo1, lo2 = cut - dt.timedelta(days=window), cut - dt.timedelta(days=2 * window)
    hist = events.where(F.col(ts) < F.lit(cutoff).cast("timestamp_ntz")).select(
        F.col(entity).alias("entity"), F.to_date(ts).alias("day"))
    recent = F.col("day") >= F.lit(lo1.isoformat()).cast("date")
    before = (F.col("day") >= F.lit(lo2.isoformat()).cast("date")) & ~recent
    per_entity = hist.groupBy("entity").agg(
        F.sum(recent.cast("bigint")).alias("recent"), F.sum(before.cast("bigint")).alias("before"))
    totals = per_entity.agg(F.sum("recent").alias("r"), F.sum("before").alias("b")).first()
    trend = 1.0
    if totals["b"]:
        trend = min(max((totals["r"] or 0) / totals["b"], trend_bounds[0]), trend_bounds[1])
    rate = F.col("recent") / F.lit(float(window)) * F.lit(trend)
    days = F.sequence(F.lit(cutoff).cast("date"), F.lit(last_day).cast("date"))
    return per_entity.select(
        "entity", F.explode(days).alias("day"), poisson_median(rate).alias("predicted"))
