"""Column expressions: exact rounding, calendar flags, ages, SQL text, time buckets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmart.functions import (in_buckets, is_weekend, normalize_sql_text, register_functions,
                                 rider_age, trunc_ntz)
from sparkmart.functions.stats import mean_half_up


def test_mean_half_up_rounds_once_and_exactly(spark):
    rows = [(10495, 1000), (10494, 1000), (2, 3), (1, 8), (-10495, 1000), (0, 5), (5, 0)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("10.50"), Decimal("10.49"), Decimal("0.67"), Decimal("0.13"),
                   Decimal("-10.50"), Decimal("0.00"), None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=30))
def test_mean_half_up_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.agg(mean_half_up(F.sum("v"), F.count("v"))).first()[0]
    want = (Decimal(sum(values)) / Decimal(len(values))).quantize(Decimal("0.01"),
                                                                  rounding="ROUND_HALF_UP")
    assert got == want


def test_weekend_flag_never_null(spark):
    days = [dt.datetime(2018, 6, d, 12) for d in range(4, 11)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    flags = [r[0] for r in df.select(is_weekend("ts")).collect()]
    # 2018-06-04 is a Monday: Saturday 9th and Sunday 10th are the weekend.
    assert flags == [False, False, False, False, False, True, True, False]


def test_rider_age_with_fixed_clock(spark):
    df = spark.createDataFrame([(1990,), (None,), (1885,)], "b long")
    got = [r[0] for r in df.select(rider_age("b", "2027-01-10 00:00:00")).collect()]
    assert got == [37, None, 142]


def test_registered_sql_functions(spark):
    register_functions(spark)
    row = spark.sql("SELECT weekend_ride(TIMESTAMP_NTZ'2018-06-09 10:00:00') AS w, "
                    "weekend_ride(CAST(NULL AS TIMESTAMP_NTZ)) AS n, rider_age(2000) AS a").first()
    assert row["w"] is True and row["n"] is False
    assert row["a"] == dt.date.today().year - 2000


def test_normalize_sql_text_ignores_case_spacing_and_semicolons(spark):
    texts = ["SELECT  *\n FROM trips ;", "select * from trips", " Select * FROM   trips;;",
             "select * from trips -- note"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_sql_text("t")).collect()]
    assert got[:3] == ["select * from trips"] * 3
    assert got[3] == "select * from trips -- note"


def test_in_buckets_keeps_whole_last_day_and_month(spark):
    ts = [dt.datetime(2018, 6, 8, 23, 59, 59), dt.datetime(2018, 6, 10, 23, 59, 59, 999000),
          dt.datetime(2018, 6, 11, 0, 0), dt.datetime(2018, 6, 9, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    kept = df.where(in_buckets("ts", "day", "2018-06-09", "2018-06-10")).count()
    assert kept == 2
    assert df.where(in_buckets("ts", "month", "2018-06-01")).count() == 4


def test_trunc_ntz_is_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 3, 11, 2, 30),)], "ts timestamp_ntz")
    row = df.select(trunc_ntz("month", "ts").alias("m"), trunc_ntz("day", "ts").alias("d"),
                    trunc_ntz("hour", "ts").alias("h")).first()
    assert row["m"] == dt.datetime(2018, 3, 1)
    assert row["d"] == dt.datetime(2018, 3, 11)
    assert row["h"] == dt.datetime(2018, 3, 11, 2)
    assert dict(df.select(trunc_ntz("month", "ts").alias("m")).dtypes)["m"] == "timestamp_ntz"
