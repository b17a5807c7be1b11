"""Streaming pipelines: batches, idle runs, reset, restarts after a failure, late rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.operators.history import insert_rows
from sparkmart.schemas import TRIPS_SCHEMA
from sparkmart.sources.tables import append
from sparkmart.streaming.departures import DepartureWindows
from sparkmart.streaming.facts import MonthlyFactRefresh, monthly_totals


def _month(spark, month, n, first_id, commit):
    rows = [(100 + i, dt.datetime(2018, month, 1 + i % 27, 8), None, 1, "S", 40.7, -74.0, None,
             None, None, None, 10000, None, "Subscriber", None, 1) for i in range(n)]
    return insert_rows(spark.createDataFrame(rows, TRIPS_SCHEMA), first_id, commit,
                       dt.datetime(2018, month + 1, 2, 2))


def _facts(p):
    return {r["month"].month: (r["number_of_rides"], r["total_duration"])
            for r in monthly_totals(p.fact_rows()).collect()}


def test_batches_idle_run_reset_and_continue(spark, scratch):
    log = f"{scratch}/log"
    p = MonthlyFactRefresh(spark, [log], f"{scratch}/refresh")
    append(_month(spark, 4, 5, 1, 1), log)
    p.run_until_caught_up()
    append(_month(spark, 5, 4, 100, 2), log)
    p.run_until_caught_up()
    p.run_until_caught_up()
    assert _facts(p) == {4: (5, sum(100 + i for i in range(5))),
                         5: (4, sum(100 + i for i in range(4)))}
    ledger = p.ledger_rows()
    assert ledger.where("step = 'aggregate'").count() == 2
    assert ledger.where("step = 'aggregate'").agg(F.sum("rows_in")).first()[0] == 9
    assert ledger.agg(F.max("last_commit_id")).first()[0] == 2
    months = [r[0].month for r in p.log_rows().orderBy("inserted_date").collect()]
    assert months == [4, 5]
    p.reset()
    assert p.fact_rows().count() == 0
    append(_month(spark, 6, 3, 200, 3), log)
    p.run_until_caught_up()
    assert _facts(p) == {6: (3, 303)}
    append(_month(spark, 6, 2, 300, 4), log)
    p.run_until_caught_up()
    assert p.fact_rows().count() == 2


def test_a_batch_reads_no_more_after_many_others(spark, scratch, monkeypatch):
    p = MonthlyFactRefresh(spark, [], f"{scratch}/refresh")
    asked = []
    committed = p.batches.committed
    monkeypatch.setattr(p.batches, "committed", lambda batches=None: asked.append(batches) or committed(batches))
    for n in range(12):
        del asked[:]
        p.apply_batch(_month(spark, 1 + n % 6, 2, 10 * n, n), n)
        assert None not in asked and {b for some in asked for b in some} <= {n - 1, n}
    months = [r[0].month for r in p.log_rows().orderBy("inserted_date").collect()]
    assert months == [1, 2, 3, 4, 5] + [6] * 7
    totals = p.totals().first()
    assert (totals["last_commit_id"], totals["number_of_rides"], totals["total_duration"]) == (11, 24, 12 * 201)
    p.reset()
    assert tuple(p.totals().first()) == (11, None, None, None)
    p.apply_batch(_month(spark, 2, 1, 500, 12).unionByName(_month(spark, 3, 2, 20, 2)), 12)
    assert p.log_rows().first()["max_loaded_month"].month == 2  # the copies of commit 2 do not count
    assert tuple(p.totals().first())[2:] == (1, 100)


def test_copies_in_a_later_batch_count_once(spark, scratch):
    log = f"{scratch}/log"
    p = MonthlyFactRefresh(spark, [log], f"{scratch}/refresh")
    batch = _month(spark, 7, 4, 1, 5)
    append(batch, log)
    p.run_until_caught_up()
    append(batch.where("_row_id <= 2"), log)
    p.run_until_caught_up()
    assert _facts(p) == {7: (4, 100 + 101 + 102 + 103)}


def test_restart_after_a_failed_batch_applies_it_once(spark, scratch):
    log = f"{scratch}/log"
    p = MonthlyFactRefresh(spark, [log], f"{scratch}/refresh")
    append(_month(spark, 4, 5, 1, 1), log)
    real = p.apply_batch

    def crash_after_facts(batch, batch_id):
        real(batch, batch_id)
        raise RuntimeError("executor lost")

    p.apply_batch = crash_after_facts
    with pytest.raises(Exception):
        p.run_until_caught_up()
    p.apply_batch = real
    p.run_until_caught_up()
    assert _facts(p) == {4: (5, sum(100 + i for i in range(5)))}
    assert p.ledger_rows().where("step = 'aggregate'").count() == 1


def test_window_counts_include_late_files_and_survive_restart(spark, scratch):
    src = f"{scratch}/trips"
    rows = [(60, dt.datetime(2018, 1, 1, 8, m), None, s, "S", 0.0, 0.0, None, None, None, None,
             1, None, None, None, 1) for m, s in [(0, 1), (14, 1), (15, 1), (20, 2)]]
    spark.createDataFrame(rows[:2], TRIPS_SCHEMA).write.mode("append").parquet(src)
    w = DepartureWindows(spark, src, f"{scratch}/windows")
    w.run_until_caught_up()
    spark.createDataFrame(rows[2:] + rows[:1], TRIPS_SCHEMA).write.mode("append").parquet(src)
    w.run_until_caught_up()
    w.run_until_caught_up()
    got = {(r[0], r[1].minute): r[3] for r in w.counts().collect()}
    assert got == {(1, 0): 3, (1, 15): 1, (2, 15): 1}


def test_idle_processing_time_triggers_make_no_batch(spark, scratch):
    import time

    log = f"{scratch}/log"
    append(_month(spark, 4, 3, 1, 1), log)
    p = MonthlyFactRefresh(spark, [log], f"{scratch}/refresh")
    q = p.start({"processingTime": "1 second"})
    try:
        q.processAllAvailable()
        time.sleep(4)
        q.processAllAvailable()
    finally:
        q.stop()
    assert p.ledger_rows().where("step = 'aggregate'").count() == 1
    assert p.fact_rows().count() == 1


def test_failure_between_fact_and_log_writes_leaves_no_duplicates(spark, scratch):
    log = f"{scratch}/log"
    p = MonthlyFactRefresh(spark, [log], f"{scratch}/refresh")
    append(_month(spark, 4, 5, 1, 1), log)
    real_write = p.batches.write

    def fail_on_log(df, table, batch_id, attempt):
        if table == p.load_log:
            raise RuntimeError("executor lost while writing the load log")
        return real_write(df, table, batch_id, attempt)

    p.batches.write = fail_on_log
    with pytest.raises(Exception):
        p.run_until_caught_up()
    assert p.fact_rows().count() == 0
    p.batches.write = real_write
    p.run_until_caught_up()
    assert _facts(p) == {4: (5, sum(100 + i for i in range(5)))}
    assert p.log_rows().count() == 1
    assert p.ledger_rows().where("step = 'aggregate'").count() == 1


def test_has_data_false_true_false_around_one_consumption(spark, scratch):
    from sparkmart.operators.changes import has_data, pending
    from sparkmart.plans.changes import Consumer

    log_path = f"{scratch}/log"
    append(_month(spark, 4, 3, 1, 1), log_path)
    consumer = Consumer(spark, f"{scratch}/consumer")
    log = spark.read.parquet(log_path)
    assert has_data(log, 1).first()["has_data"] is False
    append(_month(spark, 5, 2, 10, 2), log_path)
    log = spark.read.parquet(log_path)
    offset = consumer.offset(1)
    assert has_data(log, offset).first()["has_data"] is True
    assert pending(log, offset).count() == 2
    assert pending(log, offset).count() == 2
    facts = consumer.consume(log, 1).collect()
    assert [(r["month"].month, r["number_of_rides"]) for r in facts] == [(5, 2)]
    assert has_data(log, consumer.offset(1)).first()["has_data"] is False
    assert consumer.consume(log, 1).count() == 0


def test_window_counts_after_a_crash_before_commit(spark, scratch):
    src = f"{scratch}/trips"
    rows = [(60, dt.datetime(2018, 1, 1, 8, m), None, 1, "S", 0.0, 0.0, None, None, None, None,
             1, None, None, None, 1) for m in (1, 2, 16)]
    spark.createDataFrame(rows, TRIPS_SCHEMA).write.parquet(src)
    w = DepartureWindows(spark, src, f"{scratch}/windows")
    real_commit = w.batches.commit

    def crash(batch_id, attempt):
        raise RuntimeError("executor lost before the commit marker")

    w.batches.commit = crash
    with pytest.raises(Exception):
        w.run_until_caught_up()
    assert w.counts().count() == 0
    w.batches.commit = real_commit
    w.run_until_caught_up()
    w.run_until_caught_up()
    got = {r[1].minute: r[3] for r in w.counts().collect()}
    assert got == {0: 2, 15: 1}
