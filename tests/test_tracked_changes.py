"""Row periods, repeated extracts and live facts keep their laws however the log arrives."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sparkmart.operators.history import apply_changes, changed_between, row_periods, state_at
from sparkmart.operators.periods import PERIOD_COLUMNS, RowPeriods
from sparkmart.plans.governance import ShareFeed
from sparkmart.plans.history import repair_station_names
from sparkmart.schemas import CHANGE_SCHEMA
from sparkmart.streaming.live_facts import LiveMonthlyFacts, signed_changes

START = dt.datetime(2018, 1, 1)


def at(commit: int) -> dt.datetime:
    return START + dt.timedelta(days=commit)


@pytest.fixture(scope="module")
def changes() -> list[tuple]:
    """A made-up log of 12 commits: inserts, corrections that may change the month, deletes, rows
    that come back, and exact copies."""
    rng, present, log = random.Random(6), {}, []
    for commit in range(1, 13):
        for row in rng.sample(range(40), 15):
            update = row in present and rng.random() < 0.6
            if row in present:
                log.append((*present.pop(row), row, commit, at(commit), "DELETE", update))
                if not update:
                    continue
            image = (rng.randrange(60, 900), dt.datetime(2018, rng.randrange(1, 4), 5), None, rng.randrange(3), None,
                     0.0, 0.0, None, None, None, None, 7, None, None, None, 0)
            present[row] = image
            log.append((*image, row, commit, at(commit), "INSERT", update))
    return log + log[::9]


@pytest.fixture(scope="module")
def log(spark, changes):
    return spark.createDataFrame(changes, CHANGE_SCHEMA).cache()


def same(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_periods_added_commit_by_commit_equal_the_whole(spark, log, scratch):
    table = RowPeriods(spark, scratch)
    for first, last in ((1, 1), (2, 3), (4, 4), (5, 11), (1, 12), (1, 12)):
        table.add(log.where(F.col("_commit_id").between(first, last)))
    assert same(table.rows(), row_periods(log).select(*PERIOD_COLUMNS))
    for commit in (0, 1, 5, 12):
        assert same(table.as_of(at(commit)), state_at(log, at(commit)))


def test_reads_as_of_a_time_push_their_filter(spark, log, scratch):
    table = RowPeriods(spark, scratch)
    table.add(log.where("_commit_id < 12"))
    table.add(log)
    plan = table.as_of(at(5))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "valid_from" in line]
    assert len(scans) >= 2 and all("LessThanOrEqual(valid_from" in s and "valid_to" in s for s in scans)


def test_an_addition_that_fails_leaves_nothing(spark, log, scratch, monkeypatch):
    table = RowPeriods(spark, scratch)
    table.add(log.where("_commit_id < 6"))
    before = table.rows().count()
    with monkeypatch.context() as m:
        m.setattr(table.batches, "commit", lambda *a: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            table.add(log)
    assert table.rows().count() == before
    table.add(log)
    assert same(table.rows(), row_periods(log).select(*PERIOD_COLUMNS))


def test_extracts_in_order_give_the_shared_table(spark, log, scratch):
    feed = ShareFeed(spark, scratch)
    copy = state_at(log, at(2))
    for commit in (4, 4, 9, 20):
        extract = feed.extract(log, at(commit), since=at(2))
        copy = apply_changes(copy, extract)
        assert same(copy, state_at(log, at(commit)))
    assert feed.extract(log, at(30)).isEmpty()
    assert feed.served_until() == at(30).isoformat(sep=" ")


def test_rows_changed_back_are_not_sent(spark, log):
    first = log.where("_action = 'INSERT'").limit(1)
    back = first.withColumn("_commit_id", F.lit(101).cast("long")).withColumn("_commit_ts", F.lit(at(101)).cast("timestamp_ntz"))
    gone = back.withColumn("_commit_id", F.lit(100).cast("long")).withColumn("_action", F.lit("DELETE")).withColumn(
        "_commit_ts", F.lit(at(100)).cast("timestamp_ntz"))
    whole = first.unionByName(gone).unionByName(back)
    assert changed_between(whole, at(50), at(200)).isEmpty()
    assert [r["change"] for r in changed_between(whole, at(50), at(100)).collect()] == ["DELETE"]


def test_live_facts_do_not_depend_on_order_or_batches(spark, log, changes, scratch):
    live = LiveMonthlyFacts(spark, f"{scratch}/log", f"{scratch}/live")
    rng = random.Random(1)
    mixed = rng.sample(changes, len(changes))
    for part in (mixed[:60], mixed[60:70], mixed[:30], mixed[70:]):
        spark.createDataFrame(part, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        live.run_until_caught_up()
    now = {}
    for r in state_at(log).collect():
        rides, duration = now.get(r["starttime"].replace(day=1), (0, 0))
        now[r["starttime"].replace(day=1)] = (rides + 1, duration + r["tripduration"])
    assert {r["month"]: (r["number_of_rides"], r["total_duration"]) for r in live.facts().collect()} == now


def test_live_facts_call_no_function_for_each_row(spark):
    rows = [(1, 2, 24200, 1, 60), (1, 2, 24200, 1, 60), (1, 5, 24201, 1, 70), (2, 3, 24201, 1, 5), (2, 4, 0, 0, 0)]
    changes = spark.createDataFrame(rows, "_row_id long, place long, month long, rides long, duration long")
    signed = signed_changes(changes)
    assert [tuple(r) for r in signed.collect()] == [(24201, 1, 70)]
    assert "Pandas" not in signed._jdf.queryExecution().toString()


def test_live_facts_after_a_failed_batch(spark, log, scratch):
    log.coalesce(1).write.parquet(f"{scratch}/log")
    live = LiveMonthlyFacts(spark, f"{scratch}/log", f"{scratch}/live")
    whole = live.batches.commit
    live.batches.commit = lambda *a: (_ for _ in ()).throw(OSError("made up for the test"))
    with pytest.raises(Exception):
        live.run_until_caught_up()
    assert live.facts().isEmpty()
    live.batches.commit = whole
    live.run_until_caught_up()
    assert live.facts().agg(F.sum("number_of_rides")).first()[0] == state_at(log).count()


def test_all_renamed_stations_are_repaired_in_one_commit(spark, tmp_path):
    """A made-up log of stations renamed at different times, some twice, with later loads that bring
    the temporary names again, against a replay of the log."""
    rng, table, log = random.Random(3), {}, []

    def image(station: int, name: str | None) -> tuple:
        return (60, dt.datetime(2018, 1, 5), None, station, name, 0.0, 0.0, None, None, None, None, 7, None, None, None, 0)

    called, first, written, states = {s: f"Station {s}" for s in range(6)}, {}, set(), {}
    for commit in range(1, 11):
        states[commit] = dict(table)
        if commit % 2:  # a load
            for row in range(commit * 100, commit * 100 + 30):
                station = rng.randrange(6)
                name = rng.choice([called[station]] * 4 + [called[station].upper(), None])
                table[row] = image(station, name)
                log.append((*table[row], row, commit, at(commit), "INSERT", False))
            continue
        for station in rng.sample(range(5), 2):  # station 5 is never renamed
            called[station] = f"Station {station} TMP {commit}"
            for row in [r for r, t in table.items() if t[3] == station]:
                log.append((*table[row], row, commit, at(commit), "DELETE", True))
                table[row] = image(station, called[station])
                log.append((*table[row], row, commit, at(commit), "INSERT", True))
                first.setdefault(station, commit)
                written.add((station, called[station]))
    want = {}
    for row, t in table.items():
        name = t[4]
        if (t[3], name) in written:
            names = [o[4] for o in states[first[t[3]]].values() if o[3] == t[3] and o[4]]
            name = min(set(names), key=lambda n: (-names.count(n), n))
        want[row] = (t[3], name)
    spark.createDataFrame(log + log[::7], CHANGE_SCHEMA).write.parquet(f"{tmp_path}/trip_changes.parquet")
    found = repair_station_names(spark, str(tmp_path)).collect()
    assert {r["_row_id"]: (r["start_station_id"], r["start_station_name"]) for r in found} == want
    assert len(found) == len(want)
