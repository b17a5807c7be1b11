"""Table history over an append-only change log.

The tracked table is stored as its change log: the payload columns plus ``_row_id``,
``_commit_id``, ``_commit_ts``, ``_action`` (``INSERT``/``DELETE``) and ``_is_update``. An update
is a ``DELETE`` of the old image and an ``INSERT`` of the new one in the same commit. Any past
state is a grouped aggregate over the log, so reading as of a time costs one shuffle on
``_row_id`` with map-side partial aggregation, and no row is ever rewritten in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.time import ntz
from sparkmart.schemas import CHANGE_COLUMNS, TRIP_COLUMNS

CHANGE_KEY = ["_row_id", "_commit_id", "_action"]


def state_at(log: DataFrame, ts=None, payload: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Rows of the tracked table as they stood at ``ts`` (``None``: after the last commit).

    Per ``_row_id``, the last change with ``_commit_ts <= ts`` decides, ordering by commit id
    and, within a commit, ``DELETE`` before ``INSERT``; the row is present if that change is an
    ``INSERT``. Identical log rows give identical winners, so copies need no separate pass.
    """
    rows = log if ts is None else log.where(F.col("_commit_ts") <= ntz(ts))
    order = F.col("_commit_id") * 2 + (F.col("_action") == "INSERT").cast("bigint")
    last = rows.groupBy("_row_id").agg(
        F.max_by(F.struct(F.col("_action").alias("__action"), *payload), order).alias("w"))
    return (last.where(F.col("w.__action") == "INSERT")
            .select("_row_id", *[F.col(f"w.{c}").alias(c) for c in payload]))


def last_changes(log: DataFrame, payload: Sequence[str] = CHANGE_COLUMNS) -> DataFrame:
    """The last change of each ``_row_id``, deletions included, in the order of ``state_at``."""
    order = F.col("_commit_id") * 2 + (F.col("_action") == "INSERT").cast("bigint")
    last = log.groupBy(F.col("_row_id").alias("__row")).agg(F.max_by(F.struct(*payload), order).alias("w"))
    return last.select("w.*")


def row_periods(log: DataFrame, payload: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Every version of each row with the time it was valid: from its ``INSERT`` (``valid_from``) to
    the first later change of the row (``valid_to``, NULL while there is none).

    Versions replaced in the instant they were written are left out. ``_commit_id`` is kept, so
    that later changes can be put in order behind a version.
    """
    order = F.col("_commit_id") * 2 + (F.col("_action") == "INSERT").cast("bigint")
    later = Window.partitionBy("_row_id").orderBy("__order").rowsBetween(1, Window.unboundedFollowing)
    changes = log.dropDuplicates(CHANGE_KEY).withColumn("__order", order)
    return (changes.withColumn("valid_to", F.min("_commit_ts").over(later))
            .where((F.col("_action") == "INSERT")
                   & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_commit_ts"))))
            .select("_row_id", *payload, F.col("_commit_ts").alias("valid_from"), "valid_to", "_commit_id"))


def valid_at(periods: DataFrame, ts) -> DataFrame:
    """The versions valid at ``ts``: a range filter on the raw columns, pushed to the scan."""
    return periods.where((F.col("valid_from") <= ntz(ts))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > ntz(ts))))


def changed_between(log: DataFrame, since, until, payload: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """What turns the table as it stood at ``since`` into the one at ``until``: ``_row_id``,
    ``change`` (``INSERT``, ``UPDATE`` or ``DELETE``) and the new values, NULL for a ``DELETE``.

    Only rows with a change in between can differ, so only their history is aggregated. A row
    changed and changed back gives nothing.
    """
    upto = log.where(F.col("_commit_ts") <= ntz(until))
    touched = upto.where(F.col("_commit_ts") > ntz(since)).select("_row_id").distinct()
    order = F.col("_commit_id") * 2 + (F.col("_action") == "INSERT").cast("bigint")
    image = F.struct(F.col("_action").alias("__action"), *payload)
    both = upto.join(touched, "_row_id", "left_semi").groupBy("_row_id").agg(
        F.max_by(image, F.when(F.col("_commit_ts") <= ntz(since), order)).alias("__old"),
        F.max_by(image, order).alias("__new"))
    was, now = (F.coalesce(F.col(f"{w}.__action") == "INSERT", F.lit(False)) for w in ("__old", "__new"))
    change = (F.when(now & ~was, "INSERT").when(was & ~now, "DELETE")
              .when(now & ~F.col("__old").eqNullSafe(F.col("__new")), "UPDATE"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("_row_id", "change", *[F.when(now, F.col(f"__new.{c}")).alias(c) for c in payload]))


def apply_changes(table: DataFrame, changes: DataFrame, payload: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """A copy of the table brought up to date with the changes of ``changed_between``."""
    kept = table.join(changes.select("_row_id"), "_row_id", "left_anti")
    new = changes.where(F.col("change") != "DELETE")
    return kept.select("_row_id", *payload).unionByName(new.select("_row_id", *payload))


def next_commit_id(log: DataFrame) -> int:
    """One more than the greatest commit id in the log (1 for an empty log)."""
    top = log.agg(F.max("_commit_id")).first()[0]
    return 1 if top is None else int(top) + 1


def _stamp(df: DataFrame, action: str, commit_id: int, commit_ts, is_update: Column | bool,
           payload: Sequence[str]) -> DataFrame:
    upd = is_update if isinstance(is_update, Column) else F.lit(is_update)
    return df.select(*payload, F.col("_row_id").cast("bigint"),
                     F.lit(commit_id).cast("bigint").alias("_commit_id"),
                     ntz(commit_ts).alias("_commit_ts"), F.lit(action).alias("_action"),
                     upd.alias("_is_update"))


def update_images(current: DataFrame, condition: Column, assignments: Mapping[str, Column],
                  commit_id: int, commit_ts, payload: Sequence[str] = TRIP_COLUMNS,
                  changed_only: bool = False) -> DataFrame:
    """Change-log rows of ``UPDATE t SET assignments WHERE condition`` as one commit.

    ``current`` is the present state (``state_at(log)``). Each matching row yields a ``DELETE``
    of its current image and an ``INSERT`` of the new one, both with ``_is_update`` true.
    ``changed_only`` skips rows whose new image equals the old one.
    """
    staged = current.where(condition).withColumns(
        {f"__new_{c}": e for c, e in assignments.items()})
    if changed_only:
        same = reduce(lambda a, b: a & b,
                      [F.col(c).eqNullSafe(F.col(f"__new_{c}")) for c in assignments])
        staged = staged.where(~same)
    temp = [f"__new_{c}" for c in assignments]
    hit = staged.drop(*temp)
    new = staged.withColumns({c: F.col(f"__new_{c}") for c in assignments}).drop(*temp)
    return (_stamp(hit, "DELETE", commit_id, commit_ts, True, payload)
            .unionByName(_stamp(new, "INSERT", commit_id, commit_ts, True, payload)))


def insert_rows(rows: DataFrame, first_row_id: int, commit_id: int, commit_ts,
                payload: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Change-log rows inserting ``rows`` as new logical rows in one commit.

    Row ids are ``first_row_id`` plus a per-partition offset: unique, above every id already
    used, and assigned once when the commit is written (they are never recomputed later).
    """
    with_ids = rows.select(*payload).withColumn(
        "_row_id", F.lit(first_row_id) + F.monotonically_increasing_id())
    return _stamp(with_ids, "INSERT", commit_id, commit_ts, False, payload)


def restore_images(log: DataFrame, ts, commit_id: int, commit_ts,
                   payload: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """One commit that brings the current state back to the state at ``ts``.

    Rows absent or different now are re-inserted with their past values; rows that did not
    exist at ``ts`` are deleted. Rows present in both with a changed image get an update pair.
    Past and current images come out of a single grouped aggregate over the log: ``max_by``
    ignores rows whose ordering value is NULL, so the past winner only sees changes up to
    ``ts``.
    """
    order = F.col("_commit_id") * 2 + (F.col("_action") == "INSERT").cast("bigint")
    image = F.struct(F.col("_action").alias("__action"), *payload)
    until = F.when(F.col("_commit_ts") <= ntz(ts), order)
    both = log.groupBy("_row_id").agg(F.max_by(image, until).alias("pw"),
                                      F.max_by(image, order).alias("cw"))

    def present(w: str):
        return F.when(F.col(f"{w}.__action") == "INSERT",
                      F.struct(*[F.col(f"{w}.{c}").alias(c) for c in payload]))

    both = both.select("_row_id", present("pw").alias("p"), present("cw").alias("c"))
    # Struct null-safe equality compares field by field, NULL fields equal to each other.
    changed = both.where(~F.col("p").eqNullSafe(F.col("c"))).withColumn(
        "upd", F.col("p").isNotNull() & F.col("c").isNotNull())
    deletes = changed.where(F.col("c").isNotNull()).select("_row_id", "upd", "c.*")
    inserts = changed.where(F.col("p").isNotNull()).select("_row_id", "upd", "p.*")
    return (_stamp(deletes, "DELETE", commit_id, commit_ts, F.col("upd"), payload)
            .unionByName(_stamp(inserts, "INSERT", commit_id, commit_ts, F.col("upd"), payload)))


def most_frequent(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key``, the most frequent non-NULL ``value`` (ties to the least in binary order)."""
    counts = (df.where(F.col(value).isNotNull()).groupBy(key, value)
              .agg(F.count(F.lit(1)).alias("__n")))
    best = F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(key).agg(best["v"].alias(name))


def renamings(log: DataFrame, key: str, name: str) -> DataFrame:
    """Each ``name`` that updates wrote in place of another one, by ``key``, with the time of the
    first such commit as ``renamed_at``."""
    def image(action: str, *columns: str) -> Column:
        return F.max(F.when(F.col("_action") == action, F.struct(*columns)))

    pairs = log.where("_is_update").groupBy("_row_id", "_commit_id").agg(
        image("DELETE", name).alias("old"), image("INSERT", key, name).alias("new"),
        F.min("_commit_ts").alias("at"))
    changed = pairs.where("old is not null and new is not null").where(
        ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")))
    return changed.groupBy(F.col(f"new.{key}").alias(key), F.col(f"new.{name}").alias(name)).agg(
        F.min("at").alias("renamed_at"))


def original_names(periods: DataFrame, renamed: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key``, the most frequent ``name`` among the rows valid just before its first renaming.

    Each key has a time of its own, so row versions meet it by key and period.
    """
    first = renamed.groupBy(key).agg(F.min("renamed_at").alias("at"))
    before = (F.col("valid_from") < F.col("at")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("at")))
    return most_frequent(periods.join(first, key).where(before), key, name, "original_name")


def change_log_columns(df: DataFrame) -> DataFrame:
    """Project a change log onto its 21 columns in standard order."""
    return df.select(*CHANGE_COLUMNS)
