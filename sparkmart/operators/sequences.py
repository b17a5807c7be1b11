"""Consecutive events per entity without sorting a whole entity in one task.

Pairs of consecutive rows per key are found in two passes: within (key, day) by a window,
which bounds each sort to one key-day; and across day boundaries by pairing each key-day's
last row with the next key-day's first row, which the same window tells. Both passes share one
scan and shuffle. A key with a third of all rows is thus split into days instead of landing in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, key: str, order: Column, day: Column,
                      carry: Sequence[str], collapse_copies: bool = False) -> DataFrame:
    """Rows ``(key, prev.*, cur.*)`` for every pair of consecutive rows per ``key``.

    ``order`` is a struct column giving a total order of the rows of a key (it must break
    every tie), ``day`` a coarse bucket consistent with it; ``carry`` the columns to return
    for both rows of a pair, as structs ``prev`` and ``cur``. With ``collapse_copies``, rows
    equal in ``order`` count once: such copies sit next to each other, so the pairs between
    them are dropped instead of removing copies with a separate shuffle first.
    """
    rows = df.select(F.col(key), order.alias("__o"), day.alias("__d"),
                     F.struct(*carry).alias("__v"))
    w = Window.partitionBy(key, "__d").orderBy("__o")
    placed = rows.select(key, "__o", "__d", "__v", F.lag("__o").over(w).alias("__po"),
                         F.lag("__v").over(w).alias("__pv"), F.lead("__o").over(w).alias("__no"))
    inner = placed.where(F.col("__po").isNotNull())
    if collapse_copies:
        inner = inner.where(F.col("__po") != F.col("__o"))
    # the first and last row of each day, the first one ahead where both are copies
    starts = F.col("__po").isNull()
    dw = Window.partitionBy(key).orderBy("__d", "__o", ~starts)
    across = (placed.where(starts | F.col("__no").isNull())
              .select(key, "__v", starts.alias("__s"), F.lag("__v").over(dw).alias("__pv"))
              .where(F.col("__s") & F.col("__pv").isNotNull()))
    return inner.select(key, F.col("__pv").alias("prev"), F.col("__v").alias("cur")).unionByName(
        across.select(key, F.col("__pv").alias("prev"), F.col("__v").alias("cur")))
