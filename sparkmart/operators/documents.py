"""Nesting rows into documents and flattening them back.

``nest`` builds one array per group with a grouped aggregate: the partial aggregate runs
map-side and each group is shuffled once. ``nest_per_row`` attaches each group's array to
every member row (the windowed form), which multiplies output by the group size, so it is
meant for bounded ranges such as one station over a few days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest(df: DataFrame, keys: Sequence[str], item: Column, name: str = "items",
         count_name: str | None = None, sort: bool = True) -> DataFrame:
    """One row per distinct ``keys`` with ``name`` = array of ``item`` over the group's rows.

    Repeated rows stay repeated and NULL fields inside ``item`` are kept. ``sort`` orders each
    array by its elements so that output is deterministic (element order is otherwise open).
    """
    agg = F.collect_list(item)
    arr = F.array_sort(agg) if sort else agg
    cols = [arr.alias(name)]
    if count_name:
        cols.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*cols)


def nest_parts(df: DataFrame, keys: Sequence[str], item: Column, name: str = "items",
               part_size: int = 10_000) -> DataFrame:
    """``nest`` with the arrays of large groups cut into parts of about ``part_size`` rows each.

    Adds ``part``, numbered from 1, and ``parts``, the number of them. Groups are counted first;
    rows of those that need several parts are then dealt out by their place in the input, copies
    too, so no task holds a large group whole.
    """
    large = df.groupBy(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]).agg(
        F.ceil(F.count("*") / part_size).cast("int").alias("__parts")).where("__parts > 1")
    same = [F.col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(keys)]
    placed = df.withColumn("__place", F.xxhash64(F.monotonically_increasing_id()))
    dealt = placed.join(large, same, "left").withColumn("parts", F.coalesce("__parts", F.lit(1))).withColumn(
        "part", (F.pmod("__place", "parts") + 1).cast("int"))
    return nest(dealt, [*keys, "part", "parts"], item, name, count_name="n_items")


def nest_per_row(df: DataFrame, keys: Sequence[str], item: Column, name: str = "items",
                 sort: bool = True) -> DataFrame:
    """Every row of ``df`` with ``name`` = the array of ``item`` over all rows of its group.

    Computed as grouped ``nest`` joined back on the keys (null-safe), which avoids sorting a
    whole group inside one window task; a group of n rows yields n rows of n elements.
    """
    grouped = nest(df, keys, item, name, sort=sort)
    renamed = grouped.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
                             F.col(name))
    cond = [F.col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(keys)]
    out = df.join(renamed, cond, "inner")
    return out.drop(*[f"__key_{i}" for i in range(len(keys))])


def flatten(df: DataFrame, array_col: Column | str, alias: str = "element",
            outer: bool = False) -> DataFrame:
    """One row per element of an array column (``array<...>`` or a variant array), beside the
    parent's columns. An empty or NULL array yields no row unless ``outer``."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    fn = F.explode_outer if outer else F.explode
    return df.select("*", fn(arr).alias(alias))


def variant_array(doc: Column | str, path: str) -> Column:
    """The variant array at ``path`` of a document as ``array<variant>``."""
    d = F.col(doc) if isinstance(doc, str) else doc
    if not path.startswith("$"):
        path = "$." + path
    return F.variant_get(d, path, "array<variant>")
