"""Mixing overlapping sources to target weights by a min-cost flow.

Documents are added up by membership pattern, the set of sources that they belong to. On this
small network, each pattern offers its words once at no cost and again at a cost that rises
with each repetition; the flow brings them to the quotas of the sources at the least cost.
Spark then turns each pattern's flow into documents: all of them as often as the flow covers
the whole pattern, and for the rest those that come first in a seeded order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmart.llm.common import set_aside, stored, told_apart, with_ids
from sparkmart.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
SEED = 17
BUCKETS = 4096


def targets(sizes: dict, weights: Iterable[int] = WEIGHTS, share: float = SHARE,
            repeats: int = REPEATS) -> dict:
    """Words wanted of each source: ``share`` of all words dealt by weight, none above
    ``repeats`` times its size; what a full source leaves goes to the others by weight.

    Sources are taken by code point, null last, and the weights repeat along them.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = list(weights)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > repeats * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        for s in full:
            out[s] = float(repeats * sizes[s])
        left -= sum(out[s] for s in full)
        open_ -= set(full)
    return out


def cheapest_flow(supply: dict[tuple, int], quotas: dict, repeats: int = REPEATS) -> dict[tuple, int]:
    """Words that each pattern gives when the quotas are met as far as possible at least cost.

    The ``k``-th repetition of a word costs ``k`` squared. Flow is added along the cheapest
    path until none is left.
    """
    arcs: list[list] = []  # to, capacity, cost; the reverse arc is at index ^ 1
    out: dict = {}

    def arc(a, b, capacity: int, cost: int) -> None:
        for x, y, c, k in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, c, k])

    for pattern, words in supply.items():
        for k in range(repeats):
            arc("from", ("pattern", pattern), words, k * k)
        for s in pattern:
            arc(("pattern", pattern), ("source", s), repeats * words, 0)
    for s, words in quotas.items():
        arc(("source", s), "to", words, 0)
    while True:
        cost, via, queue = {"from": 0}, {}, ["from"]
        while queue:
            a = queue.pop(0)
            for i in out.get(a, ()):
                b, capacity, k = arcs[i]
                if capacity > 0 and cost[a] + k < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + k, i
                    queue.append(b)
        if "to" not in cost:
            break
        path, at = [], "to"
        while at != "from":
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return {p: sum(arcs[i ^ 1][1] for i in out["from"] if arcs[i][0] == ("pattern", p)) for p in supply}


def draw(seed: int) -> Column:
    """The place of a document in the seeded order."""
    return F.xxhash64(F.lit(seed), "doc_id")


def choose(sized: DataFrame, flow: DataFrame, seed: int = SEED) -> DataFrame:
    """For each pattern, how its flow becomes documents: ``pattern, every, upto, extra``.

    All documents are taken ``every`` times, those drawn at or below ``upto`` once more, and
    so are those drawn as ``extra``, which fill the gap that whole documents leave.
    """
    drawn = stored(sized.where("size > 0").groupBy("pattern", draw(seed).alias("u")).agg(
        F.sum("size").alias("size")), "mix-drawn")
    total = drawn.groupBy("pattern").agg(F.sum("size").alias("words"))
    plan = flow.join(total, "pattern").withColumn("every", F.floor(F.col("flow") / F.col("words"))).withColumn(
        "rest", F.col("flow") - F.col("every") * F.col("words"))
    # the bucket of the seeded order in which a pattern's rest runs out, then the place in it
    bucket = F.floor((F.col("u") / 2.0 ** 64 + 0.5) * BUCKETS)
    upto = Window.partitionBy("pattern")
    sums = drawn.groupBy("pattern", bucket.alias("bucket")).agg(F.sum("size").alias("size")).withColumn(
        "before", F.sum("size").over(upto.orderBy("bucket")) - F.col("size"))
    cut = sums.join(plan, "pattern").where("before <= rest and rest < before + size").select(
        "pattern", "bucket", "before", "rest")
    inside = drawn.withColumn("bucket", bucket).join(cut, ["pattern", "bucket"]).withColumn(
        "after", F.col("before") + F.sum("size").over(upto.orderBy("u")))
    last = inside.groupBy("pattern").agg(
        F.max(F.when(F.col("after") <= F.col("rest"), F.col("u"))).alias("inner"),
        F.min("u").alias("least"), F.max(F.when(F.col("after") <= F.col("rest"), F.col("after"))).alias("after"),
        F.first("before").alias("before"))
    plan = stored(plan.join(last, "pattern", "left").select(
        "pattern", "every", F.coalesce("inner", F.col("least") - 1).alias("upto"),
        (F.col("rest") - F.coalesce("after", "before", F.lit(0))).alias("gap"),
        F.array().cast("array<long>").alias("extra")), "mix-plan")
    for _ in range(3):
        free = drawn.join(plan, "pattern").where(
            (F.col("u") > F.col("upto")) & ~F.array_contains("extra", F.col("u")))
        best = free.groupBy("pattern").agg(F.min(F.struct(
            F.abs(F.col("gap") - F.col("size")).alias("off"), "u", "size")).alias("best"))
        better = F.coalesce(F.col("best.off") < F.abs("gap"), F.lit(False))
        plan = stored(plan.join(best, "pattern", "left").select(
            "pattern", "every", "upto",
            F.when(better, F.col("gap") - F.col("best.size")).otherwise(F.col("gap")).alias("gap"),
            F.when(better, F.concat("extra", F.array("best.u"))).otherwise(F.col("extra")).alias("extra")),
            "mix-plan")
    return plan.drop("gap")


def mix(sized: DataFrame, quotas: Callable[[dict], dict], seed: int = SEED,
        repeats: int = REPEATS) -> tuple[DataFrame, dict, dict]:
    """How often each document is taken, with the size and the target of each source.

    ``sized`` has ``doc_id``, ``size`` in words and ``pattern``, the sorted array of a
    document's sources; ``quotas`` gives the words wanted of each source from their sizes. The
    result adds ``times``. Only one row for each pattern comes to the driver.
    """
    totals = sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    supply = {tuple(r["pattern"]): int(r["size"]) for r in totals}
    sizes: dict = {}
    for pattern, words in supply.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    wanted = quotas(sizes)
    given = cheapest_flow(supply, {s: round(q) for s, q in wanted.items()}, repeats)
    flow = sized.sparkSession.createDataFrame(
        [(list(p), w) for p, w in given.items()], "pattern array<string>, flow long")
    plan = choose(sized, flow, seed)
    once_more = (draw(seed) <= F.col("upto")) | F.array_contains("extra", draw(seed))
    taken = sized.join(plan, "pattern", "left").withColumn("times", F.coalesce(
        F.col("every") + once_more.cast("long"), F.lit(0)).cast("int"))
    return taken.drop("every", "upto", "extra"), sizes, wanted


def measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "pattern", F.array(F.col("source").cast("string")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged.

    Rows are drawn one by one, also where ids are null or repeat.
    """
    rows, own = told_apart(set_aside(docs, "doc_id", "text", "source"))
    row = rows.select(F.struct(*own).alias("_row"), "doc_id")
    sized = stored(measured(rows.select("doc_id", "text", "source")).drop("text", "source"), "mix-sizes")
    plan = stored(mix(sized, targets)[0].where("times > 0").groupBy("doc_id").agg(
        F.max("times").alias("times")).withColumnRenamed("doc_id", "_taken_id"), "mix-times")
    return with_ids(row, plan, "_taken_id", "inner").select(
        "_row", F.explode(F.sequence(F.lit(1), "times"))).select("_row.*").toDF(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target.

    Null texts have no words. Documents are drawn by ``doc_id``, so rows that repeat one are
    taken alike, and reruns agree.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    sized = stored(measured(docs).drop("text", "source"), "mix-sizes")
    taken, sizes, wanted = mix(sized, targets)
    by_source = spark.createDataFrame(pd.DataFrame({
        "source": pd.Series(list(sizes), dtype=object), "source_size": pd.Series(list(sizes.values()), dtype="int64"),
        "target": pd.Series([wanted[s] for s in sizes], dtype="float64")}),
        "source string, source_size long, target double")
    return taken.join(by_source, taken["pattern"][0].eqNullSafe(by_source["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
