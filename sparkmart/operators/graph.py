"""PageRank over a weighted directed graph, by power iteration with DataFrame joins.

Nodes without out-edges hand their rank to all nodes alike, as the teleport does. That only
scales the ranks: they are proportional to the fixed point of ``x(v) = 1/N + d * sum_u x(u) p(u,v)``
without such hand-outs. The iteration therefore follows real edges only, and the result is
scaled to sum to 1. Several iterations run in one plan; the ranks are then checkpointed to the
shared folder, which cuts the lineage and gives the convergence test a stable input.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.session import cut_lineage


# Largest node count whose rank vector (about 24 bytes a node) is broadcast to the tasks that
# hold the transition table; above it the ranks are joined by a shuffle instead.
BROADCAST_NODES = 2_000_000
# Transition rows per partition: the table is split by its size, not by a fixed count.
ROWS_PER_PARTITION = 2_000_000


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-12, max_iter: int = 500,
             chunk: int = 8, broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Ranks ``(node, rank)`` summing to 1, the fixed point of

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{W(u)=0} r(u)/N)``

    over the nodes seen as ``src`` or ``dst``. Iteration stops when the L1 change over a
    chunk of iterations falls below ``tol``; ranks that have not settled after ``max_iter``
    iterations are an error. The transition table stays where it is; the rank vector (one row
    per node, its size known from the node count) is broadcast to it while the count is at
    most ``broadcast_nodes``.
    """
    e = cut_lineage(edges.select(F.col(src).cast("bigint").alias("u"), F.col(dst).cast("bigint").alias("v"),
                                 F.col(weight).cast("double").alias("w"))
                    .groupBy("u", "v").agg(F.sum("w").alias("w")))
    nodes = cut_lineage(e.select(F.explode(F.array("u", "v")).alias("node")).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    total = e.groupBy("u").agg(F.sum("w").alias("total_w"))
    links = e.join(total, "u").select("u", "v", (F.col("w") / F.col("total_w")).alias("p"))
    # an empty link to itself keeps a node that no edge reaches
    links = cut_lineage(links.union(nodes.select(F.col("node"), F.col("node"), F.lit(0.0))))
    parts = max(1, -(-links.count() // ROWS_PER_PARTITION))
    links = links.repartition(parts, "u").persist(StorageLevel.MEMORY_AND_DISK)

    def step(ranks: DataFrame) -> DataFrame:
        side = F.broadcast(ranks) if n <= broadcast_nodes else ranks
        return (links.join(side, side["node"] == links["u"]).groupBy(F.col("v").alias("node"))
                .agg((F.lit(1.0 / n) + damping * F.sum(F.col("x") * F.col("p"))).alias("x")))

    ranks = nodes.select("node", F.lit(1.0 / n / (1.0 - damping) if damping < 1 else 1.0 / n).alias("x"))
    done = 0
    while done < max_iter:
        new = ranks
        for _ in range(min(chunk, max_iter - done)):
            new = step(new)
        new = cut_lineage(new)
        done += chunk
        change, size = (new.join(ranks.withColumnRenamed("x", "old"), "node")
                        .agg(F.sum(F.abs(F.col("x") - F.col("old"))), F.sum("x")).first())
        ranks = new
        if change < tol * size:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iter} iterations")
    links.unpersist()
    return ranks.select("node", (F.col("x") / F.lit(size)).alias("rank"))
