"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.plans.inputs import materialize


TASK_LINKS = 1 << 18
"""Links of a task.  Every task of a round leaves files, so few links are kept in few tasks."""


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link to another; the component is its smallest node.

    Each round points neighbours at the smallest node seen near them, first
    from the side of larger nodes, then of smaller ones (the large-star and
    small-star operations), until nothing changes.  A component of any size
    takes a number of rounds that grows with the logarithm of its length, and
    no node's neighbours are ever gathered in one row.  Links with a null end
    and links to oneself are ignored.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    before = _fingerprint(edges)
    while True:
        pack = lambda df: df.coalesce(1 + before[0] // TASK_LINKS)
        edges = materialize(pack(_small_star(_large_star(pack(edges), pack), pack)))
        after = _fingerprint(edges)
        if after == before:
            return edges.select("node", F.col("to").alias("component"))
        before = after


def _fingerprint(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


Pack = Callable[[DataFrame], DataFrame]


def _large_star(edges: DataFrame, pack: Pack) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy(F.col("node").alias("to")).agg(F.min("to").alias("least"))
    return pack(pack(edges.join(pack(least), "to").select("node", F.least("to", "least").alias("to"))).distinct())


def _small_star(edges: DataFrame, pack: Pack) -> DataFrame:
    least = pack(edges.groupBy("node").agg(F.min("to").alias("least")))
    moved = edges.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return pack(moved.unionByName(least.withColumnRenamed("least", "to"))).distinct()
