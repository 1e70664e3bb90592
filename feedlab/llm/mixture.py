"""Mixing sources to target weights.

Sources are the leaves of a tree, such as domain, language and source.  A
token budget flows from the root down: every node splits its share among its
children by their weights.  What a child cannot supply goes to its siblings
first, and only what a whole branch lacks goes to the branches beside it.

A leaf reads its documents in a seeded random order, epoch after epoch, and
takes the documents that begin within its share of tokens.  The place where it
stops is found by sums over slices of that order, so no leaf is ever sorted as
a whole, and choosing the documents is a filter on the table itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlab.plans.inputs import materialize

ANY = "*"
"""Stands for every name of a level in a path of weights."""
SLICES = 1024
"""Parts of a leaf's order that are summed on their own."""


def count_words(text: Column) -> Column:
    """Tokens of a text, counted as runs of non-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def split_budget(
    supply: Mapping[tuple[str, ...], float], weights: Mapping[tuple[str, ...], float], budget: float
) -> dict[tuple[str, ...], float]:
    """Share of each leaf of a tree, given what each leaf can supply.

    Leaves are paths from the root.  ``weights`` holds the weight of a path or
    of any part of one from the root down; a path of ``ANY`` alone
    holds for all nodes of its depth without a weight of their own.  Any other
    node weighs what it can supply, as a part of its parent's supply.
    """
    leaves = sorted(supply)
    if not leaves:
        return {}
    depth = len(leaves[0])

    def share(path: tuple[str, ...], under: list[tuple[str, ...]], amount: float) -> dict[tuple[str, ...], float]:
        if len(path) == depth:
            return {path: min(amount, supply[path])}
        children: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
        for leaf in under:
            children.setdefault(leaf[: len(path) + 1], []).append(leaf)
        room = {child: sum(supply[leaf] for leaf in own) for child, own in children.items()}
        total = sum(room.values())
        usual = weights.get((ANY,) * (len(path) + 1))
        natural = {child: room[child] / total if total else 0.0 for child in children}
        weight = {child: weights.get(child, natural[child] if usual is None else usual) for child in children}
        given, open_children, left = dict.fromkeys(children, 0.0), set(children), min(amount, total)
        while open_children:
            scale = sum(weight[child] for child in open_children)
            if not scale:
                break
            short = {c for c in open_children if left * weight[c] / scale >= room[c]}
            if not short:
                for child in open_children:
                    given[child] = left * weight[child] / scale
                break
            for child in short:
                given[child] = room[child]
            left -= sum(room[child] for child in short)
            open_children -= short
        return {leaf: n for child, own in children.items() for leaf, n in share(child, own, given[child]).items()}

    return share((), leaves, budget)


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column | str],
    weights: Mapping[tuple[str, ...], float],
    budget_share: float = 0.5,
    max_epochs: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    epoch_col: str = "epoch",
) -> DataFrame:
    """The chosen rows of ``docs`` with ``epoch_col``, once for each epoch that reaches them.

    ``levels`` are the tree's levels from the root down, ``weights`` those of
    :func:`split_budget`.  The budget is ``budget_share`` of all tokens, and
    no document is taken more than ``max_epochs`` times.  A weight of 0 leaves
    a branch out.  Nulls in a level count as the empty string.  Equal rows
    stand together in the order.  Texts without a token come with their
    leaf's order and cost nothing.  The driver handles one row per leaf.
    """
    path = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in levels]
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.array(*path).alias("leaf"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
        count_words(F.col(text_col)).alias("n_tokens"),
    )
    slim = materialize(packed.select("leaf", "row_key", "n_tokens"))
    supply = {tuple(r["leaf"]): r["n"] for r in slim.groupBy("leaf").agg(F.sum("n_tokens").alias("n")).collect()}
    room = {leaf: n * max_epochs for leaf, n in supply.items()}
    shares = split_budget(room, weights, budget_share * sum(supply.values()))
    plan = []
    for leaf, tokens in shares.items():
        full = int(tokens // supply[leaf]) if supply[leaf] else 0
        plan.append((list(leaf), full, float(tokens - full * supply[leaf])))
    goals = docs.sparkSession.createDataFrame(plan, "leaf array<string>, full int, rest double")
    stops = _stops(slim.join(F.broadcast(goals), "leaf"), seed)
    ends = docs.sparkSession.createDataFrame(
        [(leaf, full, stops.get(tuple(leaf))) for leaf, full, _ in plan], "leaf array<string>, full int, stop long"
    )
    names = [F.col(f"row.`{c}`") for c in docs.columns if c != epoch_col]
    # One row per leaf, the same rows that the driver has just made.
    reached = packed.join(F.broadcast(ends), "leaf").withColumn("epoch", F.explode(F.sequence(F.lit(0), "full")))
    taken = (F.col("epoch") < F.col("full")) | (_order(seed) <= F.col("stop"))
    return reached.where(taken).select(*names, F.col("epoch").alias(epoch_col))


def _order(seed: int) -> Column:
    """Place of a row in its leaf's order for the leaf's last epoch."""
    return F.xxhash64("row_key", F.col("full") + F.lit(seed * 1_000_003))


def _stops(rows: DataFrame, seed: int) -> dict[tuple[str, ...], int]:
    """Place of the last document that begins before ``rest`` tokens of the leaf's last epoch."""
    rows = rows.where("rest > 0").withColumn("place", _order(seed))
    rows = rows.withColumn("slice", F.shiftright("place", 54))  # the 1024 slices of a 64-bit place
    in_leaf = Window.partitionBy("leaf").orderBy("slice")
    sums = rows.groupBy("leaf", "slice").agg(F.sum("n_tokens").alias("n"))
    sums = sums.withColumn("before", F.sum("n").over(in_leaf) - F.col("n"))
    last = rows.join(sums.select("leaf", "slice", "before"), ["leaf", "slice"]).where("before < rest")
    top = last.groupBy("leaf").agg(F.max("slice").alias("slice"))
    in_slice = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ended = last.join(F.broadcast(top), ["leaf", "slice"]).withColumn(
        "start", F.col("before") + F.sum("n_tokens").over(in_slice) - F.col("n_tokens")
    )
    ends = ended.where("start < rest").groupBy("leaf").agg(F.max("place").alias("stop")).collect()
    return {tuple(r["leaf"]): r["stop"] for r in ends}
