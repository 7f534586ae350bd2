"""Following pointer chains (backorder links, bill-to accounts) by pointer doubling.

Input is a functional graph: one row per node with the node it points to (``nxt``),
NULL for a node that ends its chain. Walking chains one link per join would need as
many joins as the longest chain. Pointer doubling instead lets every node jump to its
pointer's pointer each round, so ``k`` rounds cover ``2**k`` links: the work is
``O(log depth)`` distributed joins. Each round is checkpointed so a lost executor
recomputes one round, not the whole loop. No node's chain is ever gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import cut_lineage

_MAX_ROUNDS = 64


def resolve_chains(links: DataFrame) -> DataFrame:
    """(node, nxt) -> (node, root, dist): end of each chain and the links followed.

    Nodes whose walk never ends (it enters a cycle) get NULL root and dist.
    ``nxt`` must be NULL or another node of ``links``. Only unfinished nodes are
    carried from round to round; finished ones are kept aside as checkpointed pieces.
    """
    state = cut_lineage(links.select(
        "node",
        F.coalesce("nxt", "node").alias("ptr"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("nxt").isNull().alias("done")))
    finished = [state.filter(F.col("done"))]
    open_ = state.filter(~F.col("done"))
    open_count = open_.count()
    for _ in range(_MAX_ROUNDS):
        if open_count == 0:
            break
        known = reduce(DataFrame.unionByName, finished + [open_])
        ahead = known.select(F.col("node").alias("ptr"), F.col("ptr").alias("p2"), F.col("dist").alias("d2"),
                             F.col("done").alias("done2"))
        stepped = cut_lineage(open_.join(ahead, "ptr", "left").select(
            "node", F.col("p2").alias("ptr"), (F.col("dist") + F.col("d2")).alias("dist"),
            F.col("done2").alias("done")))
        finished.append(stepped.filter(F.col("done")))
        open_ = stepped.filter(~F.col("done"))
        new_open = open_.count()
        # A node that reaches a chain end makes progress every round (some node on its
        # path finishes), so a round that finishes nothing leaves only cyclic walks.
        if new_open == open_count:
            break
        open_count = new_open
    everything = reduce(DataFrame.unionByName, finished + [open_])
    return everything.select("node", F.when(F.col("done"), F.col("ptr")).alias("root"),
                             F.when(F.col("done"), F.col("dist")).alias("dist"))


def cycle_minimum(links: DataFrame, cyclic: DataFrame) -> DataFrame:
    """For nodes whose walk enters a cycle: the smallest node id on that cycle.

    ``cyclic`` holds those nodes (column ``node``). After ``k`` doubling rounds with
    ``2**k`` at least the number of such nodes, every node's pointer is on its cycle;
    the minimum over the ``2**k`` nodes ahead of a cycle node is the cycle's minimum.
    """
    n = max(1, cyclic.count())
    rounds = max(1, (n - 1).bit_length() + 1)
    sub = links.join(cyclic.select("node"), "node", "left_semi")
    state = cut_lineage(sub.select("node", F.col("nxt").alias("ptr"),
                                   F.least("node", "nxt").alias("mn")))
    for _ in range(rounds):
        ahead = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("p2"), F.col("mn").alias("m2"))
        state = cut_lineage(state.join(ahead, "ptr", "left").select(
            "node", F.col("p2").alias("ptr"), F.least("mn", "m2").alias("mn")))
    on_cycle = state.select("node", "ptr")
    mins = state.select(F.col("node").alias("ptr"), F.col("mn").alias("cycle_min"))
    return on_cycle.join(mins, "ptr").select("node", "cycle_min")


def resolve_chains_cycles_to_minimum(links: DataFrame) -> DataFrame:
    """Like ``resolve_chains``, but a walk that enters a cycle ends at the cycle's smallest node.

    ``dist`` then counts the links followed until that node is first reached. Cycles are
    cut at their smallest member and the affected nodes are resolved again.
    """
    first = resolve_chains(links)
    cyclic = first.filter(F.col("root").isNull()).select("node")
    if cyclic.isEmpty():
        return first
    mins = cycle_minimum(links, cyclic)
    cut = links.join(cyclic, "node", "left_semi").join(mins, "node").select(
        "node", F.when(F.col("node") == F.col("cycle_min"), F.lit(None)).otherwise(F.col("nxt")).alias("nxt"))
    return first.filter(F.col("root").isNotNull()).unionByName(resolve_chains(cut))
