"""Block trees: heights, accumulated work, best chains, stale branches and tips.

Blocks link to parents by ``prev_block_hash``; a block whose parent is absent
is a root. Walking parent links one step per round would take as many rounds
as the chain is long, so everything here uses *pointer jumping*: each round
joins a table with itself to double the distance its pointers span, so the
rounds grow with the logarithm of the chain length, and every round is a
plain equi-join on block hash that Spark shuffles or broadcasts as sizes
dictate. Each round is checkpointed, so plans stay small and a lost executor
recomputes one round.

* :func:`ancestry` gives every block its height, chainwork (work summed from the
  root) and root.
* :func:`jump_tables` keeps the ``2^k``-th ancestor of every block for each
  ``k``; :func:`path_to_root` and :func:`nearest_marked_ancestor` answer
  path queries with them in ``O(log height)`` rounds.
* A tree's best tip is chosen by a map-side-combining aggregation per root, so
  one tree holding most blocks is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframes.session import cut_lineage, cut_round


class CycleError(ValueError):
    """Parent links form a cycle, so some blocks have no root."""


def parent_links(blocks: DataFrame) -> DataFrame:
    """``node, parent`` (null for roots) over distinct blocks."""
    known = blocks.select(F.col("block_hash").alias("parent"))
    return (blocks.select(F.col("block_hash").alias("node"), F.col("prev_block_hash").alias("parent"))
            .join(known, "parent", "left_semi")
            .unionByName(
                blocks.select(F.col("block_hash").alias("node"),
                              F.col("prev_block_hash").alias("parent"))
                .join(known, "parent", "left_anti")
                .select("node", F.lit(None).cast("binary").alias("parent"))))


def ancestry_with_jumps(blocks: DataFrame, work: str | None = "work", also: str | None = None
                        ) -> tuple[DataFrame, list[DataFrame]]:
    """``block_hash, height, root_hash`` (and ``chainwork`` with ``work``), plus jump tables.

    The column ``also`` is summed from the root like ``work`` and keeps its name.

    The state row of a block covers the path segment from the block up to (not
    including) ``anc``: ``n`` blocks whose work sums to ``w``, the last being
    ``top``. Each round appends the segment of ``anc`` until ``anc`` is null.
    After round ``k`` a row's ``anc`` is the block's ``2^k``-th ancestor, so the
    rows still moving are exactly the jump table ``J_k`` (see :func:`jump_tables`).
    """
    links = parent_links(blocks)
    more = [also] if also else []
    w = blocks.select(F.col("block_hash").alias("node"),
                      (F.col(work) if work else F.lit(0).cast("decimal(38,0)")).alias("w"), *more)
    state = cut_round(links.join(w, "node").select(
        "node", F.col("parent").alias("anc"), F.lit(1).cast("bigint").alias("n"),
        "w", F.col("node").alias("top"), *more), 0)
    total = state.count()
    jumps: list[DataFrame] = []
    while True:
        # A path cannot hold more blocks than exist; longer segments mean a cycle.
        moving_rows, longest = state.agg(F.count("anc"), F.max("n")).first()
        if longest is not None and longest > total:
            raise CycleError("parent links form a cycle")
        if moving_rows == 0:
            break
        moving = state.where(F.col("anc").isNotNull())
        jumps.append(moving.select("node", "anc"))
        nxt = state.select(F.col("node").alias("anc"), F.col("anc").alias("a_anc"),
                           F.col("n").alias("a_n"), F.col("w").alias("a_w"),
                           F.col("top").alias("a_top"), *[F.col(c).alias(f"a_{c}") for c in more])
        moved = moving.join(nxt, "anc").select(
            "node", F.col("a_anc").alias("anc"), (F.col("n") + F.col("a_n")).alias("n"),
            (F.col("w") + F.col("a_w")).alias("w"), F.col("a_top").alias("top"),
            *[(F.col(c) + F.col(f"a_{c}")).alias(c) for c in more])
        state = cut_round(state.where(F.col("anc").isNull()).unionByName(moved), len(jumps))
    out = state.select(F.col("node").alias("block_hash"), (F.col("n") - 1).alias("height"),
                       F.col("top").alias("root_hash"), F.col("w").alias("chainwork"), *more)
    return (out if work else out.drop("chainwork")), jumps


def ancestry(blocks: DataFrame, work: str | None = "work") -> DataFrame:
    """``block_hash, height, root_hash`` and, with ``work``, ``chainwork``."""
    return ancestry_with_jumps(blocks, work)[0]


def jump_tables(blocks: DataFrame) -> list[DataFrame]:
    """``[J_0, J_1, ...]`` where ``J_k`` maps ``node`` to its ``2^k``-th ancestor ``anc``.

    Only blocks that have such an ancestor appear in ``J_k``.
    """
    return ancestry_with_jumps(blocks, work=None)[1]


def path_to_root(start: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``node`` rows for every block on the paths from ``start.node`` to the root.

    After processing ``J_0 .. J_k`` the set holds every ancestor within
    ``2^(k+1) - 1`` steps, since each distance is a sum of distinct powers of two.
    """
    reached = cut_round(start.select("node").distinct(), 0)
    for k, j in enumerate(jumps, 1):
        more = reached.join(j, "node").select(F.col("anc").alias("node"))
        reached = cut_round(reached.unionByName(more).distinct(), k)
    return reached


def nearest_marked_ancestor(start: DataFrame, jumps: list[DataFrame],
                            marked: DataFrame) -> DataFrame:
    """For each unmarked ``start.node``: ``node, fork``, its nearest marked ancestor.

    Marked blocks must be closed upwards (every ancestor of a marked block is
    marked) and every root marked, as a best chain is. Binary lifting: from the
    largest jump down, move to the jump target whenever it is still unmarked;
    the parent of where it stops is the answer.
    """
    flags = marked.select(F.col("node").alias("anc"), F.lit(True).alias("is_marked"))
    cur = start.select("node", F.col("node").alias("at"))
    for k, j in enumerate(reversed(jumps), 1):
        step = (cur.join(j.withColumnRenamed("node", "at"), "at", "left")
                .join(flags, "anc", "left"))
        move = F.col("anc").isNotNull() & F.col("is_marked").isNull()
        cur = cut_round(step.select("node", F.when(move, F.col("anc")).otherwise(F.col("at")).alias("at")), k)
    parent = jumps[0].withColumnRenamed("node", "at") if jumps else None
    if parent is None:
        return cur.select("node", F.lit(None).cast("binary").alias("fork"))
    return cur.join(parent, "at", "left").select("node", F.col("anc").alias("fork"))


def best_tips(state: DataFrame, blocks: DataFrame) -> DataFrame:
    """``root_hash, tip``: the most chainwork, then the earlier time, then the smaller hash."""
    timed = state.join(blocks.select("block_hash", "time"), "block_hash")
    order = F.struct((-F.col("chainwork")).alias("w"), F.col("time"), F.col("block_hash"))
    return timed.groupBy("root_hash").agg(F.min_by("block_hash", order).alias("tip"))


def best_chains(blocks: DataFrame) -> DataFrame:
    """``block_hash, root_hash, height`` of the blocks from each tree's root to its best tip.

    ``blocks`` has ``block_hash, prev_block_hash, time, work``.
    """
    blocks = cut_lineage(blocks)
    state, jumps = ancestry_with_jumps(blocks)
    tips = best_tips(state, blocks).select(F.col("tip").alias("node"))
    return (state.join(path_to_root(tips, jumps).withColumnRenamed("node", "block_hash"), "block_hash")
            .select("block_hash", "root_hash", "height"))
