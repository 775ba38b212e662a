"""A forest of blocks that grows without being built anew.

Blocks are grouped into *runs*: stretches without a fork that arrived together. A block never changes
its run or its place in it, whatever arrives later. Which run stands on which
place of which other run, and how far the best chain of a tree reaches into each run, are small tables with
one row per run. When blocks arrive, :func:`new_runs` groups them, :func:`new_links` attaches runs
whose missing parent has come, and :func:`standing` makes the small table anew. Thereby trees join, and
a branch takes over or loses, without a look at the blocks of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframes.operators import chaintree
from blockframes.session import cut_lineage

BLOCKS = "block_hash binary, run binary, depth bigint, work decimal(38,0)"
#: A run's first block, that block's parent, and the run's best block by the order that chooses tips.
RUNS = "run binary, parent binary, best struct<lost: decimal(38,0), time: bigint, block_hash: binary, depth: bigint>"
#: The run and the place in it that a run stands on.
LINKS = "run binary, base binary, depth bigint, work decimal(38,0)"
#: Height of a run's first block, the last depth on the best chain (null if none), and the height of its tree's best tip.
STANDING = "run binary, height bigint, reaches bigint, tip_height bigint"


def new_runs(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The :data:`BLOCKS` and :data:`RUNS` of blocks that arrived together.

    A block goes on its parent's run if it is the parent's only child among ``blocks``.
    """
    children = blocks.groupBy("prev_block_hash").count().where("count = 1").select("prev_block_hash")
    follows = blocks.join(children, "prev_block_hash", "left_semi").select("block_hash")
    # Without its link to the parent, every other block is the root of a chain of its own.
    cut = blocks.join(follows.withColumn("follows", F.lit(True)), "block_hash", "left").select(
        "block_hash", F.when(F.col("follows"), F.col("prev_block_hash")).alias("prev_block_hash"), "work")
    placed = cut_lineage(chaintree.ancestry(cut_lineage(cut)).select(
        "block_hash", F.col("root_hash").alias("run"), F.col("height").alias("depth"), F.col("chainwork").cast("decimal(38,0)").alias("work")))
    order = F.struct((-F.col("work")).cast("decimal(38,0)").alias("lost"), "time", "block_hash", "depth")
    best = placed.join(blocks.select("block_hash", "time"), "block_hash").groupBy("run").agg(F.min(order).alias("best"))
    parents = blocks.select(F.col("block_hash").alias("run"), F.col("prev_block_hash").alias("parent"))
    return placed, best.join(parents, "run").select("run", "parent", "best")


def standing(runs: DataFrame, links: DataFrame) -> DataFrame:
    """Where every run stands in its tree, as :data:`STANDING` rows."""
    forest = cut_lineage(runs.join(links, "run", "left").select(
        F.col("run").alias("block_hash"), F.col("base").alias("prev_block_hash"), "best", F.col("depth").alias("stands_on"),
        F.coalesce("work", F.lit(0)).cast("decimal(38,0)").alias("work"),
        F.coalesce(F.col("depth") + 1, F.lit(0)).cast("bigint").alias("base_height")))
    # What lies below a run adds up over the runs it stands on, for blocks as for work.
    below, jumps = chaintree.ancestry_with_jumps(forest, also="base_height")
    placed = cut_lineage(forest.drop("base_height").join(below.drop("height"), "block_hash"))
    order = F.struct(F.col("best.lost") - F.col("chainwork"), "best.time", "best.block_hash")
    tips = cut_lineage(placed.groupBy("root_hash").agg(F.min_by(F.struct(
        F.col("block_hash").alias("node"), F.col("best.depth").alias("reaches"),
        (F.col("base_height") + F.col("best.depth")).alias("tip_height")), order).alias("tip")).select("root_hash", "tip.*"))
    on_path = chaintree.path_to_root(tips, jumps)
    # The chain leaves a run where the next run on the path stands, and the last one at the tip.
    leaves = (forest.join(on_path.withColumnRenamed("node", "block_hash"), "block_hash").where("prev_block_hash is not null")
              .select(F.col("prev_block_hash").alias("block_hash"), F.col("stands_on").alias("reaches"))
              .unionByName(tips.select(F.col("node").alias("block_hash"), "reaches")))
    return (placed.join(leaves, "block_hash", "left").join(tips.select("root_hash", "tip_height"), "root_hash")
            .select(F.col("block_hash").alias("run"), F.col("base_height").alias("height"), "reaches", "tip_height"))


def new_links(blocks: DataFrame, runs: DataFrame, links: DataFrame) -> DataFrame:
    """The :data:`LINKS` of runs that have none yet and whose parent is among ``blocks``."""
    waiting = runs.join(links, "run", "left_anti").select("run", F.col("parent").alias("block_hash"))
    return (blocks.withColumnRenamed("run", "base").join(waiting, "block_hash").select("run", "base", "depth", "work"))


def heights_from_tip(blocks: DataFrame, stands: DataFrame) -> DataFrame:
    """``block_hash, deep``: 1 for a best tip, one more for each block below it, null off the best chains."""
    deep = F.when(F.col("depth") <= F.col("reaches"), F.col("tip_height") - F.col("height") - F.col("depth") + 1)
    return blocks.select("block_hash", "run", "depth").join(stands, "run").select("block_hash", deep.alias("deep"))
