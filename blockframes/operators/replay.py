"""Replaying best chains: the unspent outputs after every block.

A replay goes through a tree's best chain in order, from its root on. An output
makes its outpoint unspent, an input makes it spent. What an event does depends only on the events
before it on the same outpoint, so these are put in order per outpoint, a
handful of rows each, and never per chain. What remains are one row of changes per
block and their running totals. Those are summed within stretches of
:data:`STRETCH` heights first, so that a single long chain is spread over many tasks too.

Coinbase inputs spend nothing and take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframes.operators.tables import is_coinbase_input
from blockframes.session import settle

#: Consecutive heights of a chain whose running totals one task makes.
STRETCH = 10_000


def outpoint_history(best: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every event of the replay, with what it did.

    ``best`` has ``block_hash, root_hash, height``. Columns: ``block_hash``; ``is_input``; ``missing``, an
    input without an earlier output; ``respent``, an input whose outpoint was spent already; and the
    changes ``points`` and ``value`` of the unspent outputs.
    """
    made = outputs.join(best, "block_hash").select(
        "block_hash", "root_hash", "height", "tx_index", "txid", F.col("output_index").cast("bigint").alias("place"),
        F.lit(True).alias("makes"), F.lit(-1).alias("input_index"), "value")
    spent = inputs.where(~is_coinbase_input()).join(best, "block_hash").select(
        "block_hash", "root_hash", "height", "tx_index", F.col("prev_txid").alias("txid"), F.col("prev_index").alias("place"),
        F.lit(False).alias("makes"), "input_index", F.lit(None).cast("bigint").alias("value"))
    # A transaction's inputs come before its outputs: false sorts before true.
    in_order = Window.partitionBy("root_hash", "txid", "place").orderBy("height", "tx_index", "makes", "input_index")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    events = made.unionByName(spent).select(
        "block_hash", "makes", "value", F.coalesce(F.lag("makes").over(in_order), F.lit(False)).alias("unspent"),
        F.last("value", ignorenulls=True).over(earlier).alias("held"))
    known = F.col("held").isNotNull()
    changes = (F.when(F.col("makes") & ~F.col("unspent"), 1).when(~F.col("makes") & F.col("unspent"), -1).otherwise(0))
    return events.select(
        "block_hash", (~F.col("makes")).alias("is_input"), (~F.col("makes") & ~known).alias("missing"),
        (~F.col("makes") & known & ~F.col("unspent")).alias("respent"), changes.cast("bigint").alias("points"),
        (changes * F.coalesce("value", "held", F.lit(0))).cast("bigint").alias("value"))


def running_totals(rows: DataFrame, chain: str, place: str, totals: dict[str, str]) -> DataFrame:
    """Replace each column of ``totals`` by its running total, under the name given there.

    Rows are added up per ``chain`` in the order of ``place``, a whole number that no two rows of a chain share.
    """
    stretch = F.floor(F.col(place) / STRETCH)
    rows = rows.withColumn("stretch", stretch)
    before = Window.partitionBy(chain).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(chain, "stretch").orderBy(place)
    sums = rows.groupBy(chain, "stretch").agg(*[F.sum(c).alias(c) for c in totals])
    offsets = sums.select(chain, "stretch", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in totals])
    kept = [c for c in rows.columns if c not in totals and c != "stretch"]
    return rows.join(offsets, [chain, "stretch"]).select(
        *kept, *[(F.sum(c).over(within) + F.col(f"{c}_before")).alias(name) for c, name in totals.items()])


def replay(best: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """One row per block of ``best``: its inputs that were missing or respent, and what is unspent after it.

    Columns: ``block_hash, root_hash, height, n_inputs, missing_inputs, respent_inputs, unspent_count, unspent_value``.
    """
    counted = [F.sum(F.col(c).cast("bigint")).alias(name) for c, name in (
        ("is_input", "n_inputs"), ("missing", "missing_inputs"), ("respent", "respent_inputs"), ("points", "points"), ("value", "value"))]
    per_block = outpoint_history(best, inputs, outputs).groupBy("block_hash").agg(*counted)
    changes = settle(best.join(per_block, "block_hash", "left").fillna(0), "block-changes")
    return running_totals(changes, "root_hash", "height", {"points": "unspent_count", "value": "unspent_value"})
