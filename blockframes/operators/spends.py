"""Valuing inputs: following each input to the output it spends.

An input names an outpoint ``(prev_txid, prev_index)`` but carries no amount;
the amount is on the output with that txid and position, usually in an earlier
block. Two strategies are provided:

* :func:`input_values` (aligned): exactly one row per input, with a status.
  Coinbase inputs all name the same null outpoint, which would be one hot key
  holding every coinbase input, so they are split off before the join and
  never shuffled by outpoint. Outputs are reduced to one row per outpoint
  (copies of a transaction carry equal values) by an aggregation that shares
  the join's hash partitioning, so the join costs one exchange per side.

* :func:`grouped_input_values`: the older grouped method, kept for
  compatibility. Per outpoint, all events (outputs first, then inputs) are
  ordered; the first is removed and its value handed to the rest. That drops
  one input per unresolved outpoint and turns repeated outputs into extra
  entries. The coinbase outpoint, which every coinbase input names, would be one
  huge group: its first event is a single minimum over all of them, compared
  as constants, so these events are neither grouped nor joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframes.operators.tables import is_coinbase_input

RESOLVED, COINBASE, MISSING = "resolved", "coinbase", "missing"


def outpoint_values(outputs: DataFrame) -> DataFrame:
    """One row per outpoint: ``prev_txid, prev_index, value``."""
    return (outputs.select(F.col("txid").alias("prev_txid"),
                           F.col("output_index").cast("bigint").alias("prev_index"),
                           "value")
            .groupBy("prev_txid", "prev_index")
            .agg(F.max("value").alias("value")))


def input_values(inputs: DataFrame, outputs: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Each input with the value of the output it spends and a status.

    ``inputs`` needs ``block_hash, tx_index, input_index, prev_txid, prev_index``
    and ``outputs`` needs ``txid, output_index, value``; both should already
    hold one row per position (distinct blocks). ``keep`` names extra input
    columns to carry along. ``value`` is null for coinbase and missing inputs.
    """
    cols = ["block_hash", "tx_index", "input_index", *keep]
    coinbase = is_coinbase_input()
    from_coinbase = inputs.where(coinbase).select(
        *cols, F.lit(None).cast("bigint").alias("value"), F.lit(COINBASE).alias("status"))
    spends = inputs.where(~coinbase).select(*cols, "prev_txid", "prev_index")
    valued = (spends.join(outpoint_values(outputs), ["prev_txid", "prev_index"], "left")
              .select(*cols, "value",
                      F.when(F.col("value").isNull(), F.lit(MISSING))
                      .otherwise(F.lit(RESOLVED)).alias("status")))
    return from_coinbase.unionByName(valued)


def outpoint_events(txs: DataFrame) -> DataFrame:
    """The ledger of the grouped method: one event per output and per input.

    An output is ``(txid, output_index, tag 0, value, block, -1, -1)``; an input
    is ``(prev_txid, prev_index, tag 1, null, block, tx_index, input_index)``.
    ``txs`` is a transactions frame with nested ``inputs`` and ``outputs``.
    """
    outs = (txs.select("block_hash", "txid", F.posexplode("outputs").alias("pos", "o"))
            .select(F.col("txid").alias("outpoint_txid"),
                    F.col("pos").cast("bigint").alias("outpoint_index"),
                    F.lit(0).alias("tag"), F.col("o.value").alias("value"),
                    "block_hash", F.lit(-1).alias("tx_index"),
                    F.lit(-1).alias("input_index")))
    ins = (txs.select("block_hash", "tx_index", F.posexplode("inputs").alias("pos", "i"))
           .select(F.col("i.prev_txid").alias("outpoint_txid"),
                   F.col("i.prev_index").alias("outpoint_index"),
                   F.lit(1).alias("tag"), F.lit(None).cast("bigint").alias("value"),
                   "block_hash", "tx_index", F.col("pos").alias("input_index")))
    return outs.unionByName(ins)


def grouped_input_values(events: DataFrame) -> DataFrame:
    """Entries ``block_hash, tx_index, input_index, value`` of the grouped method.

    Per outpoint, the event smallest in ``(tag, block_hash, tx_index,
    input_index)`` is removed, and every other event gets its value (-1 when it
    is an input). Identical copies of that first event (repeated records) lose
    just one copy.
    """
    key = ["outpoint_txid", "outpoint_index"]
    order = ["tag", "block_hash", "tx_index", "input_index"]
    coinbase = is_coinbase_input(*key)
    first = F.min(F.struct(*order, "value"))
    hot = events.where(coinbase)
    least = hot.agg(first.alias("first"))
    found = least.first()["first"]
    firsts = events.where(~coinbase).groupBy(*key).agg(first.alias("first"))
    joined = events.where(~coinbase).join(firsts, key)
    if found is not None:
        constant = F.struct(*[
            F.lit(bytes(v) if isinstance(v, bytearray) else v).cast(f.dataType).alias(f.name)
            for v, f in zip(found, least.schema["first"].dataType)])
        joined = joined.unionByName(hot.withColumn("first", constant))
    same = F.lit(True)
    for c in order:
        same = same & (F.col(c) == F.col(f"first.{c}"))
    given = F.coalesce(F.col("first.value"), F.lit(-1))
    others = joined.where(~same).select("block_hash", "tx_index", "input_index",
                                        given.alias("value"))
    tied = (joined.where(same)
            .groupBy(*key, "block_hash", "tx_index", "input_index")
            .agg(F.count(F.lit(1)).alias("copies"), F.first(given).alias("value"))
            .where(F.col("copies") > 1)
            .select("block_hash", F.explode(F.array_repeat(
                F.struct("tx_index", "input_index", "value"),
                (F.col("copies") - 1).cast("int"))).alias("e"))
            .select("block_hash", "e.*"))
    return others.unionByName(tied)
