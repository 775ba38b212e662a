"""Outpoint-level views of the chain: what exists, what is spent, what it is worth.

An outpoint ``(txid, output_index)`` can occur in several distinct blocks
(stale branches share transactions; some coinbases repeat). Its value and
script are then equal in every copy, so it is reduced to one row by an
aggregation keyed on the outpoint. Inputs that name an outpoint are reduced
the same way, with a ``distinct`` whose partial aggregation collapses the hot
null outpoint of coinbase inputs before it is shuffled. Both reductions hash
the outpoint, so the anti- or outer join that follows reuses their
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframes.operators.spends import input_values
from blockframes.operators.tables import is_coinbase_input

OUTPOINT = ["txid", "output_index"]


def outpoints(outputs: DataFrame) -> DataFrame:
    """One row per outpoint: value, script and the earliest time of a block holding it."""
    return (outputs.groupBy(*OUTPOINT)
            .agg(F.max("value").alias("value"), F.max("script").alias("script"),
                 F.min("time").alias("first_time")))


def spent_outpoints(inputs: DataFrame) -> DataFrame:
    """Distinct outpoints named by any input (``txid, output_index`` columns)."""
    return (inputs.select(F.col("prev_txid").alias("txid"),
                          F.col("prev_index").alias("output_index"))
            .distinct())


def with_spent_flag(points: DataFrame, inputs: DataFrame) -> DataFrame:
    """Adds ``spent``: true if any input names the outpoint."""
    spent = spent_outpoints(inputs).withColumn("spent", F.lit(True))
    keyed = points.withColumn("output_index", F.col("output_index").cast("bigint"))
    return (keyed.join(spent, OUTPOINT, "left")
            .withColumn("spent", F.coalesce("spent", F.lit(False)))
            .withColumn("output_index", F.col("output_index").cast("int")))


def unspent(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Outpoints no input names: ``txid, output_index, value, script, first_time``."""
    keyed = outpoints(outputs).withColumn("output_index", F.col("output_index").cast("bigint"))
    return (keyed.join(spent_outpoints(inputs), OUTPOINT, "left_anti")
            .withColumn("output_index", F.col("output_index").cast("int")))


def resolved_inputs(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Non-coinbase inputs whose outpoint exists, with the value and creation time.

    Columns: ``block_hash, time, tx_index, txid, input_index, prev_txid,
    prev_index, value, prev_script, created_time``.
    """
    points = (outpoints(outputs)
              .select(F.col("txid").alias("prev_txid"),
                      F.col("output_index").cast("bigint").alias("prev_index"),
                      "value", F.col("script").alias("prev_script"),
                      F.col("first_time").alias("created_time")))
    return (inputs.where(~is_coinbase_input())
            .select("block_hash", "time", "tx_index", "txid", "input_index",
                    "prev_txid", "prev_index")
            .join(points, ["prev_txid", "prev_index"]))


def tx_input_totals(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per txid: ``n_inputs`` and ``input_total`` (null unless every input is valued).

    Copies of a transaction in several blocks have identical inputs, so the
    inputs are collected as a set of ``(input_index, value)`` per txid: one
    shuffle by txid, with sets bounded by one transaction's inputs.
    """
    valued = input_values(inputs, outputs, keep=("txid",))
    per_tx = (valued.groupBy("txid")
              .agg(F.collect_set(F.struct("input_index", "value")).alias("ins")))
    return per_tx.select(
        "txid",
        F.size("ins").alias("n_inputs"),
        F.when(F.forall("ins", lambda x: x["value"].isNotNull()),
               F.aggregate("ins", F.lit(0).cast("bigint"), lambda a, x: a + x["value"]))
        .alias("input_total"))


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """One row per txid: shape, output total, earliest block time, and whether
    it is the first transaction of any block holding it."""
    return (transactions.groupBy("txid")
            .agg(F.max("n_inputs").alias("n_inputs"),
                 F.max("n_outputs").alias("n_outputs"),
                 F.max("tx_size").alias("tx_size"),
                 F.max("output_total").alias("output_total"),
                 F.min("time").alias("first_time"),
                 F.max((F.col("tx_index") == 0).cast("int")).cast("boolean").alias("is_first")))


def tx_fees(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Per distinct non-first txid: sizes, totals, fee and fee per byte.

    ``keep`` names extra columns of :func:`distinct_transactions` to carry
    along (``first_time``, the earliest block time holding the transaction).
    """
    txs = distinct_transactions(transactions).where(~F.col("is_first"))
    totals = tx_input_totals(inputs, outputs).select("txid", "input_total")
    fee = F.col("input_total") - F.col("output_total")
    return (txs.join(totals, "txid", "left")
            .select("txid", F.col("n_inputs").cast("int"), F.col("n_outputs").cast("int"),
                    F.col("tx_size").cast("int"), "input_total", "output_total",
                    fee.alias("fee"),
                    (fee.cast("double") / F.col("tx_size")).alias("fee_per_byte"), *keep))


def output_spenders(best: DataFrame, transactions: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every output with the input that spends it.

    Columns: ``block_hash, tx_index, output_index``; ``n_spenders``, the number of transactions that spend the output;
    and ``spending_txid, spending_index, confirmed`` of one of them, null if there is none. Of several a confirmed one, in a
    block of ``best``, comes first, then the smallest txid.
    """
    confirmed = (transactions.select("txid", "block_hash").join(best.select("block_hash"), "block_hash", "left_semi")
                 .select("txid").distinct().withColumn("confirmed", F.lit(True)))
    spends = (inputs.where(~is_coinbase_input()).groupBy("txid", "prev_txid", "prev_index").agg(F.min("input_index").alias("input_index"))
              .join(confirmed, "txid", "left"))
    first = F.min(F.struct(F.col("confirmed").isNull().alias("open"), "txid", "input_index")).alias("first")
    spent = (spends.groupBy(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("place"))
             .agg(F.count(F.lit(1)).alias("n_spenders"), first))
    return (outputs.select("block_hash", "tx_index", "output_index", "txid", F.col("output_index").cast("bigint").alias("place"))
            .join(spent, ["txid", "place"], "left")
            .select("block_hash", "tx_index", "output_index", F.coalesce("n_spenders", F.lit(0)).alias("n_spenders"),
                    F.col("first.txid").alias("spending_txid"), F.col("first.input_index").alias("spending_index"),
                    (~F.col("first.open")).alias("confirmed")))
