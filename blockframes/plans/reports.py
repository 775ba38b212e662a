"""Reports over a warehouse folder of archives, payloads and the object inventory.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame with display columns: hashes and
scripts as lowercase hex, amounts as integer satoshis, times as epoch seconds.

Unless a report says otherwise it works on *distinct valid blocks of both
archives*: records that decode, one row per block hash however many copies
the crawls delivered (see :mod:`blockframes.plans.chain`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockframes.functions.codec import epoch_day, epoch_month, hex_str
from blockframes.functions.scripts import (
    carried_data, compact_target, is_data_carrier, script_type)
from blockframes.operators import ledger, tables
from blockframes.operators.decode import block_headers as decode_headers
from blockframes.operators.decode import block_headers_display
from blockframes.operators.spends import input_values as value_inputs
from blockframes.operators.vectors import (
    block_vectors as collect_vectors, entries_text, packed_payloads)
from blockframes.plans.chain import Chain, open_chain
from blockframes.session import settle
from blockframes.sources.warehouse import Warehouse


def _chain(spark: SparkSession, root: str) -> Chain:
    return open_chain(spark, root)


def _archive_records(chain: Chain, source: str = "block_archive") -> DataFrame:
    return tables.valid_records(chain.records.where(F.col("source") == source))


# --- Decoded tables ---------------------------------------------------------

def block_headers(spark: SparkSession, root: str) -> DataFrame:
    """Frame and header fields of every archive record that holds a header."""
    return block_headers_display(decode_headers(Warehouse(spark, root).table("block_archive")))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of every valid archive record (repeated records repeat)."""
    return tables.transactions_display(tables.transactions(_archive_records(_chain(spark, root))))


def tx_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Every input of every valid archive record, with the outpoint it spends."""
    return tables.tx_inputs_display(tables.tx_inputs(_archive_records(_chain(spark, root))))


def tx_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Every output of every valid archive record, with amount and locking script."""
    return tables.tx_outputs_display(tables.tx_outputs(_archive_records(_chain(spark, root))))


def malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive records that do not decode as a block, with the reason."""
    recs = _chain(spark, root).records
    return recs.where(~F.col("valid")).select(
        "source", hex_str("record_sha256").alias("record_sha256"), "record_size", "reason")


def block_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct valid record content: declared length, root, magic and padding checks."""
    recs = tables.valid_records(_chain(spark, root).records)
    checked = recs.select(
        "record_sha256", "block_hash", "magic",
        (F.col("block_length") == F.col("parsed_length") - 8).alias("length_ok"),
        (F.col("record_size") - F.col("parsed_length")).alias("trailing_bytes"),
        (F.col("merkle_root") == F.col("computed_merkle_root")).alias("merkle_ok"))
    return (checked.groupBy("record_sha256")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first(F.struct("block_hash", "magic", "length_ok", "trailing_bytes",
                                  "merkle_ok")).alias("c"))
            .select(hex_str("record_sha256").alias("record_sha256"), "copies",
                    hex_str("c.block_hash").alias("block_hash"),
                    hex_str("c.magic").alias("magic"), "c.length_ok",
                    "c.trailing_bytes", "c.merkle_ok"))


def duplicate_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Block hashes carried by two or more records, and whether the copies differ."""
    recs = _chain(spark, root).records.where(F.col("block_hash").isNotNull())
    return (recs.groupBy("block_hash")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("record_sha256").alias("distinct_contents"),
                 (F.count_distinct("source") > 1).alias("in_both"))
            .where(F.col("records") >= 2)
            .select(hex_str("block_hash").alias("block_hash"), "records",
                    "distinct_contents", "in_both"))


# --- Input values and vectors -----------------------------------------------

def _values(chain: Chain) -> DataFrame:
    return value_inputs(chain.inputs, chain.outputs)


def input_values(spark: SparkSession, root: str) -> DataFrame:
    """Each input of each distinct block, valued by the output it spends."""
    return _values(_chain(spark, root)).select(
        hex_str("block_hash").alias("block_hash"), "tx_index", "input_index", "value", "status")


def block_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each block's inputs as one list of (tx_index, input_index, value), in order."""
    return collect_vectors(_values(_chain(spark, root))).select(
        hex_str("block_hash").alias("block_hash"), "entries")


def input_payloads(spark: SparkSession, root: str, width: int = 8) -> DataFrame:
    """``block_hash, n_inputs, payload_hex``: values packed ``width`` bytes each."""
    return packed_payloads(collect_vectors(_values(_chain(spark, root))), width).select(
        hex_str("block_hash").alias("block_hash"), "n_inputs", "payload_hex")


def block_payloads_32(spark: SparkSession, root: str) -> DataFrame:
    """Per-block vectors packed into 4-byte words (low four bytes of each value)."""
    return input_payloads(spark, root, width=4)


def block_vector_text(spark: SparkSession, root: str) -> DataFrame:
    """Per-block vectors rendered ``(i,j,value)|...`` for inspection."""
    return collect_vectors(_values(_chain(spark, root))).select(
        hex_str("block_hash").alias("block_hash"), entries_text("entries").alias("entries_text"))


def input_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the spending block: resolved, coinbase and missing inputs."""
    chain = _chain(spark, root)
    v = value_inputs(chain.inputs, chain.outputs, keep=("time",))
    counts = (v.groupBy(epoch_day("time").alias("day"))
              .agg(F.count(F.when(F.col("status") == "resolved", 1)).alias("resolved"),
                   F.count(F.when(F.col("status") == "coinbase", 1)).alias("coinbase"),
                   F.count(F.when(F.col("status") == "missing", 1)).alias("missing"),
                   F.coalesce(F.sum("value"), F.lit(0)).alias("resolved_value")))
    denom = F.col("resolved") + F.col("missing")
    return counts.withColumn(
        "missing_share", F.when(denom > 0, F.col("missing") / denom))


def spend_delays(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between the earliest block holding a spent output and the spending block."""
    chain = _chain(spark, root)
    r = ledger.resolved_inputs(chain.inputs, chain.outputs)
    return r.select(hex_str("block_hash").alias("block_hash"), "tx_index", "input_index",
                    "value", (F.col("time") - F.col("created_time")).alias("delay_seconds"))


def coin_days_destroyed(spark: SparkSession, root: str) -> DataFrame:
    """Per block: value-weighted age, in coin-days, of the coins it spends."""
    chain = _chain(spark, root)
    r = ledger.resolved_inputs(chain.inputs, chain.outputs)
    per_block = r.groupBy("block_hash").agg(
        F.count(F.lit(1)).alias("resolved_inputs"),
        F.sum((F.col("value") / 1e8) * ((F.col("time") - F.col("created_time")) / 86400.0))
        .alias("coin_days"))
    return (chain.blocks.select("block_hash").join(per_block, "block_hash", "left")
            .select(hex_str("block_hash").alias("block_hash"),
                    F.coalesce("resolved_inputs", F.lit(0)).alias("resolved_inputs"),
                    F.coalesce("coin_days", F.lit(0.0)).alias("coin_days")))


# --- Block-level reports ----------------------------------------------------

def daily_chain_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: blocks, transactions, inputs, outputs, output value and bytes."""
    return daily_totals(_chain(spark, root).blocks)


def daily_totals(blocks: DataFrame) -> DataFrame:
    return (blocks.groupBy(epoch_day("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_blocks"),
                 F.sum("n_tx").cast("bigint").alias("n_transactions"),
                 F.sum("n_inputs").alias("n_inputs"),
                 F.sum("n_outputs").alias("n_outputs"),
                 F.sum("output_value").alias("output_value"),
                 F.sum("parsed_length").alias("block_bytes")))

# The serialized block size limit in bytes, the fill counted as near it, and
# the archive frame (magic and length) that precedes each block.
MAX_BLOCK_BYTES = 1_000_000
NEAR_FULL = 0.95
FRAME_BYTES = 8


def block_space_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: how full distinct blocks were against the size limit.

    A block's size runs from its header through its last transaction, without
    the archive frame. Reports the day's blocks, total, mean and largest size,
    the mean fill of the 1,000,000-byte limit, the blocks at least 95% full and
    the blocks over the limit. One map-side-combining aggregation by day.
    """
    size = F.col("parsed_length") - FRAME_BYTES
    return (_chain(spark, root).blocks
            .groupBy(epoch_day("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_blocks"),
                 F.sum(size).alias("total_bytes"),
                 F.avg(size).alias("mean_block_bytes"),
                 F.max(size).alias("max_block_bytes"),
                 F.avg(size / MAX_BLOCK_BYTES).alias("mean_fill"),
                 F.count(F.when(size >= NEAR_FULL * MAX_BLOCK_BYTES, 1)).alias("n_near_full"),
                 F.count(F.when(size > MAX_BLOCK_BYTES, 1)).alias("n_oversized")))


def header_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per month and version: blocks, distinct targets, time range, out-of-order times."""
    blocks = _chain(spark, root).blocks
    parents = blocks.select(F.col("block_hash").alias("prev_block_hash"),
                            F.col("time").alias("parent_time"))
    b = blocks.join(parents, "prev_block_hash", "left")
    return (b.groupBy(epoch_month("time").alias("month"), "version")
            .agg(F.count(F.lit(1)).alias("n_blocks"),
                 F.count_distinct("bits").alias("distinct_bits"),
                 F.min("time").alias("min_time"), F.max("time").alias("max_time"),
                 F.count(F.when(F.col("time") < F.col("parent_time"), 1)).alias("out_of_order")))


def block_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between each block and its parent, where the parent is present."""
    blocks = _chain(spark, root).blocks
    parents = blocks.select(F.col("block_hash").alias("prev_block_hash"),
                            F.col("time").alias("parent_time"))
    return (blocks.join(parents, "prev_block_hash")
            .select(hex_str("block_hash").alias("block_hash"),
                    hex_str("prev_block_hash").alias("parent_hash"),
                    (F.col("time") - F.col("parent_time")).alias("interval_seconds")))


def block_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Each block's compact target as a full target and a difficulty figure."""
    blocks = _chain(spark, root).blocks
    return blocks.select(hex_str("block_hash").alias("block_hash"),
                         hex_str("bits").alias("bits_hex"),
                         compact_target("bits").alias("t")).select(
        "block_hash", "bits_hex", "t.target_hex", "t.difficulty")


def chain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Parents that blocks of the main archive name but the archive lacks."""
    blocks = _chain(spark, root).blocks.where(F.array_contains("sources", "block_archive"))
    known = blocks.select(F.col("block_hash").alias("prev_block_hash"))
    return (blocks.join(known, "prev_block_hash", "left_anti")
            .groupBy("prev_block_hash")
            .agg(F.count(F.lit(1)).alias("n_children"),
                 F.min("time").alias("earliest_child_time"))
            .select(hex_str("prev_block_hash").alias("parent_hash"), "n_children",
                    "earliest_child_time"))


def miner_shares(spark: SparkSession, root: str) -> DataFrame:
    """Blocks attributed to the script their coinbase pays most, with each payee's share."""
    chain = _chain(spark, root)
    coinbase_outs = chain.outputs.where(F.col("tx_index") == 0)
    payee = (coinbase_outs.groupBy("block_hash")
             .agg(F.max_by("script", F.struct(F.col("value"), -F.col("output_index")))
                  .alias("script"),
                  F.first("time").alias("time")))
    total = chain.blocks.select(F.count(F.lit(1))).scalar()
    return (payee.groupBy("script")
            .agg(F.count(F.lit(1)).alias("n_blocks"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"))
            .select(hex_str("script").alias("script"), "n_blocks",
                    (F.col("n_blocks") / total).alias("share"), "first_time", "last_time"))


# --- Transactions -----------------------------------------------------------

# Input sequence numbers below this signal that the transaction may be replaced.
REPLACEABLE_BELOW = 0xFFFFFFFE


def tx_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Per month of a transaction's earliest block and per transaction version:
    distinct transactions and how many signal replaceability (some input's
    sequence is below 0xfffffffe), to follow how new transaction features
    spread.

    Signalling inputs are filtered at the scan and reduced to distinct txids
    before the join; transactions are reduced to one row per txid map-side.
    """
    chain = _chain(spark, root)
    txs = (chain.transactions.groupBy("txid")
           .agg(F.max("tx_version").alias("tx_version"), F.min("time").alias("first_time")))
    signals = (chain.inputs.where(F.col("sequence") < REPLACEABLE_BELOW)
               .select("txid").distinct().withColumn("replaceable", F.lit(True)))
    return (txs.join(signals, "txid", "left")
            .groupBy(epoch_month("first_time").alias("month"), "tx_version")
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.count(F.when(F.col("replaceable"), 1)).alias("n_replaceable"))
            .withColumn("replaceable_share",
                        F.col("n_replaceable") / F.col("n_transactions")))


def tx_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transactions by power-of-two size bucket."""
    txs = ledger.distinct_transactions(_chain(spark, root).transactions)
    # The largest power of two not above the size: 1 shifted by bit length - 1.
    bucket = F.expr("shiftleft(cast(1 AS BIGINT), length(bin(tx_size)) - 1)")
    return (txs.groupBy(bucket.alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.count(F.when(F.col("is_first"), 1)).alias("coinbase_transactions"),
                 F.sum("tx_size").cast("bigint").alias("total_bytes")))


def duplicate_txids(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids found in more than one distinct block."""
    txs = _chain(spark, root).transactions
    return (txs.groupBy("txid")
            .agg(F.array_sort(F.collect_set(hex_str("block_hash"))).alias("block_hashes"),
                 F.bool_and(F.col("tx_index") == 0).alias("is_coinbase"))
            .where(F.size("block_hashes") >= 2)
            .select(hex_str("txid").alias("txid"),
                    F.size("block_hashes").cast("bigint").alias("n_blocks"),
                    "block_hashes", "is_coinbase"))


def tx_fees(spark: SparkSession, root: str) -> DataFrame:
    """Input total, output total, fee and fee per byte of each distinct non-first transaction."""
    chain = _chain(spark, root)
    return ledger.tx_fees(chain.transactions, chain.inputs, chain.outputs).withColumn(
        "txid", hex_str("txid"))


def value_overspends(spark: SparkSession, root: str) -> DataFrame:
    """Fully valued non-first transactions paying out more than they spend."""
    chain = _chain(spark, root)
    f = ledger.tx_fees(chain.transactions, chain.inputs, chain.outputs)
    return (f.where(F.col("output_total") > F.col("input_total"))
            .select(hex_str("txid").alias("txid"), "input_total", "output_total",
                    (F.col("output_total") - F.col("input_total")).alias("excess")))

def fee_rate_daily(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of a transaction's earliest block: fee-per-byte percentiles.

    Covers distinct non-first transactions whose every input is valued. Counts,
    totals and the mean rate (fees over bytes) are exact; the 10th, 50th and
    90th percentiles come from ``percentile_approx``, whose rank error is at
    most the day's count divided by ``accuracy``. Its summaries merge map-side,
    so a day holding most transactions never gathers their rates in one task.
    Transactions paying out more than they spend count in ``n_overspending``
    and enter the percentiles with their negative rates.
    """
    chain = _chain(spark, root)
    fees = (ledger.tx_fees(chain.transactions, chain.inputs, chain.outputs, keep=("first_time",))
            .where(F.col("fee").isNotNull()))
    rates = F.percentile_approx("fee_per_byte", [0.1, 0.5, 0.9], accuracy)
    per_day = (fees.groupBy(epoch_day("first_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_transactions"),
                    F.sum("fee").alias("total_fees"),
                    F.sum("tx_size").alias("total_bytes"),
                    F.count(F.when(F.col("fee") < 0, 1)).alias("n_overspending"),
                    rates.alias("rates")))
    return per_day.select(
        "day", "n_transactions", "total_fees", "total_bytes",
        (F.col("total_fees") / F.col("total_bytes")).alias("mean_fee_per_byte"),
        F.col("rates")[0].alias("fee_per_byte_p10"),
        F.col("rates")[1].alias("fee_per_byte_p50"),
        F.col("rates")[2].alias("fee_per_byte_p90"),
        "n_overspending")


def block_fees(spark: SparkSession, root: str) -> DataFrame:
    """Per block: known fees, transactions of unknown fee and what the coinbase claims."""
    chain = _chain(spark, root)
    fees = ledger.tx_fees(chain.transactions, chain.inputs, chain.outputs).select("txid", "fee")
    txs = chain.transactions.select("block_hash", "tx_index", "txid", "output_total")
    per_block = (txs.join(fees, "txid", "left")
                 .groupBy("block_hash")
                 .agg(F.count(F.lit(1)).alias("n_transactions"),
                      F.coalesce(F.sum(F.when(F.col("tx_index") > 0, F.col("fee"))), F.lit(0))
                      .alias("known_fees"),
                      F.count(F.when((F.col("tx_index") > 0) & F.col("fee").isNull(), 1))
                      .alias("unknown_fee_txs"),
                      F.max(F.when(F.col("tx_index") == 0, F.col("output_total")))
                      .alias("coinbase_value")))
    return per_block.select(hex_str("block_hash").alias("block_hash"), "n_transactions",
                            "known_fees", "unknown_fee_txs", "coinbase_value",
                            (F.col("coinbase_value") - F.col("known_fees")).alias("claimed_subsidy"))


def large_transfers(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` non-coinbase transactions by output total."""
    txs = ledger.distinct_transactions(_chain(spark, root).transactions).where(~F.col("is_first"))
    best = txs.orderBy(F.col("output_total").desc(), F.col("txid").asc()).limit(top)
    w = Window.orderBy(F.col("output_total").desc(), F.col("txid").asc())
    return best.select(F.row_number().over(w).alias("rank"), hex_str("txid").alias("txid"),
                       "output_total", F.col("n_outputs").cast("int"), "first_time")


def double_spends(spark: SparkSession, root: str) -> DataFrame:
    """Outpoints named by inputs of two or more distinct transactions."""
    ins = _chain(spark, root).inputs.where(~tables.is_coinbase_input())
    per_point = (ins.groupBy("prev_txid", "prev_index")
                 .agg(F.array_sort(F.collect_set("txid")).alias("spenders"),
                      F.size(F.collect_set("block_hash")).cast("bigint").alias("n_blocks"))
                 .where(F.size("spenders") >= 2))
    return per_point.select(hex_str("prev_txid").alias("prev_txid"), "prev_index",
                            F.size("spenders").cast("bigint").alias("n_spending_txids"),
                            "n_blocks",
                            F.transform("spenders", lambda t: F.lower(F.hex(t)))
                            .alias("spending_txids"))


def missing_prevouts(spark: SparkSession, root: str) -> DataFrame:
    """Outpoints inputs spend that no output in the data provides."""
    chain = _chain(spark, root)
    points = ledger.outpoints(chain.outputs).select(
        F.col("txid").alias("prev_txid"),
        F.col("output_index").cast("bigint").alias("prev_index"))
    ins = chain.inputs.where(~tables.is_coinbase_input())
    return (ins.join(points, ["prev_txid", "prev_index"], "left_anti")
            .groupBy("prev_txid", "prev_index")
            .agg(F.count(F.lit(1)).alias("n_inputs"),
                 F.count_distinct("block_hash").alias("n_blocks"))
            .select(hex_str("prev_txid").alias("prev_txid"), "prev_index", "n_inputs",
                    "n_blocks"))


# --- Outputs and scripts ----------------------------------------------------

def script_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Outputs and value per standard script class (every output row of distinct blocks)."""
    outs = _chain(spark, root).outputs
    return (outs.groupBy(script_type("script").alias("script_type"))
            .agg(F.count(F.lit(1)).alias("n_outputs"), F.sum("value").alias("total_value")))

def script_type_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the earliest block holding them: outputs and value by
    standard script class, with each class's share of the month's outputs, to
    follow how new output types spread. Outputs are counted once per outpoint.
    """
    points = ledger.outpoints(_chain(spark, root).outputs)
    per_class = (points.groupBy(epoch_month("first_time").alias("month"),
                                script_type("script").alias("script_type"))
                 .agg(F.count(F.lit(1)).alias("n_outputs"), F.sum("value").alias("total_value")))
    month_total = F.sum("n_outputs").over(Window.partitionBy("month"))
    return per_class.withColumn("output_share", F.col("n_outputs") / month_total)


def data_carrier_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Outputs whose script starts with ``6a``, with the data bytes they carry."""
    points = ledger.outpoints(_chain(spark, root).outputs).where(is_data_carrier("script"))
    data = carried_data("script")
    return points.select(hex_str("txid").alias("txid"), "output_index", "value",
                         F.lower(F.hex(data)).alias("data_hex"),
                         F.length(data).alias("data_length"))

def data_carrier_protocols(spark: SparkSession, root: str, tag_bytes: int = 4) -> DataFrame:
    """Per month of the earliest block holding them: data-carrier outputs
    grouped by the first ``tag_bytes`` bytes of the data they carry (shorter
    data is its own tag), with output count, data bytes and value.

    Protocols that embed data usually open it with a fixed marker, so the tag
    shows which protocols used the chain and how much. Outputs are counted once
    per outpoint; the grouping combines map-side, so one dominant protocol is
    summed across tasks before its single final row.
    """
    points = ledger.outpoints(_chain(spark, root).outputs).where(is_data_carrier("script"))
    data = carried_data("script")
    return (points.select(epoch_month("first_time").alias("month"),
                          F.lower(F.hex(F.substring(data, 1, tag_bytes))).alias("tag_hex"),
                          F.length(data).alias("data_length"), "value")
            .groupBy("month", "tag_hex")
            .agg(F.count(F.lit(1)).alias("n_outputs"),
                 F.sum("data_length").cast("bigint").alias("data_bytes"),
                 F.sum("value").alias("total_value")))


def dust_outputs(spark: SparkSession, root: str, threshold: int = 546) -> DataFrame:
    """Spendable outputs worth less than ``threshold`` satoshis, and whether they were spent."""
    chain = _chain(spark, root)
    points = (ledger.outpoints(chain.outputs)
              .where((F.col("value") >= 1) & (F.col("value") < threshold)
                     & ~is_data_carrier("script")))
    return ledger.with_spent_flag(points, chain.inputs).select(
        hex_str("txid").alias("txid"), "output_index", "value",
        hex_str("script").alias("script"), "spent")


def utxo_set(spark: SparkSession, root: str) -> DataFrame:
    """Outputs no input in the data spends, as at the end of the crawl."""
    chain = _chain(spark, root)
    return ledger.unspent(chain.outputs, chain.inputs).select(
        hex_str("txid").alias("txid"), "output_index", "value",
        hex_str("script").alias("script"), "first_time")

# Coin-age bands of the unspent set: (label, upper bound in days, exclusive).
AGE_BANDS = [("under 1 day", 1), ("1 day to 1 week", 7), ("1 week to 1 month", 30),
             ("1 to 6 months", 182), ("6 months to 1 year", 365),
             ("1 to 2 years", 730), ("2 years and over", None)]


def unspent_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Unspent outputs and value per coin-age band at the end of the crawl.

    An output's age is the time from the earliest block holding it to the
    latest block time in the data. The end time is one number, read with a
    global ``max`` before the profile runs; the profile itself is one
    map-side-combining aggregation over the unspent set, with one row per band
    (empty bands show zero).
    """
    chain = _chain(spark, root)
    end = chain.blocks.agg(F.max("time")).first()[0]
    age_days = (F.lit(end) - F.col("first_time")) / 86400.0
    band = F.lit(len(AGE_BANDS) - 1)
    for i, (_, upper) in reversed(list(enumerate(AGE_BANDS[:-1]))):
        band = F.when(age_days < upper, F.lit(i)).otherwise(band)
    counts = (ledger.unspent(chain.outputs, chain.inputs)
              .groupBy(band.alias("band"))
              .agg(F.count(F.lit(1)).alias("n_unspent"), F.sum("value").alias("value")))
    bands = spark.createDataFrame(
        [(i, label, lower, upper) for i, ((label, upper), lower) in enumerate(
            zip(AGE_BANDS, [0] + [u for _, u in AGE_BANDS[:-1]]))],
        "band int, age_band string, min_days int, max_days int")
    return (bands.join(counts, "band", "left")
            .select("band", "age_band", "min_days", "max_days",
                    F.coalesce("n_unspent", F.lit(0)).alias("n_unspent"),
                    F.coalesce("value", F.lit(0)).alias("value")))


def _balances(chain: Chain) -> DataFrame:
    return (ledger.unspent(chain.outputs, chain.inputs)
            .groupBy("script")
            .agg(F.count(F.lit(1)).alias("n_unspent"), F.sum("value").alias("balance")))


def script_balances(spark: SparkSession, root: str) -> DataFrame:
    """Unspent value per locking script."""
    return _balances(_chain(spark, root)).select(
        hex_str("script").alias("script"), "n_unspent", "balance")


def top_scripts_by_balance(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` locking scripts by unspent value."""
    b = _balances(_chain(spark, root)).select(
        hex_str("script").alias("script"), "balance", "n_unspent")
    best = b.orderBy(F.col("balance").desc(), F.col("script").asc()).limit(top)
    w = Window.orderBy(F.col("balance").desc(), F.col("script").asc())
    return best.select(F.row_number().over(w).alias("rank"), "script", "balance", "n_unspent")


def script_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per script: received and spent counts and values, first and last payment."""
    chain = _chain(spark, root)
    points = ledger.with_spent_flag(ledger.outpoints(chain.outputs), chain.inputs)
    return (points.groupBy("script")
            .agg(F.count(F.lit(1)).alias("n_received"),
                 F.sum("value").alias("value_received"),
                 F.count(F.when(F.col("spent"), 1)).alias("n_spent"),
                 F.coalesce(F.sum(F.when(F.col("spent"), F.col("value"))), F.lit(0))
                 .alias("value_spent"),
                 F.min("first_time").alias("first_paid"),
                 F.max("first_time").alias("last_paid"))
            .withColumn("script", hex_str("script")))

def script_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Per locking script: how many outputs, transactions and UTC days paid it.

    A script paid by more than one transaction is a reused address. Outputs
    are counted once per outpoint, dated by the earliest block holding them.
    The counts are built bottom-up (script and transaction, then script and
    day, then script), each step combining map-side, so a script paid by a
    large share of all outputs is spread over many tasks until its final sum.
    """
    points = ledger.outpoints(_chain(spark, root).outputs)
    per_tx = (points.groupBy("script", "txid")
              .agg(F.count(F.lit(1)).alias("n_outputs"), F.sum("value").alias("value"),
                   F.min("first_time").alias("first_time")))
    per_day = (per_tx.groupBy("script", epoch_day("first_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_transactions"),
                    F.sum("n_outputs").alias("n_outputs"), F.sum("value").alias("value")))
    per_script = (per_day.groupBy("script")
                  .agg(F.sum("n_outputs").alias("n_outputs"),
                       F.sum("n_transactions").alias("n_transactions"),
                       F.count(F.lit(1)).alias("n_days"),
                       F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                       F.sum("value").alias("total_received")))
    return per_script.select(
        hex_str("script").alias("script"), script_type("script").alias("script_type"),
        "n_outputs", "n_transactions", "n_days", "first_day", "last_day", "total_received",
        (F.col("n_transactions") > 1).alias("is_reused"))


def tx_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Funding → spending transaction edges with input counts and value moved."""
    chain = _chain(spark, root)
    r = ledger.resolved_inputs(chain.inputs, chain.outputs)
    return (r.groupBy("prev_txid", "txid")
            .agg(F.collect_set(F.struct("input_index", "value")).alias("ins"))
            .select(hex_str("prev_txid").alias("funding_txid"),
                    hex_str("txid").alias("spending_txid"),
                    F.size("ins").cast("bigint").alias("n_inputs"),
                    F.aggregate("ins", F.lit(0).cast("bigint"), lambda a, x: a + x["value"])
                    .alias("value")))


# --- Payloads and the object store ------------------------------------------

def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).table("block_payloads")


def object_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each payload row's object key, MD5 and size, before publishing."""
    from blockframes.operators.publish import object_manifest as manifest
    return manifest(_payloads(spark, root)).select(
        "object_key", "md5", "size", F.lower(F.hex("payload")).alias("payload_hex"))


def changed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Payloads whose stored object is absent or differs; nothing is written."""
    from blockframes.operators import publish as pub
    inventory = Warehouse(spark, root).table("object_inventory")
    return pub.changed_objects(pub.object_manifest(_payloads(spark, root)),
                               pub.inventory_listing(inventory))


def publish_actions(spark: SparkSession, root: str) -> DataFrame:
    """What a publish run would do per key: skipped, written or conflict."""
    from blockframes.operators import publish as pub
    inventory = Warehouse(spark, root).table("object_inventory")
    return pub.publish_plan(pub.object_manifest(_payloads(spark, root)),
                            pub.inventory_listing(inventory))


def object_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per stored key: versions, delete markers, distinct contents, first and last write."""
    inv = Warehouse(spark, root).table("object_inventory").dropDuplicates(
        ["object_key", "version_id"])
    return (inv.groupBy("object_key")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count(F.when(F.col("is_delete_marker"), 1)).alias("delete_markers"),
                 F.count_distinct("etag").alias("distinct_etags"),
                 F.min("last_modified").alias("first_written"),
                 F.max("last_modified").alias("last_written"),
                 F.bool_or(F.col("is_latest") & ~F.col("is_delete_marker")).alias("present")))


def orphan_objects(spark: SparkSession, root: str) -> DataFrame:
    """Current stored objects that no payload names, classified by key shape."""
    from blockframes.operators.publish import object_key
    w = Warehouse(spark, root)
    inv = w.table("object_inventory").where(F.col("is_latest") & ~F.col("is_delete_marker"))
    named = w.table("block_payloads").select(object_key(F.col("block_hash")).alias("object_key"))
    kind = (F.when(F.col("object_key").rlike("^networks/f9beb4d9/blocks/[0-9a-f]{64}/txins\\z"),
                   "txins")
            .when(F.col("object_key").rlike("^networks/[0-9a-f]{8}/blocks/[0-9a-f]{64}/txins\\z"),
                  "other_network")
            .otherwise("other"))
    return (inv.join(named, "object_key", "left_anti")
            .dropDuplicates(["object_key"])
            .select("object_key", "size", "etag", "last_modified", kind.alias("kind")))


def payload_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct archive blocks with no payload yet, so only those need computing."""
    blocks = _chain(spark, root).blocks.withColumn("key", hex_str("block_hash"))
    have = _payloads(spark, root).select(F.col("block_hash").alias("key"))
    return (blocks.join(have, "key", "left_anti")
            .select(F.col("key").alias("block_hash"),
                    F.when(F.array_contains("sources", "block_archive"), "block_archive")
                    .otherwise("late_blocks").alias("source"),
                    "n_inputs", "time"))


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored payloads compared with freshly computed ones: current, stale or unknown."""
    fresh = (packed_payloads(collect_vectors(_values(_chain(spark, root))))
             .select(hex_str("block_hash").alias("block_hash"),
                     F.col("n_inputs").alias("fresh_inputs"),
                     F.col("payload_hex").alias("fresh_hex")))
    stored = (_payloads(spark, root)
              .select("block_hash", F.lower(F.hex("payload")).alias("payload_hex"))
              .distinct())
    state = (F.when(F.col("fresh_hex").isNull(), "unknown_block")
             .when(F.col("payload_hex") == F.col("fresh_hex"), "current")
             .when(F.length("payload_hex") != F.length("fresh_hex"), "length_differs")
             .otherwise("values_differ"))
    return (stored.join(fresh, "block_hash", "left")
            .select("block_hash", "payload_hex", state.alias("state"), "fresh_inputs"))


# --- Block trees ------------------------------------------------------------

def _tree(spark: SparkSession, root: str):
    """Distinct blocks with work, their ancestry, jump tables and each tree's best tip."""
    from blockframes.operators import chaintree
    from blockframes.session import cut_lineage
    blocks = cut_lineage(_chain(spark, root).blocks.select(
        "block_hash", "prev_block_hash", "time",
        compact_target("bits")["work"].alias("work")))
    state, jumps = chaintree.ancestry_with_jumps(blocks)
    tips = chaintree.best_tips(state, blocks)
    return blocks, state, tips, jumps


def chain_heights(spark: SparkSession, root: str) -> DataFrame:
    """Height of every distinct block above the root its parent links reach."""
    from blockframes.operators import chaintree
    state = chaintree.ancestry(_chain(spark, root).blocks, work=None)
    return state.select(hex_str("block_hash").alias("block_hash"), "height",
                        hex_str("root_hash").alias("root_hash"))


def _best_chain_nodes(spark: SparkSession, root: str):
    from blockframes.operators import chaintree
    blocks, state, tips, jumps = _tree(spark, root)
    on_chain = chaintree.path_to_root(tips.select(F.col("tip").alias("node")), jumps)
    return blocks, state, tips, jumps, on_chain


def best_chain(spark: SparkSession, root: str) -> DataFrame:
    """The blocks from each tree's root to its best tip (most accumulated work)."""
    _, state, _, _, on_chain = _best_chain_nodes(spark, root)
    return (state.join(on_chain.withColumnRenamed("node", "block_hash"), "block_hash")
            .select(hex_str("block_hash").alias("block_hash"),
                    hex_str("root_hash").alias("root_hash"), "height", "chainwork"))


def stale_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks off their tree's best chain, with the best-chain block they branch from."""
    from blockframes.operators import chaintree
    _, state, _, jumps, on_chain = _best_chain_nodes(spark, root)
    off = state.select(F.col("block_hash").alias("node")).join(on_chain, "node", "left_anti")
    forks = chaintree.nearest_marked_ancestor(off, jumps, on_chain)
    heights = state.select(F.col("block_hash").alias("fork"), F.col("height").alias("fork_height"))
    return (forks.join(state.withColumnRenamed("block_hash", "node"), "node")
            .join(heights, "fork")
            .select(hex_str("node").alias("block_hash"), "height",
                    hex_str("fork").alias("fork_hash"),
                    (F.col("height") - F.col("fork_height")).alias("branch_length")))

def fork_points(spark: SparkSession, root: str) -> DataFrame:
    """Per best-chain block that stale branches leave from: how many branches
    start there, how many stale blocks they hold, the longest one and the time
    span of its blocks, to study how often and how long forks lasted.

    Each stale block finds its fork by the same jump-table search as
    ``stale_blocks``; the profile is one aggregation by fork over stale blocks.
    """
    from blockframes.operators import chaintree
    blocks, state, _, jumps, on_chain = _best_chain_nodes(spark, root)
    off = state.select(F.col("block_hash").alias("node")).join(on_chain, "node", "left_anti")
    forks = chaintree.nearest_marked_ancestor(off, jumps, on_chain)
    stale = (forks
             .join(blocks.select(F.col("block_hash").alias("node"), "prev_block_hash", "time"),
                   "node")
             .join(state.select(F.col("block_hash").alias("node"), "height"), "node"))
    per_fork = (stale.groupBy("fork")
                .agg(F.count(F.when(F.col("prev_block_hash") == F.col("fork"), 1))
                     .alias("n_branches"),
                     F.count(F.lit(1)).alias("n_stale_blocks"),
                     F.max("height").alias("max_height"),
                     F.min("time").alias("first_stale_time"),
                     F.max("time").alias("last_stale_time")))
    heights = state.select(F.col("block_hash").alias("fork"), F.col("height").alias("fork_height"))
    return (per_fork.join(heights, "fork")
            .select(hex_str("fork").alias("fork_hash"), "fork_height", "n_branches",
                    "n_stale_blocks",
                    (F.col("max_height") - F.col("fork_height")).alias("longest_branch"),
                    "first_stale_time", "last_stale_time"))


def chain_tips(spark: SparkSession, root: str) -> DataFrame:
    """Blocks no other block names as parent, with height, chainwork and best-tip flag."""
    blocks, state, tips, _ = _tree(spark, root)
    parents = blocks.select(F.col("prev_block_hash").alias("block_hash"))
    best = tips.select(F.col("tip").alias("block_hash"), F.lit(True).alias("is_best"))
    return (state.join(parents, "block_hash", "left_anti")
            .join(best, "block_hash", "left")
            .select(hex_str("block_hash").alias("block_hash"), "height", "chainwork",
                    F.coalesce("is_best", F.lit(False)).alias("is_best")))

def coinbase_maturity(spark: SparkSession, root: str, maturity: int = 100) -> DataFrame:
    """Best-chain inputs spending a coinbase output fewer than ``maturity`` blocks
    after the best-chain block that created it.

    Consensus lets a coinbase output be spent only ``maturity`` (100) blocks
    later, so every row is a rule break in the crawl's best chains. Heights are
    best-chain heights; when a coinbase txid repeats on one best chain, the
    latest creation at or below the spending block counts. Coinbase
    transactions number one per block, so the join's small side grows with the
    block count, not the transaction count; adaptive execution decides whether
    to broadcast it.
    """
    from blockframes.operators.tables import is_coinbase_input
    chain = _chain(spark, root)
    _, state, _, _, on_chain = _best_chain_nodes(spark, root)
    best = (state.join(on_chain.withColumnRenamed("node", "block_hash"), "block_hash")
            .select("block_hash", "root_hash", "height"))
    coinbases = (chain.transactions.where(F.col("tx_index") == 0)
                 .select("block_hash", F.col("txid").alias("prev_txid"))
                 .join(best, "block_hash")
                 .select("prev_txid", F.col("root_hash").alias("created_root"),
                         F.col("height").alias("created_height")))
    spends = (chain.inputs.where(~is_coinbase_input())
              .select("block_hash", "txid", "input_index", "prev_txid", "prev_index"))
    matched = (spends.join(coinbases, "prev_txid")
               .join(best, "block_hash")
               .where((F.col("created_root") == F.col("root_hash"))
                      & (F.col("created_height") <= F.col("height")))
               .groupBy("block_hash", "height", "txid", "input_index", "prev_txid", "prev_index")
               .agg(F.max("created_height").alias("created_height")))
    depth = F.col("height") - F.col("created_height")
    return (matched.where(depth < maturity)
            .select(hex_str("block_hash").alias("block_hash"), "height",
                    hex_str("txid").alias("txid"), "input_index",
                    hex_str("prev_txid").alias("coinbase_txid"), "prev_index",
                    "created_height", depth.alias("depth")))

# Lock times below this are block heights; at or above it, epoch seconds.
LOCK_TIME_THRESHOLD = 500_000_000
# The sequence number that marks an input final.
FINAL_SEQUENCE = 0xFFFFFFFF


def non_final_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose lock time has not passed at their block while some
    input's sequence is not final, so the block should not hold them.

    A lock time below 500,000,000 is a height and must be below the block's
    height; otherwise it is a time and must be below the block's time. Heights
    count from the root of the block's own tree in the archives (the genesis
    block when the crawl reaches it). Only transactions with a nonzero lock
    time meet the height join, and only non-final inputs are counted, so both
    sides shrink map-side before any shuffle.
    """
    from blockframes.operators import chaintree
    chain = _chain(spark, root)
    heights = chaintree.ancestry(chain.blocks, work=None).select("block_hash", "height")
    lock = F.col("lock_time")
    is_height = lock < LOCK_TIME_THRESHOLD
    locked = (chain.transactions.where(lock != 0)
              .select("block_hash", "time", "tx_index", "txid", "lock_time")
              .join(heights, "block_hash")
              .where(F.when(is_height, lock >= F.col("height"))
                     .otherwise(lock >= F.col("time"))))
    open_inputs = (chain.inputs.where(F.col("sequence") != FINAL_SEQUENCE)
                   .groupBy("block_hash", "tx_index")
                   .agg(F.count(F.lit(1)).alias("n_non_final_inputs")))
    return (locked.join(open_inputs, ["block_hash", "tx_index"])
            .select(hex_str("block_hash").alias("block_hash"), "height", "time", "tx_index",
                    hex_str("txid").alias("txid"), "lock_time",
                    F.when(is_height, F.lit("height")).otherwise(F.lit("time"))
                    .alias("lock_kind"),
                    "n_non_final_inputs"))

def branch_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per stale block, its transactions that spend an outpoint which the best
    chain of the same tree spends with a different transaction.

    These are the payments a reorganisation away from the stale branch undid.
    ``value_at_stake`` sums the values of the conflicting outpoints that some
    archived output provides (``n_unvalued`` counts the rest);
    ``best_chain_txids`` lists the best-chain spenders. Only inputs of stale
    blocks meet the join with best-chain inputs, so the small side is the
    stale branches; outpoints are a unique key within one best chain.
    """
    from blockframes.operators.tables import is_coinbase_input
    chain = _chain(spark, root)
    _, state, _, _, on_chain = _best_chain_nodes(spark, root)
    marked = (state.select("block_hash", "root_hash")
              .join(on_chain.select(F.col("node").alias("block_hash"), F.lit(True).alias("best")),
                    "block_hash", "left"))
    spends = (chain.inputs.where(~is_coinbase_input())
              .select("block_hash", "txid", "input_index", "prev_txid", "prev_index")
              .join(marked, "block_hash"))
    point = ["root_hash", "prev_txid", "prev_index"]
    best = (spends.where(F.col("best"))
            .select(*point, F.col("txid").alias("best_txid")))
    stale = spends.where(F.col("best").isNull()).drop("best")
    per_input = (stale.join(best, point)
                 .where(F.col("best_txid") != F.col("txid"))
                 .groupBy("block_hash", "txid", "input_index", "prev_txid", "prev_index")
                 .agg(F.collect_set("best_txid").alias("best_txids")))
    values = ledger.outpoints(chain.outputs).select(
        F.col("txid").alias("prev_txid"), F.col("output_index").cast("bigint").alias("prev_index"),
        "value")
    per_tx = (per_input.join(values, ["prev_txid", "prev_index"], "left")
              .groupBy("block_hash", "txid")
              .agg(F.count(F.lit(1)).alias("n_conflicting_inputs"),
                   F.coalesce(F.sum("value"), F.lit(0)).alias("value_at_stake"),
                   F.count(F.when(F.col("value").isNull(), 1)).alias("n_unvalued"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("best_txids"))))
                   .alias("best_txids")))
    return per_tx.select(
        hex_str("block_hash").alias("block_hash"), hex_str("txid").alias("txid"),
        "n_conflicting_inputs", "value_at_stake", "n_unvalued",
        F.transform("best_txids", lambda t: hex_str(t)).alias("best_chain_txids"))


# --- Spend graphs -----------------------------------------------------------

def _co_spent_scripts(chain: Chain) -> DataFrame:
    """``txid, script``: scripts of the outputs each non-first transaction spends."""
    r = ledger.resolved_inputs(chain.inputs.where(F.col("tx_index") > 0), chain.outputs)
    return r.select("txid", F.col("prev_script").alias("script")).distinct()


def _clusters(chain: Chain) -> DataFrame:
    """``script, cluster_id`` (binary) for every script some transaction spends."""
    from blockframes.operators.graph import connected_components
    spent = _co_spent_scripts(chain)
    # A star per transaction links its scripts without listing every pair.
    hub = spent.groupBy("txid").agg(F.min("script").alias("hub"))
    edges = spent.join(hub, "txid").select(F.col("script").alias("src"), F.col("hub").alias("dst"))
    cc = connected_components(spent.select(F.col("script").alias("node")), edges)
    return cc.select(F.col("node").alias("script"), F.col("component").alias("cluster_id"))


def script_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Scripts spent together in one transaction, grouped transitively as likely one owner."""
    cc = settle(_clusters(_chain(spark, root)), "script-clusters")
    # Written first, so that the join with a cluster of very many scripts can be split.
    sizes = settle(cc.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster-sizes")
    return cc.join(sizes, "cluster_id").select(
        hex_str("script").alias("script"), hex_str("cluster_id").alias("cluster_id"),
        "cluster_size")


def cluster_balances(spark: SparkSession, root: str) -> DataFrame:
    """Unspent value per ownership cluster; a never-spent script is its own cluster."""
    chain = _chain(spark, root)
    utxo = ledger.unspent(chain.outputs, chain.inputs)
    # Summed per script first, so a script with very many outputs meets its cluster as one row.
    per_script = utxo.groupBy("script").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("v"))
    return (per_script.join(_clusters(chain), "script", "left")
            .withColumn("cluster_id", F.coalesce("cluster_id", "script"))
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("n_scripts"), F.sum("n").alias("n_unspent"),
                 F.sum("v").alias("balance"))
            .withColumn("cluster_id", hex_str("cluster_id")))


def _most_paid_script(points: DataFrame):
    return (points.groupBy("script").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("script").asc()).limit(1)
            .select("script"))


def taint_reach(spark: SparkSession, root: str, script_hex: str | None = None) -> DataFrame:
    """Transactions reached by following value forward from those that paid a script.

    ``script_hex`` defaults to the script paid by the most outputs (ties to the
    smallest). Seeds have hops 0 and ``seed_value``, what they paid to it.
    """
    from blockframes.operators.graph import shortest_hops
    chain = _chain(spark, root)
    points = ledger.outpoints(chain.outputs)
    target = (_most_paid_script(points) if script_hex is None else
              spark.range(1).select(F.unhex(F.lit(script_hex)).alias("script")))
    paid = points.join(target, "script")
    seeds = paid.groupBy("txid").agg(F.sum("value").alias("seed_value"))
    r = ledger.resolved_inputs(chain.inputs, chain.outputs)
    edges = r.select(F.col("prev_txid").alias("src"), F.col("txid").alias("dst"))
    hops = shortest_hops(seeds.select(F.col("txid").alias("node")), edges)
    return (hops.join(seeds.withColumnRenamed("txid", "node"), "node", "left")
            .select(hex_str("node").alias("txid"), "hops",
                    F.when(F.col("hops") == 0, F.col("seed_value")).alias("seed_value")))


def script_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of locking scripts over the graph of value flowing between them."""
    from blockframes.operators.graph import pagerank
    chain = _chain(spark, root)
    nodes = chain.outputs.select(F.col("script").alias("node"))
    spent = _co_spent_scripts(chain).withColumnRenamed("script", "src")
    paid = (chain.outputs.where(F.col("tx_index") > 0)
            .select("txid", F.col("script").alias("dst")).distinct())
    # The graph is defined by its distinct (payer, payee) pairs; they are its edges.
    edges = spent.join(paid, "txid").select("src", "dst")
    ranks = pagerank(nodes, edges)
    return ranks.select(hex_str("node").alias("script"), "rank")


def spend_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, the longest chain of parents inside its own block (depth >= 1)."""
    import pandas as pd
    chain = _chain(spark, root)
    parents = (chain.inputs.select("block_hash", F.col("tx_index").alias("child"),
                                   F.col("prev_txid").alias("txid"),
                                   F.col("prev_index").alias("output_index"))
               .join(chain.outputs.select("block_hash", "txid",
                                          F.col("output_index").cast("bigint"),
                                          F.col("tx_index").alias("parent")),
                     ["block_hash", "txid", "output_index"])
               .select("block_hash", "child", "parent").distinct())

    def depths(pdf: pd.DataFrame) -> pd.DataFrame:
        up: dict[int, list[int]] = {}
        for c, p in zip(pdf["child"], pdf["parent"]):
            up.setdefault(int(c), []).append(int(p))
        memo: dict[int, int] = {}
        for start in up:
            stack = [start]
            while stack:
                node = stack[-1]
                todo = [p for p in up.get(node, []) if p not in memo and p in up]
                if todo:
                    stack.extend(todo)
                    continue
                stack.pop()
                memo[node] = 1 + max((memo.get(p, 0) for p in up.get(node, [])), default=-1)
        return pd.DataFrame({"block_hash": [pdf["block_hash"].iloc[0]] * len(memo),
                             "tx_index": list(memo), "depth": list(memo.values())})

    # One group per block, bounded by that block's transactions.
    d = parents.groupBy("block_hash").applyInPandas(
        depths, "block_hash binary, tx_index int, depth bigint")
    txids = chain.transactions.select("block_hash", "tx_index", "txid")
    return (d.where(F.col("depth") >= 1).join(txids, ["block_hash", "tx_index"])
            .select(hex_str("block_hash").alias("block_hash"), "tx_index",
                    hex_str("txid").alias("txid"), "depth"))


# --- Approximate summaries --------------------------------------------------

def approx_distinct_scripts_daily(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Per UTC day: estimated distinct output scripts (HLL sketch) and exact outputs."""
    outs = _chain(spark, root).outputs
    # The sketch skips empty inputs; a constant leading byte keeps scripts
    # distinct and makes the empty script count too.
    keyed = F.concat(F.unhex(F.lit("01")), F.col("script"))
    return (outs.groupBy(epoch_day("time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_k)).alias("approx_scripts"),
                 F.count(F.lit(1)).alias("n_outputs")))


def approx_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per month: median, 90th and 99th percentile output value (rank error 1/accuracy)."""
    outs = _chain(spark, root).outputs
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (outs.groupBy(epoch_month("time").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_outputs"), q.alias("q"))
            .select("month", "n_outputs", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_heavy_scripts(spark: SparkSession, root: str, share: float = 0.01,
                         k: int = 2000) -> DataFrame:
    """Scripts receiving at least ``share`` of all outputs, from Misra–Gries summaries.

    Counts are low by at most ``N / (k + 1)``; a script is reported when its
    estimate reaches ``share - 2.5 / (k + 1)`` of N, which keeps every script at
    ``share`` and drops every script under half of it for ``k >= 500``.
    """
    from blockframes.operators.sketches import heavy_hitters
    outs = _chain(spark, root).outputs
    total = outs.select(F.count(F.lit(1))).scalar()
    cutoff = share - 2.5 / (k + 1)
    return (heavy_hitters(outs, "script", k)
            .where(F.col("count") >= total * cutoff)
            .select(hex_str("item").alias("script"), F.col("count").alias("approx_outputs")))


def approx_block_membership(spark: SparkSession, root: str, fpp: float = 1e-4) -> DataFrame:
    """Payload keys tested against a Bloom filter of archive block hashes."""
    from blockframes.operators.sketches import bloom_filter, bloom_size, might_contain
    blocks = _chain(spark, root).blocks.select(hex_str("block_hash").alias("key"))
    m, k = bloom_size(blocks.count(), fpp)
    bloom = bloom_filter(blocks, "key", m, k)
    keys = _payloads(spark, root).select(F.col("block_hash").alias("key")).distinct()
    return might_contain(keys, "key", bloom, m, k).withColumnRenamed("key", "block_hash")
