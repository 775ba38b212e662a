"""Flat tables exploded from decoded records.

All functions take a frame shaped like :func:`blockframes.operators.decode.decode_records`
(or the distinct blocks built from it) and return flat rows. Explodes are
map-side generators; no function here shuffles except :func:`distinct_blocks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframes.functions.codec import hex_str
from blockframes.session import settle, shared_dir

BLOCK_COLUMNS = [
    "block_hash", "magic", "block_length", "version", "prev_block_hash",
    "merkle_root", "time", "bits", "nonce", "record_size", "record_sha256",
    "parsed_length", "n_tx", "computed_merkle_root", "txs",
]

ZERO_HASH_HEX = "00" * 32
COINBASE_INDEX = 4294967295
#: See :func:`split_by_keys`.
KEY_BUCKETS = 1 << 20


def valid_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("valid"))


def distinct_blocks(records: DataFrame) -> DataFrame:
    """One row per block hash among valid records, whichever archive holds it.

    Copies of a block (repeated, padded or wrong-length records) carry the same
    header and transactions; the copy with the smallest record digest is kept
    so the choice is deterministic. ``records`` counts the valid copies and
    ``sources`` names the archives they came from.

    Repeated blocks are found from their hashes and digests alone. Blocks with a
    single copy, nearly all of them, then pass without being grouped or shuffled
    (:func:`split_by_keys`), however many others are repeated.
    """
    present = [c for c in BLOCK_COLUMNS if c in records.columns]
    valid = valid_records(records)
    repeated = (valid.groupBy("block_hash")
                .agg(F.count(F.lit(1)).alias("records"), F.min("record_sha256").alias("chosen"),
                     F.array_sort(F.collect_set("source")).alias("repeated_sources"))
                .where("records > 1"))
    if shared_dir(records.sparkSession):
        repeated = settle(repeated, "repeated-blocks")
    apart, others = split_by_keys(valid, repeated, "block_hash")
    single = apart.select(*present, F.lit(1).cast("bigint").alias("records"), F.array("source").alias("sources"))
    chosen = (others.join(repeated, "block_hash", "left")
              .where(F.col("records").isNull() | (F.col("record_sha256") == F.col("chosen")))
              .select(*present, F.coalesce("records", F.lit(1)).cast("bigint").alias("records"),
                      F.coalesce("repeated_sources", F.array("source")).alias("sources"))
              .dropDuplicates(["block_hash"]))
    return single.unionByName(chosen)


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` is surely not among ``keys``, and all others, without a shuffle.

    Keys are dealt to a fixed number of buckets. Only the numbers of the buckets that hold any are broadcast, so
    their size is bounded for any number of keys. A few rows share a bucket with a key by chance; they are among the others.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(KEY_BUCKETS)).alias("bucket")
    taken = F.broadcast(keys.select(bucket).distinct())
    dealt = rows.select("*", bucket)
    return dealt.join(taken, "bucket", "left_anti").drop("bucket"), dealt.join(taken, "bucket", "left_semi").drop("bucket")


def with_block_stats(blocks: DataFrame) -> DataFrame:
    """Adds per-block input and output counts and total output value, from the nested rows."""
    return blocks.withColumn(
        "n_inputs", F.aggregate("txs", F.lit(0).cast("bigint"),
                                lambda acc, t: acc + F.size(t.inputs))
    ).withColumn(
        "n_outputs", F.aggregate("txs", F.lit(0).cast("bigint"),
                                 lambda acc, t: acc + F.size(t.outputs))
    ).withColumn(
        "output_value", F.aggregate("txs", F.lit(0).cast("bigint"), lambda acc, t: acc + F.aggregate(
            t.outputs, F.lit(0).cast("bigint"), lambda a, o: a + o["value"])))


def transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction: position, id, version, size, nested inputs and outputs."""
    return (blocks.select("block_hash", "time", F.posexplode("txs").alias("tx_index", "tx"))
            .select("block_hash", "time", "tx_index", "tx.*")
            .withColumn("n_inputs", F.size("inputs"))
            .withColumn("n_outputs", F.size("outputs")))


def tx_inputs(blocks: DataFrame) -> DataFrame:
    """One row per input, with the outpoint it names."""
    return (transactions(blocks)
            .select("block_hash", "time", "tx_index", "txid",
                    F.posexplode("inputs").alias("input_index", "i"))
            .select("block_hash", "time", "tx_index", "txid", "input_index", "i.*"))


def tx_outputs(blocks: DataFrame) -> DataFrame:
    """One row per output, with its value and locking script."""
    return (transactions(blocks)
            .select("block_hash", "time", "tx_index", "txid",
                    F.posexplode("outputs").alias("output_index", "o"))
            .select("block_hash", "time", "tx_index", "txid", "output_index", "o.*"))


def is_coinbase_input(prev_txid="prev_txid", prev_index="prev_index"):
    """The null outpoint every coinbase input names: 32 zero bytes, index 2^32-1."""
    return ((F.col(prev_txid) == F.unhex(F.lit(ZERO_HASH_HEX)))
            & (F.col(prev_index) == F.lit(COINBASE_INDEX)))


def transactions_display(txs: DataFrame) -> DataFrame:
    return txs.select(hex_str("block_hash").alias("block_hash"), "tx_index",
                      hex_str("txid").alias("txid"), "tx_version", "tx_size",
                      "n_inputs", "n_outputs")


def tx_inputs_display(inputs: DataFrame) -> DataFrame:
    return inputs.select(hex_str("block_hash").alias("block_hash"), "tx_index",
                         hex_str("txid").alias("txid"), "input_index",
                         hex_str("prev_txid").alias("prev_txid"), "prev_index",
                         hex_str("script").alias("script"), "sequence")


def tx_outputs_display(outputs: DataFrame) -> DataFrame:
    return outputs.select(hex_str("block_hash").alias("block_hash"), "tx_index",
                          hex_str("txid").alias("txid"), "output_index", "value",
                          hex_str("script").alias("script"))
