"""Confirmations of every transaction, kept current while blocks stream in.

How deep a transaction lies under its tree's best tip changes with every block, for
all transactions at once. So nothing is stored per transaction but its block. Each batch adds its
blocks to the forest of :mod:`blockframes.operators.runs`, whose small tables tell where every
block stands. Earlier transactions are not touched; :func:`confirmations` puts the tables
together when they are read.

Tables under the output folder, one ``batch=<id>`` folder per batch: ``transactions``, ``arrived``,
``blocks``, ``runs``, ``links`` and ``standing``. To find parents a batch reads the short rows of
``blocks``, one per block of the history; repeated blocks are dropped by Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.functions.codec import hex_str
from blockframes.functions.scripts import compact_target
from blockframes.operators import tables
from blockframes.operators.decode import decode_records
from blockframes.operators.runs import BLOCKS, LINKS, RUNS, STANDING, heights_from_tip, new_links, new_runs, standing
from blockframes.streaming.archive_stream import _run, _write_batch, read_table, state_on_disk

TRANSACTIONS = "block_hash binary, txid binary"
ARRIVED = "block_hash binary, prev_block_hash binary, time bigint, work decimal(38,0)"


def stream_confirmations(spark: SparkSession, stream: DataFrame, out_dir: str) -> None:
    """Keep the tables behind :func:`confirmations` current from a stream of ``source, raw`` records.

    Records may come in any order and any number of times. A rerun with the same
    ``out_dir`` goes on where the last one ended; a repeated batch replaces what it wrote.
    """
    valid = tables.valid_records(decode_records(stream, include_scripts=False, include_digest=False))
    blocks = valid.select("block_hash", "prev_block_hash", "time", compact_target("bits")["work"].alias("work"),
                          F.col("txs.txid").alias("txids")).dropDuplicates(["block_hash"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        def so_far(name: str, schema: str) -> DataFrame:
            return read_table(spark, f"{out_dir}/{name}", schema).where(F.col("batch") <= batch_id).drop("batch")

        batch = batch.persist()
        _write_batch(batch.select("block_hash", F.explode("txids").alias("txid")), f"{out_dir}/transactions", batch_id)
        _write_batch(batch.drop("txids"), f"{out_dir}/arrived", batch_id)
        batch.unpersist()
        # Spark does not adapt plans to their data within a stream's own session, so blocks are read again outside it.
        placed, runs = new_runs(spark.read.schema(ARRIVED).parquet(f"{out_dir}/arrived/batch={batch_id}"))
        _write_batch(placed, f"{out_dir}/blocks", batch_id)
        _write_batch(runs, f"{out_dir}/runs", batch_id)
        earlier = read_table(spark, f"{out_dir}/links", LINKS).where(F.col("batch") < batch_id).drop("batch")
        _write_batch(new_links(so_far("blocks", BLOCKS), so_far("runs", RUNS), earlier), f"{out_dir}/links", batch_id)
        _write_batch(standing(so_far("runs", RUNS), so_far("links", LINKS)), f"{out_dir}/standing", batch_id)

    with state_on_disk(spark):
        query = (blocks.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_checkpoint")
                 .trigger(availableNow=True).start())
    _run(query)


def confirmations(spark: SparkSession, out_dir: str) -> DataFrame:
    """``txid, confirmations, block_hash`` of every transaction seen, as of the last batch.

    A transaction in its tree's best tip has 1 confirmation; one that no best-chain block holds has
    0 and no block. Of several best-chain blocks the one with most confirmations counts, then the smaller hash.
    """
    now = read_table(spark, f"{out_dir}/standing", STANDING)
    last = now.agg(F.max("batch")).first()[0]
    blocks = heights_from_tip(read_table(spark, f"{out_dir}/blocks", BLOCKS), now.where(F.col("batch") == last).drop("batch"))
    most = F.min(F.when(F.col("deep").isNotNull(), F.struct((-F.col("deep")).alias("less"), "block_hash")))
    return (read_table(spark, f"{out_dir}/transactions", TRANSACTIONS).join(blocks, "block_hash").groupBy("txid").agg(most.alias("held"))
            .select(hex_str("txid").alias("txid"), F.coalesce(-F.col("held.less"), F.lit(0)).cast("bigint").alias("confirmations"),
                    hex_str("held.block_hash").alias("block_hash")))
