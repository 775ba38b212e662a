"""Jobs over the best chains of a warehouse's block trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.functions.codec import hex_str
from blockframes.functions.scripts import compact_target
from blockframes.operators import chaintree, merkle
from blockframes.operators.ledger import output_spenders
from blockframes.operators.replay import replay
from blockframes.operators.runs import heights_from_tip, new_links, new_runs, standing
from blockframes.operators.snapshot import unspent_at_tips, write_snapshot
from blockframes.operators.tables import is_coinbase_input
from blockframes.plans.chain import Chain, open_chain
from blockframes.session import cut_lineage, new_work_path, require_shared_dir, settle


def with_work(blocks: DataFrame) -> DataFrame:
    """The columns of ``blocks`` that choose best chains."""
    return blocks.select("block_hash", "prev_block_hash", "time", compact_target("bits")["work"].alias("work"))


def job_replay_chain(spark: SparkSession, root: str) -> DataFrame:
    """Replay each tree's best chain: per block, its inputs that spend nothing or something spent, and the outputs left unspent."""
    chain = open_chain(spark, root)
    found = replay(chaintree.best_chains(with_work(chain.blocks)), chain.inputs, chain.outputs)
    return found.withColumns({c: hex_str(c) for c in ("block_hash", "root_hash")})


def job_merkle_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The branch of hashes that proves each transaction part of its block to a client that has only the header."""
    chain = open_chain(spark, root)
    return merkle.merkle_proofs(chain.blocks, chain.transactions)


def reorg_report(chain: Chain, first: str) -> DataFrame:
    """Transactions whose confirmation the blocks outside archive ``first`` bring or take.

    The first archive's blocks make a forest, to which the others are then added; the best chains
    before and after are read from it. Columns: ``txid``; ``change``, ``gained`` or ``lost``;
    ``output_value``; and ``replaced_by``, for a lost transaction the smallest other one that is now
    confirmed and spends an outpoint it spends.
    """
    early = F.array_contains("sources", first)
    blocks = cut_lineage(with_work(chain.blocks).join(chain.blocks.select("block_hash", early.alias("early")), "block_hash"))
    placed, runs = new_runs(blocks.where("early").drop("early"))
    links = cut_lineage(new_links(placed, runs, placed.sparkSession.createDataFrame([], "run binary")))
    before = heights_from_tip(placed, standing(runs, links)).where("deep is not null")
    added, more = new_runs(blocks.where("not early").drop("early"))
    placed, runs = placed.unionByName(added), cut_lineage(runs.unionByName(more))
    links = cut_lineage(links.unionByName(new_links(placed, runs, links)))
    after = heights_from_tip(placed, standing(runs, links)).where("deep is not null")
    states = before.select("block_hash", F.lit(True).alias("then"), F.lit(False).alias("now")).unionByName(
        after.select("block_hash", F.lit(False).alias("then"), F.lit(True).alias("now")))
    # A transaction may lie in several blocks, of which any confirms it.
    known = settle(chain.transactions.select("txid", "block_hash", "output_total")
                   .join(states.groupBy("block_hash").agg(F.max("then").alias("then"), F.max("now").alias("now")), "block_hash")
                   .groupBy("txid").agg(F.max("then").alias("then"), F.max("now").alias("now"), F.max("output_total").alias("output_value")),
                   "confirmed")
    changed = known.where("then != now")
    point = ["prev_txid", "prev_index"]
    spends = chain.inputs.where(~is_coinbase_input()).select("txid", *point)
    # Few transactions lose their confirmation, so their outpoints are found first.
    lost = settle(spends.join(changed.where("then").select("txid"), "txid", "left_semi").distinct(), "lost-inputs")
    rivals = (spends.join(lost.withColumnRenamed("txid", "loser"), point).where("txid != loser")
              .join(known.where("now").select("txid"), "txid", "left_semi").groupBy("loser").agg(F.min("txid").alias("replaced_by")))
    return (changed.join(rivals.withColumnRenamed("loser", "txid"), "txid", "left")
            .select("txid", F.when(F.col("now"), "gained").otherwise("lost").alias("change"), "output_value", "replaced_by"))


def job_reorg_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that gain or lose their confirmation when the later crawl is added, and what replaced the lost ones."""
    found = reorg_report(open_chain(spark, root), "block_archive")
    return found.withColumns({c: hex_str(c) for c in ("txid", "replaced_by")})


def job_utxo_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish what each best chain leaves unspent as checksummed objects; one row per object."""
    require_shared_dir(spark)
    chain = open_chain(spark, root)
    unspent = unspent_at_tips(chaintree.best_chains(with_work(chain.blocks)), chain.inputs, chain.outputs)
    return write_snapshot(unspent, new_work_path(spark, "snapshot"))


def write_output_spenders(chain: Chain, out_dir: str) -> DataFrame:
    """Write one record per block, ``block_hash`` and its ``outputs`` in order, each with the input that spends it."""
    found = output_spenders(chaintree.best_chains(with_work(chain.blocks)), chain.transactions, chain.inputs, chain.outputs)
    fields = [hex_str(c).alias(c) if c == "spending_txid" else F.col(c) for c in found.columns if c != "block_hash"]
    (found.groupBy("block_hash").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("outputs"))
     .withColumn("block_hash", hex_str("block_hash")).write.parquet(out_dir))
    return chain.blocks.sparkSession.read.parquet(out_dir)


def job_output_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Every output with the input that spends it, so that a payment can be followed forward."""
    require_shared_dir(spark)
    return write_output_spenders(open_chain(spark, root), new_work_path(spark, "output-spenders")).selectExpr("block_hash", "inline(outputs)")
