"""Reports that follow time, value and owners through the chain."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockframes.functions.codec import double_sha256, epoch_day, hex_str
from blockframes.operators import chaintree, ledger
from blockframes.operators.tables import is_coinbase_input
from blockframes.plans.chain import open_chain
from blockframes.session import cut_lineage

#: Ancestors whose median time a block must exceed.
TIME_WINDOW = 11

BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def median_time_past(spark: SparkSession, root: str) -> DataFrame:
    """The median time of the eleven blocks before each block, and whether the block is later.

    The times of 1, 2, 4 and 8 ancestors are found by doubling and put together
    to eleven, so it takes five joins instead of eleven.
    """
    blocks = open_chain(spark, root).blocks
    times = blocks.select(F.col("block_hash").alias("anc"), F.array("time").alias("times"))
    one = cut_lineage(chaintree.parent_links(blocks).withColumnRenamed("parent", "anc").join(times, "anc", "left")
                      .select("node", "anc", F.coalesce("times", F.array().cast("array<bigint>")).alias("times")))

    def beyond(near: DataFrame, far: DataFrame) -> DataFrame:
        """The ancestors in ``near`` and those that their last one has in ``far``."""
        more = far.toDF("anc", "next", "more")
        return near.join(more, "anc", "left").select(
            "node", F.col("next").alias("anc"), F.when(F.col("more").isNull(), F.col("times"))
            .otherwise(F.concat("times", "more")).alias("times"))

    two = cut_lineage(beyond(one, one))
    eight = cut_lineage(beyond(four := cut_lineage(beyond(two, two)), four))
    window = beyond(beyond(eight, two), one).select(F.col("node").alias("block_hash"), F.sort_array("times").alias("times"))
    n = F.size("times")
    median = F.when(n > 0, F.get("times", F.floor(n / 2).cast("int")))
    return (blocks.select("block_hash", "time").join(window, "block_hash")
            .select(hex_str("block_hash").alias("block_hash"), n.alias("n_ancestors"), median.alias("median_time"),
                    (F.col("time") > median).alias("time_ok")))


def script_balance_daily(spark: SparkSession, root: str) -> DataFrame:
    """What each locking script received, spent and held at the end of each day with activity."""
    chain = open_chain(spark, root)
    points = ledger.outpoints(chain.outputs).withColumn("output_index", F.col("output_index").cast("bigint"))
    spends = (chain.inputs.where(~is_coinbase_input())
              .groupBy(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index"))
              .agg(F.min("time").alias("spent_time")))
    zero = F.lit(0).cast("bigint")
    received = points.select("script", epoch_day("first_time").alias("day"), F.col("value").alias("received"), zero.alias("spent"))
    spent = points.join(spends, ["txid", "output_index"]).select(
        "script", epoch_day("spent_time").alias("day"), zero.alias("received"), F.col("value").alias("spent"))
    # A script has at most one row a day here, so its running balance is a short window.
    daily = received.unionByName(spent).groupBy("script", "day").agg(
        F.sum("received").alias("received"), F.sum("spent").alias("spent"))
    so_far = Window.partitionBy("script").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(hex_str("script").alias("script"), "day", "received", "spent",
                        F.sum(F.col("received") - F.col("spent")).over(so_far).alias("balance"))


def base58(data: Column) -> Column:
    """Bytes as a big-endian number in base 58, with a leading 1 for each leading zero byte."""

    @F.arrow_udf("string")
    def written(column: pa.Array) -> pa.Array:
        out = []
        for value in column.to_pylist():
            number, digits = int.from_bytes(value, "big"), ""
            while number:
                number, digit = divmod(number, 58)
                digits = BASE58[digit] + digits
            out.append("1" * (len(value) - len(value.lstrip(b"\0"))) + digits)
        return pa.array(out, pa.string())

    return written(data)


def script_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The Base58Check address of each paid script that has one (pay to key hash or script hash)."""
    scripts = open_chain(spark, root).outputs.select("script").distinct().withColumn("hex", hex_str("script"))
    to_key, to_script = (F.regexp_extract("hex", rf"\A{start}([0-9a-f]{{40}}){end}\z", 1)
                         for start, end in (("76a914", "88ac"), ("a914", "87")))
    payload = F.unhex(F.when(to_key != "", F.concat(F.lit("00"), to_key)).when(to_script != "", F.concat(F.lit("05"), to_script)))
    return (scripts.withColumn("payload", payload).where(F.col("payload").isNotNull())
            .select(F.col("hex").alias("script"),
                    base58(F.concat("payload", F.substring(double_sha256(F.col("payload")), 1, 4))).alias("address")))


def peel_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of transactions that each pass a large amount on and split a smaller one off.

    A peel has one input and two outputs. It follows the peel whose larger
    output it spends; of several that do, the one with the smallest txid. The
    chains are found by pointer jumping over these links.
    """
    chain = open_chain(spark, root)
    outputs = ledger.outpoints(chain.outputs).groupBy("txid").agg(
        F.count("*").alias("n_outputs"), F.max_by("output_index", F.struct("value", -F.col("output_index"))).alias("large"),
        F.max("value").alias("passed"), F.min("value").alias("peeled"))
    inputs = (chain.inputs.groupBy("txid").agg(F.max("input_index").alias("last"), F.min(F.struct("prev_txid", "prev_index")).alias("from")))
    peels = cut_lineage(
        inputs.where("last = 0").select("txid", "from.*").where(~is_coinbase_input())
        .join(outputs.where("n_outputs = 2"), "txid").withColumn("name", hex_str("txid")))
    before = peels.select(F.col("txid").alias("prev_txid"), F.col("large").cast("bigint").alias("prev_index"))
    links = (peels.join(before, ["prev_txid", "prev_index"]).groupBy(F.col("prev_txid").alias("parent"))
             .agg(F.min_by("txid", "name").alias("txid")))
    nodes = peels.join(links, "txid", "left").select(
        F.col("txid").alias("block_hash"), F.col("parent").alias("prev_block_hash"), F.col("peeled").cast("decimal(38,0)").alias("work"))
    ends = (chaintree.ancestry(nodes).join(peels.select(F.col("txid").alias("block_hash"), "passed"), "block_hash")
            .groupBy("root_hash").agg(F.max(F.struct("height", "block_hash", "chainwork", "passed")).alias("last"))
            .where("last.height > 0"))
    return ends.select(hex_str("root_hash").alias("first_txid"), hex_str("last.block_hash").alias("last_txid"),
                       (F.col("last.height") + 1).alias("length"), F.col("last.chainwork").cast("bigint").alias("peeled_value"),
                       F.col("last.passed").alias("remaining_value"))
