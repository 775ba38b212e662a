"""End-to-end batch jobs: read archives, compute, write results to new folders.

Each ``run_*`` function takes explicit input and output locations and returns
the frame of what it wrote (read back from storage where that proves the
round trip). The ``(spark, root)`` functions below them run the job over a
warehouse folder, writing into a fresh folder under the session's checkpoint
folder, and return the result rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.functions.codec import display_hash, double_sha256, hex_str, int64_le_bytes, slice_bytes
from blockframes.operators import publish as pub
from blockframes.operators import spends, tables
from blockframes.operators.decode import block_headers as decode_headers
from blockframes.operators.decode import block_headers_display, decode_records
from blockframes.operators.rebalance import rebalance
from blockframes.operators.vectors import block_vectors, entries_text, packed_payloads, payload_problems, unpacked_payloads
from blockframes.operators.witness import decode_witness_records, witness_transactions
from blockframes.plans.chain import Chain, chain_from_raw, open_chain, spread
from blockframes.session import WorkTables, cut_lineage, new_work_path, require_shared_dir, settle
from blockframes.sources import sequencefile
from blockframes.sources.warehouse import Warehouse, union_sources

#: Magic and length before a record's block.
FRAME_BYTES = 8


def _new_dir(spark: SparkSession, name: str) -> str:
    require_shared_dir(spark)
    return new_work_path(spark, name)


def payload_rows(values: DataFrame, width: int = 8) -> DataFrame:
    """``block_hash`` (display hex), ``n_inputs``, ``payload`` (binary) from valued inputs."""
    packed = packed_payloads(block_vectors(values), width)
    return packed.select(hex_str("block_hash").alias("block_hash"), "n_inputs",
                         F.unhex("payload_hex").alias("payload"))


def payloads_display(payloads: DataFrame, width: int = 8) -> DataFrame:
    return payloads.select("block_hash",
                           (F.length("payload") / width).cast("bigint").alias("n_inputs"),
                           F.lower(F.hex("payload")).alias("payload_hex"))


# --- Main job: value every input, one packed vector per block ---------------

@dataclass
class InputValuesResult:
    payloads: DataFrame
    statuses: DataFrame
    malformed_records: int


def run_input_values(spark: SparkSession, chain: Chain, out_dir: str,
                     fmt: str = "parquet") -> InputValuesResult:
    """Value each input of each distinct valid block and write per-block payloads.

    Writes ``<out_dir>/txout-values-by-block`` (``block_hash, payload``; Parquet,
    or a ``Text``/``BytesWritable`` SequenceFile with ``fmt='sequencefile'``) and
    ``<out_dir>/input-status`` (one row per input with its status). Malformed
    records are dropped and counted by reason in ``<out_dir>/malformed-records``. ``chain`` comes from :func:`chain_from_raw`
    over any archive input, or :func:`open_chain` over a warehouse folder.
    """
    values = spends.input_values(chain.inputs, chain.outputs)
    status_path = f"{out_dir}/input-status"
    values.select(hex_str("block_hash").alias("block_hash"), "tx_index", "input_index",
                  "value", "status").write.parquet(status_path)
    # The payloads are built from the written status table, so the outpoint
    # join and its two shuffles run once for both outputs.
    status = spark.read.parquet(status_path)
    payload_path = f"{out_dir}/txout-values-by-block"
    rows = payload_rows(status.withColumn("block_hash", F.unhex("block_hash"))).select(
        "block_hash", "payload")
    if fmt == "sequencefile":
        sequencefile.write_payloads(rows, payload_path)
        written = sequencefile.read_payloads(spark, payload_path)
    else:
        rows.write.parquet(payload_path)
        written = spark.read.parquet(payload_path)
    bad_path = f"{out_dir}/malformed-records"
    (chain.records.where(~F.col("valid")).groupBy("source", "reason")
     .agg(F.count(F.lit(1)).alias("records")).write.parquet(bad_path))
    bad = spark.read.parquet(bad_path).agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    return InputValuesResult(written, status, bad)


def job_input_values(spark: SparkSession, root: str) -> DataFrame:
    """Both archives as one input → one packed 8-byte vector per distinct block."""
    out = _new_dir(spark, "input-values")
    result = run_input_values(spark, open_chain(spark, root), out)
    return payloads_display(result.payloads)


def run_unpack_payloads(payloads: DataFrame, chain: Chain, out_dir: str) -> DataFrame:
    """Turn ``block_hash, payload`` rows, as a table or a SequenceFile has them, back into one row per input.

    Writes ``inputs``, which is returned, and ``left_out``: each ``block_hash`` without usable payload, with the ``reason``.
    """
    work = WorkTables()
    found = work.settle(payload_problems(payloads, chain.blocks), "payload-problems")
    found.where("problem is not null").select("block_hash", F.col("problem").alias("reason")).write.parquet(f"{out_dir}/left_out")
    unpacked_payloads(found.where("problem is null").drop("problem"), chain.inputs).write.parquet(f"{out_dir}/inputs")
    work.drop()
    return payloads.sparkSession.read.parquet(f"{out_dir}/inputs")


def job_unpack_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Published vectors as one row per input, without valuing the chain again."""
    return run_unpack_payloads(Warehouse(spark, root).table("block_payloads"), open_chain(spark, root), _new_dir(spark, "unpacked"))


# --- The grouped method, kept for compatibility -----------------------------

def run_input_values_grouped(spark: SparkSession, chain: Chain,
                             out_dir: str | None = None) -> DataFrame:
    """Per-block vectors as the grouped method builds them, repeats and all.

    Returns ``block_hash, n_entries, payload_hex``; blocks left without entries
    have no row. With ``out_dir``, writes ``block_hash, payload`` there.
    """
    txs = tables.transactions(tables.valid_records(chain.records))
    entries = spends.grouped_input_values(spends.outpoint_events(txs))
    packed = packed_payloads(block_vectors(entries))
    result = packed.select(hex_str("block_hash").alias("block_hash"),
                           F.col("n_inputs").alias("n_entries"), "payload_hex")
    if out_dir is not None:
        result.select("block_hash", F.unhex("payload_hex").alias("payload")).write.parquet(out_dir)
        return payloads_display(spark.read.parquet(out_dir)).withColumnRenamed(
            "n_inputs", "n_entries")
    return result


def job_input_values_grouped(spark: SparkSession, root: str) -> DataFrame:
    """The grouped method over both archives, including its dropped and invented entries."""
    out = _new_dir(spark, "input-values-grouped")
    return run_input_values_grouped(spark, open_chain(spark, root), out)


# --- Summaries and text reports ---------------------------------------------

def run_summaries(blocks: DataFrame, out_dir: str) -> DataFrame:
    """Write ``(block_hash,root)`` lines for distinct blocks; return the pairs."""
    pairs = blocks.select(hex_str("block_hash").alias("block_hash"),
                          hex_str("computed_merkle_root").alias("computed_merkle_root"))
    pairs.select(F.format_string("(%s,%s)", "block_hash", "computed_merkle_root")
                 .alias("value")).write.text(out_dir)
    return pairs


def job_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Block hash and recomputed Merkle root of each distinct block of the main archive."""
    chain = open_chain(spark, root)
    blocks = chain.blocks.where(F.array_contains("sources", "block_archive"))
    return run_summaries(blocks, _new_dir(spark, "summaries"))


def run_text_reports(values: DataFrame, out_dir: str) -> DataFrame:
    """Write per-input ``(block,(i,j,value))`` and per-block ``(block,entries)`` lines."""
    shown = values.select(hex_str("block_hash").alias("block_hash"), "tx_index",
                          "input_index", F.coalesce("value", F.lit(-1)).alias("value"))
    shown.select(F.format_string("(%s,(%d,%d,%d))", "block_hash", "tx_index", "input_index",
                                 "value").alias("value")).write.text(f"{out_dir}/by-input")
    per_block = block_vectors(values).select(
        hex_str("block_hash").alias("block_hash"), entries_text("entries").alias("entries_text"))
    per_block.select(F.format_string("(%s,%s)", "block_hash", "entries_text").alias("value")
                     ).write.text(f"{out_dir}/by-block")
    return per_block


def job_text_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every block's ordered input values as readable text lines."""
    chain = open_chain(spark, root)
    values = settle(spends.input_values(chain.inputs, chain.outputs), "input-values")
    return run_text_reports(values, _new_dir(spark, "text-reports"))


# --- Rebalancing an archive -------------------------------------------------

def run_rebalance(raw_blocks: DataFrame, out_dir: str, n_files: int = 101,
                  fmt: str = "parquet") -> DataFrame:
    """Rewrite an archive into ``n_files`` uncompressed files of near-equal record counts."""
    spark = raw_blocks.sparkSession
    spread = rebalance(raw_blocks.select("raw"), n_files)
    if fmt == "sequencefile":
        sequencefile.write_raw_blocks(spread, out_dir)
        return sequencefile.read_raw_blocks(spark, out_dir)
    spread.write.option("compression", "none").parquet(out_dir)
    return spark.read.parquet(out_dir)


def job_rebalance(spark: SparkSession, root: str) -> DataFrame:
    """The main archive rewritten into 101 evenly filled files, read back."""
    return run_rebalance(Warehouse(spark, root).table("block_archive"),
                         _new_dir(spark, "rebalanced"))


# --- Decoding into tables ---------------------------------------------------

def run_decode_archive(spark: SparkSession, raw_blocks: DataFrame, out_dir: str,
                       on_error: str = "drop", chain: Chain | None = None) -> Chain:
    """Decode archives into header, transaction, input and output tables.

    Writes ``block_headers`` (every record with a header), ``transactions``,
    ``tx_inputs`` and ``tx_outputs`` (of distinct valid blocks), and
    ``quarantine`` (each invalid record's source, bytes and reason). With
    ``on_error='fail'`` the job stops at the first invalid record instead.
    A ``chain`` already decoded from ``raw_blocks`` is reused.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    chain = chain or chain_from_raw(spark, raw_blocks)
    if on_error == "fail":
        chain.records.select(F.when(~F.col("valid"), F.raise_error(F.concat(
            F.lit("invalid block record: "), F.col("reason"))))).write.format("noop").mode(
            "overwrite").save()
    (chain.records.where(~F.col("valid"))
     .select("source", "reason", "record_size", "record_sha256", F.col("bad_raw").alias("raw"))
     .write.parquet(f"{out_dir}/quarantine"))
    block_headers_display(decode_headers(raw_blocks)).write.parquet(f"{out_dir}/block_headers")
    chain.blocks.drop("sources").write.parquet(f"{out_dir}/blocks")
    chain.transactions.write.parquet(f"{out_dir}/transactions")
    chain.inputs.write.parquet(f"{out_dir}/tx_inputs")
    chain.outputs.write.parquet(f"{out_dir}/tx_outputs")
    return chain


def decode_summary(chain: Chain) -> DataFrame:
    return chain.blocks.select(hex_str("block_hash").alias("block_hash"), "records",
                               F.col("n_tx").cast("bigint").alias("n_transactions"),
                               "n_inputs", "n_outputs")


def job_decode_archive(spark: SparkSession, root: str) -> DataFrame:
    """Decode both archives once into tables; one summary row per distinct block."""
    chain = run_decode_archive(spark, Warehouse(spark, root).raw_blocks(),
                               _new_dir(spark, "decoded"), chain=open_chain(spark, root))
    return decode_summary(chain)


def run_decode_witness(raw_blocks: DataFrame, out_dir: str) -> DataFrame:
    """Decode ``source, raw`` records, witness-format transactions included.

    Writes ``transactions``, with both ids and the weight of each transaction of the distinct valid
    blocks, and ``quarantine``, each invalid record's source, bytes and reason. Returns the former.
    """
    spark, work = raw_blocks.sparkSession, WorkTables()
    records = work.settle(decode_witness_records(spread(spark, raw_blocks)), "witness-records")
    records.where("not valid").select("source", "reason", F.col("bad_raw").alias("raw")).write.parquet(f"{out_dir}/quarantine")
    witness_transactions(tables.distinct_blocks(records)).write.parquet(f"{out_dir}/transactions")
    work.drop()
    return spark.read.parquet(f"{out_dir}/transactions")


def job_decode_witness(spark: SparkSession, root: str) -> DataFrame:
    """Both ids and the weight of every transaction of both archives, also of those in witness format."""
    return run_decode_witness(Warehouse(spark, root).raw_blocks(), _new_dir(spark, "decoded-witness"))


# --- Publishing -------------------------------------------------------------

def run_publish(spark: SparkSession, payloads: DataFrame, listing: DataFrame,
                store_root: str, network: str = pub.DEFAULT_NETWORK) -> DataFrame:
    """Publish payloads under ``store_root``; ``object_key, md5, size, action`` per key."""
    return pub.publish(spark, pub.object_manifest(payloads, network), listing, store_root)


def store_listing(payloads: DataFrame, inventory: DataFrame | None, store_root: str) -> DataFrame:
    """The payloads' objects as they are now: those under ``store_root`` override the inventory's."""
    written = settle(pub.named_listing(pub.object_manifest(payloads), store_root), "named-objects")
    if inventory is None:
        return written
    base = pub.inventory_listing(inventory).join(written.select("object_key"), "object_key",
                                                 "left_anti")
    return base.unionByName(written)


def job_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the payload table against the inventory, writing only changed objects."""
    w = Warehouse(spark, root)
    return run_publish(spark, w.table("block_payloads"),
                       pub.inventory_listing(w.table("object_inventory")),
                       _new_dir(spark, "store"))


def run_publish_resume(spark: SparkSession, payloads: DataFrame, inventory: DataFrame | None,
                       store_root: str) -> DataFrame:
    """Finish a publish run that stopped partway, from the store's current state.

    No progress log is needed: objects already written carry the payload's
    digest and are skipped. Returns this run's plan (``action`` per key).
    """
    return run_publish(spark, payloads, store_listing(payloads, inventory, store_root), store_root)


def stored_state(spark: SparkSession, payloads: DataFrame, inventory: DataFrame | None,
                 store_root: str) -> DataFrame:
    """``object_key, md5, size`` as stored now, for every key with a single payload.

    Where the stored digest equals the payload's, the stored bytes are the
    payload's, so the size is the payload's even if a listing lacks it.
    """
    single = (pub.object_manifest(payloads).groupBy("object_key")
              .agg(F.count_distinct("md5").alias("n"),
                   F.min_by(F.struct("md5", "size"), "md5").alias("p"))
              .where(F.col("n") == 1))
    now = store_listing(payloads, inventory, store_root)
    return single.join(now, "object_key", "left").select(
        "object_key", F.col("etag").alias("md5"),
        F.when(F.col("etag") == F.col("p.md5"), F.col("p.size")).otherwise(F.col("size"))
        .alias("size"))


def publish_history(plans: list[DataFrame]) -> DataFrame:
    """What became of every object over successive publish runs, given their plans in order.

    One row per object that some run wrote: ``object_key, md5, size`` as last written, ``first_crawl``, the
    number of the first run that wrote it, from 1, and ``writes``, how many did.
    """
    written = union_sources([plan.where("action = 'written'").withColumn("crawl", F.lit(k)) for k, plan in enumerate(plans, 1)])
    return (written.groupBy("object_key")
            .agg(F.max_by(F.struct("md5", "size"), "crawl").alias("last"), F.min("crawl").alias("first_crawl"),
                 F.count(F.lit(1)).cast("int").alias("writes"))
            .select("object_key", "last.*", "first_crawl", "writes"))


# --- One clean archive ------------------------------------------------------

def run_clean_archive(raw_blocks: DataFrame, out_dir: str) -> DataFrame:
    """Merge ``source, raw`` records into an archive that holds every valid block once, in clean form.

    A clean record ends with its last transaction and states its true length; all other bytes stay.
    Of copies that still differ, those whose transactions match the header's Merkle root go
    first, then the smallest in byte order. Writes ``archive`` (``raw``) and ``quarantine`` (each invalid record's
    source, bytes and reason); returns the archive.
    """
    spark, work = raw_blocks.sparkSession, WorkTables()
    decoded = decode_records(spread(spark, raw_blocks).withColumn("record", F.col("raw")), include_scripts=False, include_digest=False)
    clean = F.concat(F.col("magic"), int64_le_bytes(F.col("parsed_length") - FRAME_BYTES, 4),
                     F.expr(f"substring(record, {FRAME_BYTES + 1}, cast(parsed_length as int) - {FRAME_BYTES})"))
    records = work.settle(decoded.select(
        "source", "valid", "reason", "block_hash", (F.col("merkle_root") != F.col("computed_merkle_root")).alias("unsound"),
        F.when(F.col("valid"), clean).otherwise(F.col("record")).alias("raw")), "clean-records")
    records.where("not valid").select("source", "reason", "raw").write.parquet(f"{out_dir}/quarantine")
    valid = records.where("valid")
    # Found from hashes alone, so that blocks with a single copy pass without a shuffle of their bytes.
    repeated = work.settle(valid.groupBy("block_hash").count().where("count > 1").select("block_hash"), "repeated-blocks")
    single, others = tables.split_by_keys(valid, repeated, "block_hash")
    chosen = others.groupBy("block_hash").agg(F.min(F.struct("unsound", "raw")).alias("best")).select("best.raw")
    single.select("raw").unionByName(chosen).write.parquet(f"{out_dir}/archive")
    work.drop()
    return spark.read.parquet(f"{out_dir}/archive")


def job_clean_archive(spark: SparkSession, root: str) -> DataFrame:
    """Both crawls as one archive of distinct blocks without padding or wrong lengths."""
    archive = run_clean_archive(Warehouse(spark, root).raw_blocks(), _new_dir(spark, "clean"))
    return archive.select(hex_str(display_hash(double_sha256(slice_bytes("raw", 8, 80)))).alias("block_hash"), "raw")


# --- Folding in a later crawl -----------------------------------------------

PAYLOAD_BATCHES = "block_hash string, payload binary, batch int"


def read_payload_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``block_hash, payload`` of an upserted payload table (latest batch wins).

    A folder in which a first write was stopped reads as an empty table.
    """
    batches = spark.read.schema(PAYLOAD_BATCHES).parquet(table_dir)
    return (batches.groupBy("block_hash")
            .agg(F.max_by("payload", "batch").alias("payload")))


def upsert_payloads(spark: SparkSession, fresh: DataFrame, table_dir: str) -> DataFrame:
    """Write the new or changed rows of ``fresh`` as one new batch of ``table_dir``.

    The table is a folder of ``batch=<n>`` partitions; a block's current payload
    is the one in its highest batch. Rows equal to the current payload are not
    written. A rerun after a stop recomputes the difference against what was
    committed, so it writes exactly what is still missing. Returns ``fresh`` with
    ``change``: ``new``, ``updated`` or ``unchanged``.
    """
    fresh = cut_lineage(fresh)
    exists = _path_exists(spark, table_dir)
    if exists:
        current = read_payload_table(spark, table_dir).withColumnRenamed("payload", "old")
        last = spark.read.schema(PAYLOAD_BATCHES).parquet(table_dir).agg(F.max("batch")).first()[0] or 0
    else:
        current = spark.createDataFrame([], "block_hash string, old binary")
        last = 0
    diff = cut_lineage(fresh.join(current, "block_hash", "left").select(
        "block_hash", "payload",
        F.when(F.col("old").isNull(), "new")
        .when(F.col("old") != F.col("payload"), "updated").otherwise("unchanged").alias("change")))
    (diff.where(F.col("change") != "unchanged").select("block_hash", "payload")
     .write.mode("append").parquet(f"{table_dir}/batch={last + 1}"))
    return diff


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def job_merge_late_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Fold the later crawl into the main archive's vectors, rewriting only what changed."""
    chain = open_chain(spark, root)
    table = _new_dir(spark, "payload-table")
    main = chain.blocks.where(F.array_contains("sources", "block_archive")).select("block_hash")
    main_inputs = chain.inputs.join(main, "block_hash", "left_semi")
    main_outputs = chain.outputs.join(main, "block_hash", "left_semi")
    before = payload_rows(spends.input_values(main_inputs, main_outputs)).select(
        "block_hash", "payload")
    upsert_payloads(spark, before, table)
    after = payload_rows(spends.input_values(chain.inputs, chain.outputs)).select(
        "block_hash", "payload")
    diff = upsert_payloads(spark, after, table)
    return diff.select("block_hash", F.lower(F.hex("payload")).alias("payload_hex"), "change")

