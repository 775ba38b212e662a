"""Snapshots of the unspent outputs, from which a new node starts without replaying the chain.

A snapshot holds, for each block tree, the outputs left unspent by its best chain, in the order of
``txid, output_index`` and cut into chunks. A chunk is one object. It lists its outputs one after another:
``txid:32`` in digest order, ``output_index:4, value:8, script_length:4, script``, integers
little-endian. The chunks' table has the MD5 of each object, which is checked on loading.

Most outputs may belong to one tree, so their places in it are not counted in one task: txids are hashes, so
their first two bytes deal a tree's outputs evenly to 65,536 groups, which are counted first.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframes.functions.codec import display_hash, hex_str, int64_le_bytes, slice_bytes
from blockframes.operators.publish import write_objects
from blockframes.operators.tables import is_coinbase_input
from blockframes.session import WorkTables

LOADED = "root_hash string, txid string, output_index bigint, value bigint, script binary"


def unspent_at_tips(best: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """``root_hash, txid, output_index, value, script`` unspent after the last block of each tree's best chain.

    ``best`` has ``block_hash, root_hash, height``. The last event of an outpoint decides, so events are reduced before they are shuffled.
    """
    made = outputs.join(best, "block_hash").select(
        "root_hash", "txid", F.col("output_index").cast("bigint").alias("output_index"),
        F.struct("height", "tx_index", F.lit(True).alias("makes"), "value", "script").alias("event"))
    spent = inputs.where(~is_coinbase_input()).join(best, "block_hash").select(
        "root_hash", F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index"),
        F.struct("height", "tx_index", F.lit(False).alias("makes"), F.lit(None).cast("bigint").alias("value"),
                 F.lit(None).cast("binary").alias("script")).alias("event"))
    # A transaction's inputs come before its outputs: false sorts before true.
    return (made.unionByName(spent).groupBy("root_hash", "txid", "output_index").agg(F.max("event").alias("last"))
            .where("last.makes").select("root_hash", "txid", "output_index", "last.value", "last.script"))


def snapshot_chunks(unspent: DataFrame, chunk_size: int) -> DataFrame:
    """One row per chunk, with its ``payload`` and ``object_key``; ``unspent`` should be a written table."""
    unspent = unspent.withColumn("lead", hex_str(slice_bytes("txid", 0, 2)))
    before = Window.partitionBy("root_hash").orderBy("lead").rowsBetween(Window.unboundedPreceding, -1)
    counts = unspent.groupBy("root_hash", "lead").count().select(
        "root_hash", "lead", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("root_hash", "lead").orderBy("txid", "output_index")) - 1
    record = F.concat(display_hash("txid"), int64_le_bytes("output_index", 4), int64_le_bytes("value"),
                      int64_le_bytes(F.length("script").cast("bigint"), 4), "script")
    placed = unspent.join(counts, ["root_hash", "lead"]).select(
        hex_str("root_hash").alias("root_hash"), "txid", "value", place.alias("place"), F.hex(record).alias("record"))
    chunks = placed.groupBy("root_hash", F.floor(F.col("place") / chunk_size).alias("chunk")).agg(
        hex_str(F.min("txid")).alias("first_txid"), F.count(F.lit(1)).alias("n_outputs"), F.sum("value").alias("total_value"),
        F.sort_array(F.collect_list(F.struct("place", "record"))).alias("records"))
    payload = F.unhex(F.array_join("records.record", ""))
    return (chunks.withColumn("payload", payload).drop("records")
            .withColumns({"size": F.length("payload").cast("bigint"), "md5": F.md5("payload"),
                          "object_key": F.concat_ws("/", "root_hash", F.col("chunk").cast("string"))}))


def write_snapshot(unspent: DataFrame, out_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Write each chunk below ``<out_dir>/objects`` and then their table, ``<out_dir>/chunks``, which is returned."""
    work = WorkTables()
    chunks = work.settle(snapshot_chunks(work.settle(unspent, "unspent"), chunk_size), "snapshot-chunks")
    write_objects(chunks, f"{out_dir}/objects")
    chunks.drop("payload", "object_key").write.parquet(f"{out_dir}/chunks")
    work.drop()
    return unspent.sparkSession.read.parquet(f"{out_dir}/chunks")


def load_snapshot(chunks: DataFrame, out_dir: str) -> DataFrame:
    """The outputs held by these chunks of a snapshot. A missing or changed object is an error."""
    root = f"{out_dir}/objects"

    def outputs(batches):
        import hashlib
        import posixpath
        import struct

        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        head = struct.Struct("<32sIqI")
        for batch in batches:
            for chunk in batch.to_pylist():
                path = posixpath.join(base, chunk["root_hash"], str(chunk["chunk"]))
                with filesystem.open_input_stream(path) as stream:
                    content = stream.read()
                if hashlib.md5(content).hexdigest() != chunk["md5"]:
                    raise ValueError(f"{path} differs from its checksum")
                rows, at = [], 0
                while at < len(content):
                    txid, index, value, length = head.unpack_from(content, at)
                    at += head.size + length
                    rows.append((chunk["root_hash"], txid[::-1].hex(), index, value, content[at - length:at]))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["root_hash", "txid", "output_index", "value", "script"])

    # The table of chunks is small, but each of its rows stands for an object to read.
    tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.select("root_hash", "chunk", "md5").repartition(tasks).mapInArrow(outputs, LOADED)
