"""Streaming block archives: decode, value inputs, daily totals and the unspent set.

Records arrive as Parquet files in a folder (any order, any batching). Every
job here is a Structured Streaming query with a checkpoint location, so a
restart resumes from the last committed micro-batch. Jobs that keep tables
use ``foreachBatch`` and write each micro-batch to its own ``batch=<id>``
folder with overwrite, so a replayed batch replaces its own output instead of
appending a duplicate. Readers of such tables combine the batch folders.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.functions.codec import epoch_day, hex_str
from blockframes.operators import tables
from blockframes.operators.decode import decode_records
from blockframes.session import setting
from blockframes.sources.warehouse import union_sources
from blockframes.streaming.compaction import FolderMerger, current_parts, latest_rows

if TYPE_CHECKING:
    import pandas as pd
    from pyspark.sql.streaming.state import GroupState

RAW_SCHEMA = "raw binary"


def table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                 files_per_batch: int | None = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """The files of ``<name>.parquet``, one file or a folder of part files, as a stream.

    With ``bytes_per_batch`` a batch takes as many of the waiting files as fit, at least one, instead of
    ``files_per_batch``. With neither, the first batch takes all files present.
    """
    reader = spark.readStream.schema(schema)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    elif files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark takes a plain path for a folder; a pattern may match either.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


def read_archive_stream(spark: SparkSession, folder: str, names: tuple[str, ...],
                        files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """``source, raw`` rows of the named tables of ``folder``, as one stream."""
    return union_sources([table_stream(spark, folder, name, RAW_SCHEMA, files_per_batch, bytes_per_batch)
                          .select(F.lit(name).alias("source"), "raw") for name in names])


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches written so far to a batch-folder table (empty before the first)."""
    if not _exists(spark, table):
        return spark.createDataFrame([], schema + ", batch bigint")
    return spark.read.schema(schema + ", batch bigint").parquet(table)


def state_parts(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started within split their state into two parts for each core at most.

    Every part costs time and a report to the driver in every batch, however little it holds. If parts grew in
    number with the data as batches do, these costs would grow with its square.
    """
    name = "spark.sql.shuffle.partitions"
    return setting(spark, name, str(min(int(spark.conf.get(name)), 2 * spark.sparkContext.defaultParallelism)))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """:func:`state_parts` for queries that keep their state in RocksDB, so it may outgrow the executors' memory.

    A batch saves only what it changed, not the files of the whole state, and rows are not counted at every change.
    """
    store = "spark.sql.streaming.stateStore"
    with (state_parts(spark), setting(spark, f"{store}.providerClass",
                                      "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"),
          setting(spark, f"{store}.rocksdb.changelogCheckpointing.enabled", "true"),
          setting(spark, f"{store}.rocksdb.trackTotalNumberOfRows", "false")):
        yield


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- Decode as records arrive ----------------------------------------------

def stream_decode(spark: SparkSession, stream: DataFrame, out_dir: str) -> None:
    """Append decoded blocks, transactions, inputs and outputs; quarantine bad records.

    Writes ``records`` (valid records' header and counts, repeats kept),
    ``transactions``, ``tx_inputs``, ``tx_outputs`` and ``quarantine``, each
    as batch folders under ``out_dir``; progress is kept in
    ``out_dir/_checkpoint``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = decode_records(batch).persist()
        valid = tables.valid_records(recs)
        _write_batch(tables.with_block_stats(valid).drop("txs", "bad_raw"),
                     f"{out_dir}/records", batch_id)
        _write_batch(recs.where(~F.col("valid")).select(
            "source", "reason", "record_size", "record_sha256", F.col("bad_raw").alias("raw")),
            f"{out_dir}/quarantine", batch_id)
        _write_batch(tables.transactions(valid).drop("inputs", "outputs"),
                     f"{out_dir}/transactions", batch_id)
        _write_batch(tables.tx_inputs(valid), f"{out_dir}/tx_inputs", batch_id)
        _write_batch(tables.tx_outputs(valid), f"{out_dir}/tx_outputs", batch_id)
        recs.unpersist()

    _run(stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())


def decoded_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per distinct block hash of the appended records, with its counts."""
    recs = spark.read.parquet(f"{out_dir}/records")
    return (recs.groupBy("block_hash")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.max("n_tx").cast("bigint").alias("n_transactions"),
                 F.max("n_inputs").alias("n_inputs"), F.max("n_outputs").alias("n_outputs"))
            .withColumn("block_hash", hex_str("block_hash")))


# --- Daily totals with unbounded lateness ----------------------------------

def stream_daily_totals(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Daily chain totals over distinct valid blocks, kept current as blocks arrive.

    Each record is reduced to its block's totals first; only these are shuffled.
    Blocks are deduplicated by hash with streaming state that never expires,
    since no block may be discarded for arriving late; the state holds one
    hash per block. Each micro-batch rewrites the complete daily table.
    """
    blocks = (tables.with_block_stats(tables.valid_records(decode_records(stream, include_scripts=False, include_digest=False)))
              .select("block_hash", "time", "n_tx", "n_inputs", "n_outputs", "output_value", "parsed_length")
              .dropDuplicates(["block_hash"]))
    daily = (blocks.groupBy(epoch_day("time").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_blocks"),
                  F.sum("n_tx").cast("bigint").alias("n_transactions"),
                  F.sum("n_inputs").alias("n_inputs"),
                  F.sum("n_outputs").alias("n_outputs"),
                  F.sum("output_value").alias("output_value"),
                  F.sum("parsed_length").alias("block_bytes")))
    table = f"{out_dir}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    with state_parts(spark):
        query = (daily.writeStream.outputMode("complete").foreachBatch(handle)
                 .option("checkpointLocation", f"{out_dir}/_checkpoint")
                 .trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(table)


# --- Input values kept current ---------------------------------------------

INPUTS = "block_hash binary, tx_index int, input_index int, prev_txid binary, prev_index bigint"
OUTPUTS = "txid binary, output_index int, value bigint"
PAYLOADS = "block_hash binary, n_inputs bigint, payload binary"
VECTOR_STATE = "place binary, known binary, value binary"


def _revised(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take newly found values into a block's vector and return it if it changed."""
    import numpy as np
    import pandas as pd

    kinds = (np.int64, np.bool_, np.int64)
    held = [np.frombuffer(x, kind) for x, kind in zip(state.get if state.exists else (b"", b"", b""), kinds)]
    new = [np.concatenate(x) for x in zip(*((f["place"], f["known"], f["value"]) for f in frames))]
    place, known, value = (np.concatenate(x).astype(kind) for x, kind in zip(zip(held, new), kinds))
    # Of an input's rows the last counts, which has its value if any has.
    order = np.lexsort((known, place))
    order = order[np.append(place[order][1:] != place[order][:-1], True)]
    vector = [x[order].tobytes() for x in (place, known, value)]
    if not state.exists or vector != [x.tobytes() for x in held]:
        state.update(tuple(vector))
        yield pd.DataFrame({"block_hash": [key[0]], "n_inputs": [len(order)], "payload": [value[order].astype("<i8").tobytes()]})


def stream_input_values(spark: SparkSession, stream: DataFrame, out_dir: str,
                        files_per_batch: int | None = None, merge_at: int | None = None) -> None:
    """Keep per-block payloads current as blocks and late outputs arrive.

    One query decodes records once and appends their inputs and outputs to tables
    under ``out_dir``. A second follows these tables. It keeps inputs and outputs by
    outpoint in Spark's state store, so that whichever comes later finds the other, and
    each block's vector by block. A batch thus touches the outpoints and blocks it names, however long
    the history is. ``payloads`` gets a row for every block that a batch
    changed; the highest batch wins.

    ``files_per_batch`` bounds what the second query takes at once; by default it takes all there is. With
    ``merge_at``, so many small folders of ``payloads`` are merged into one whenever they have gathered.

    Every coinbase input names the same outpoint. They have no value to wait for
    and go to their vectors directly.
    """
    def decode(batch: DataFrame, batch_id: int) -> None:
        valid = tables.valid_records(decode_records(batch, include_scripts=False, include_digest=False)).persist()
        _write_batch(tables.tx_inputs(valid).select(*column_names(INPUTS)), f"{out_dir}/inputs", batch_id)
        _write_batch(tables.tx_outputs(valid).select(*column_names(OUTPUTS)), f"{out_dir}/outputs", batch_id)
        valid.unpersist()

    _run(stream.writeStream.foreachBatch(decode)
         .option("checkpointLocation", f"{out_dir}/_checkpoint/decode")
         .trigger(availableNow=True).start())
    if not _exists(spark, f"{out_dir}/inputs"):
        return
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    inputs, outputs = (spark.readStream.schema(schema).options(ignoreMissingFiles="true", **limit).parquet(f"{out_dir}/{name}")
                       for name, schema in (("inputs", INPUTS), ("outputs", OUTPUTS)))
    place = (F.shiftleft(F.col("tx_index").cast("bigint"), 32) + F.col("input_index")).alias("place")
    points = (outputs.select(F.col("txid").alias("prev_txid"), F.col("output_index").cast("bigint").alias("prev_index"), "value")
              .dropDuplicates(["prev_txid", "prev_index"]))
    found = (inputs.where(~tables.is_coinbase_input()).join(points, ["prev_txid", "prev_index"])
             .select("block_hash", place, F.lit(True).alias("known"), "value"))
    asked = inputs.select("block_hash", place, F.lit(False).alias("known"), F.lit(-1).cast("bigint").alias("value"))
    vectors = asked.unionByName(found).groupBy("block_hash").applyInPandasWithState(
        _revised, PAYLOADS, VECTOR_STATE, "append", "NoTimeout")

    merger = merge_at and FolderMerger(spark, f"{out_dir}/payloads", PAYLOADS, "block_hash", merge_at)

    def keep(batch: DataFrame, batch_id: int) -> None:
        if merger:
            merger.write(batch, batch_id)
        else:
            _write_batch(batch, f"{out_dir}/payloads", batch_id)

    with state_on_disk(spark):
        query = (vectors.writeStream.foreachBatch(keep).option("checkpointLocation", f"{out_dir}/_checkpoint/values")
                 .trigger(availableNow=True).start())
    _run(query)


def column_names(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def current_payloads(spark: SparkSession, out_dir: str) -> DataFrame:
    """``block_hash, n_inputs, payload_hex``: each block's payload from its latest batch."""
    latest = latest_rows(spark, current_parts(spark, f"{out_dir}/payloads"), PAYLOADS, "block_hash")
    return latest.select(hex_str("block_hash").alias("block_hash"), "n_inputs", hex_str("payload").alias("payload_hex"))


# --- The unspent set --------------------------------------------------------

def stream_utxo(spark: SparkSession, stream: DataFrame, out_dir: str) -> None:
    """Log outputs created and outpoints spent, batch by batch.

    ``created`` holds every output of every distinct block with its block time;
    ``spent`` every outpoint an input names. A spend that arrives before its
    output is kept in ``spent`` and removes the output when it comes.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        blocks = tables.valid_records(decode_records(batch)).dropDuplicates(["block_hash"])
        blocks = blocks.persist()
        _write_batch(tables.tx_outputs(blocks).select(
            "txid", "output_index", "value", "script", "time"), f"{out_dir}/created", batch_id)
        _write_batch(tables.tx_inputs(blocks).select(
            F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index"))
            .distinct(), f"{out_dir}/spent", batch_id)
        blocks.unpersist()

    _run(stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())


def current_utxo(spark: SparkSession, out_dir: str) -> DataFrame:
    created = read_table(spark, f"{out_dir}/created",
                         "txid binary, output_index int, value bigint, script binary, time bigint")
    spent = read_table(spark, f"{out_dir}/spent", "txid binary, output_index bigint")
    points = (created.groupBy("txid", "output_index")
              .agg(F.max("value").alias("value"), F.max("script").alias("script"),
                   F.min("time").alias("first_time"))
              .withColumn("output_index", F.col("output_index").cast("bigint")))
    return (points.join(spent.select("txid", "output_index").distinct(),
                        ["txid", "output_index"], "left_anti")
            .select(hex_str("txid").alias("txid"), F.col("output_index").cast("int"), "value",
                    hex_str("script").alias("script"), "first_time"))

