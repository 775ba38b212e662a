"""The decoded chain: one decode of the archives shared by every report.

Decoding runs Python over every byte of the archives, so it should happen once.
:func:`open_chain` decodes a warehouse's archives into these tables:

* ``records``: every record of both archives, decoded and nested, with
  validity and reason (repeats kept; for per-record reports and quarantine);
* ``blocks``: one flat row per distinct valid block hash, with counts,
  ``parsed_length``, the recomputed Merkle root and the archives holding it;
* ``transactions``, ``inputs``, ``outputs``: flat rows of the distinct blocks.

When the session names a shared checkpoint folder, each table is written there
as Parquet and read back. That cuts the lineage to the decoder and lets every
report read only the columns it uses (nested-field pruning does not reach
through ``posexplode``, flat tables need none). Without a shared folder the
frames stay lazy and each report decodes again; the results are the same.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.operators import tables
from blockframes.operators.decode import decode_records
from blockframes.session import new_work_path
from blockframes.sources.warehouse import ARCHIVES, Warehouse


@dataclass
class Chain:
    records: DataFrame
    blocks: DataFrame
    transactions: DataFrame
    inputs: DataFrame
    outputs: DataFrame


_lock = threading.Lock()
_opened: dict[tuple, Chain] = {}


def _materialize(spark: SparkSession, df: DataFrame, name: str, enabled: bool) -> DataFrame:
    path = new_work_path(spark, name) if enabled else None
    if path is None:
        return df
    df.write.parquet(path)
    return spark.read.parquet(path)


def flat_blocks(nested: DataFrame) -> DataFrame:
    """Block-level columns of distinct nested blocks, with input and output counts."""
    return tables.with_block_stats(nested).drop("txs")


def flat_transactions(nested: DataFrame) -> DataFrame:
    return (tables.transactions(nested)
            .withColumn("output_total", F.aggregate(
                "outputs", F.lit(0).cast("bigint"), lambda acc, o: acc + o["value"]))
            .drop("inputs", "outputs"))


def spread(spark: SparkSession, raw_blocks: DataFrame) -> DataFrame:
    """Raw records over at least the cluster's parallelism of partitions.

    A few large files with large row groups scan as a few tasks, which would
    leave most cores idle in the decoder; only then are the records spread
    round-robin first. Inputs with many splits are left as they are.
    """
    target = spark.sparkContext.defaultParallelism
    if raw_blocks.rdd.getNumPartitions() < target:
        return raw_blocks.repartition(target)
    return raw_blocks


def chain_from_raw(spark: SparkSession, raw_blocks: DataFrame,
                   materialize: bool = True) -> Chain:
    """Decode ``source, raw`` rows into a :class:`Chain`.

    The four flat tables depend only on the distinct blocks, so their writes
    are submitted as concurrent Spark jobs and share the cluster.
    """
    records = _materialize(spark, decode_records(spread(spark, raw_blocks)), "records",
                           materialize)
    nested = _materialize(spark, tables.distinct_blocks(records), "nested-blocks", materialize)
    flat = {
        "blocks": flat_blocks(nested),
        "transactions": flat_transactions(nested),
        "inputs": tables.tx_inputs(nested),
        "outputs": tables.tx_outputs(nested),
    }
    with ThreadPoolExecutor(max_workers=len(flat)) as pool:
        done = {name: pool.submit(_materialize, spark, df, name, materialize)
                for name, df in flat.items()}
        written = {name: f.result() for name, f in done.items()}
    return Chain(records=records, **written)


def open_chain(spark: SparkSession, root: str, sources: tuple[str, ...] = ARCHIVES) -> Chain:
    """The decoded chain of a warehouse folder's archives.

    It is decoded once per session, and again when files have come or gone.
    """
    raw = Warehouse(spark, root).raw_blocks(*sources)
    key = (spark.sparkContext.applicationId, tuple(sources), tuple(sorted(raw.inputFiles())))
    with _lock:
        found = _opened.get(key)
        if found is None:
            found = chain_from_raw(spark, raw)
            _opened[key] = found
    return found


def forget_chains() -> None:
    """Drop the per-session memo (the written tables stay in the work folder)."""
    with _lock:
        _opened.clear()
