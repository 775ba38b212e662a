"""Streaming jobs run over a warehouse folder until every file present is processed.

Each function starts its stream with ``availableNow``, waits for it, and
returns the resulting table. State and checkpoints go to a fresh folder under
the session's checkpoint folder; a production deployment passes its own
folders to the functions of :mod:`blockframes.streaming` and keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockframes.session import new_work_path, require_shared_dir
from blockframes.sources.warehouse import ARCHIVES
from blockframes.streaming import archive_stream as arch
from blockframes.streaming import confirmations as depth
from blockframes.streaming import publish_stream

INVENTORY = "object_key string, etag string, is_latest boolean, is_delete_marker boolean"


#: A batch has fixed costs in every step and state partition, so waiting files are taken together up to this size.
BATCH_BYTES = 512 << 20


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return arch.read_archive_stream(spark, root, ARCHIVES, bytes_per_batch=BATCH_BYTES)


def _dir(spark: SparkSession, name: str) -> str:
    require_shared_dir(spark)
    return new_work_path(spark, name)


def stream_decode_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Decode archive records as they arrive; one summary row per distinct block."""
    out = _dir(spark, "stream-decode")
    arch.stream_decode(spark, _archives(spark, root), out)
    return arch.decoded_summary(spark, out)


def stream_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily chain totals maintained from a stream of blocks, late ones included."""
    out = _dir(spark, "stream-daily")
    return arch.stream_daily_totals(spark, _archives(spark, root), out)


def stream_input_values(spark: SparkSession, root: str) -> DataFrame:
    """Per-block payloads kept current as blocks and late outputs stream in."""
    out = _dir(spark, "stream-values")
    arch.stream_input_values(spark, _archives(spark, root), out)
    return arch.current_payloads(spark, out)


def stream_utxo_updates(spark: SparkSession, root: str) -> DataFrame:
    """The unspent output set maintained as blocks stream in."""
    out = _dir(spark, "stream-utxo")
    arch.stream_utxo(spark, _archives(spark, root), out)
    return arch.current_utxo(spark, out)


def stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """Payloads published as they stream in, skipping objects already stored."""
    state = _dir(spark, "stream-publish")
    payloads = arch.table_stream(spark, root, "block_payloads", "block_hash string, payload binary", bytes_per_batch=BATCH_BYTES)
    versions = arch.table_stream(spark, root, "object_inventory", INVENTORY, files_per_batch=None)
    listing = versions.where("is_latest and not is_delete_marker")
    publish_stream.stream_publish(spark, payloads, listing, f"{state}/store", state)
    return publish_stream.published_state(spark, state)


def stream_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction's confirmations, kept current as blocks stream in and branches take over."""
    out = _dir(spark, "stream-confirmations")
    depth.stream_confirmations(spark, _archives(spark, root), out)
    return depth.confirmations(spark, out)
