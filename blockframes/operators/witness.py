"""Decoding blocks that may hold witness-format transactions (BIP 144).

After the version of such a transaction stand the bytes ``00 01``, and before its
lock time one stack of items per input, the witness. Its id still covers only what the older
layout has, so that signatures can't change it; a second id covers all bytes. Its
weight counts witness bytes once and all others four times.

In the older layout ``00`` after the version means a transaction without
inputs, which is invalid, so every block that :mod:`.decode` reads is read alike here.
The body is walked once; both ids are hashed from slices of it without building the shorter form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframes.functions.codec import display_hash, double_sha256, hex_str, slice_bytes
from blockframes.operators.decode import HEADER_END, MIN_RECORD, InvalidRecord, read_varint

TX_FIELDS = {"txid": pa.binary(), "wtxid": pa.binary(), "has_witness": pa.bool_(), "size": pa.int64(), "weight": pa.int64(),
             "witness_items": pa.int64()}
TXS = "array<struct<txid: binary, wtxid: binary, has_witness: boolean, size: bigint, weight: bigint, witness_items: bigint>>"


def _skip(b: bytes, pos: int, count: int, before: int, after: int) -> int:
    """The position behind ``count`` fields of ``before`` bytes, a length with as many bytes, and ``after`` bytes."""
    for _ in range(count):
        n, pos = read_varint(b, pos + before, len(b))
        pos += n + after
        if pos > len(b):
            raise InvalidRecord("overrun")
    return pos


def _transaction(b: bytes, start: int) -> tuple[tuple, int]:
    """The fields of the transaction at ``start``, and its end."""
    marked = b[start + 4:start + 6] == b"\x00\x01"
    first = start + 6 if marked else start + 4
    n_in, pos = read_varint(b, first, len(b))
    if n_in == 0:
        raise InvalidRecord("zero_inputs")
    pos = _skip(b, pos, n_in, 36, 4)
    n_out, pos = read_varint(b, pos, len(b))
    last = pos = _skip(b, pos, n_out, 8, 0)
    items = 0
    if marked:
        for _ in range(n_in):
            n, pos = read_varint(b, pos, len(b))
            pos = _skip(b, pos, n, 0, 0)
            items += n
    end = pos + 4
    if end > len(b):
        raise InvalidRecord("overrun")
    whole = hashlib.sha256(b[start:end])
    bare = whole
    if marked:
        bare = hashlib.sha256(b[start:start + 4])
        bare.update(b[first:last])
        bare.update(b[pos:end])
    txid, wtxid = (hashlib.sha256(x.digest()).digest()[::-1] for x in (bare, whole))
    size = end - start
    return (txid, wtxid, marked, size, size + 3 * (4 + last - first + 4), items), end


def read_transactions(b: bytes) -> list[tuple]:
    """The transactions of one record, or :class:`InvalidRecord` with the reason."""
    if len(b) < MIN_RECORD:
        raise InvalidRecord("short")
    n_tx, pos = read_varint(b, HEADER_END, len(b))
    if n_tx == 0:
        raise InvalidRecord("no_transactions")
    found = []
    # No transaction is empty, so an impossible count ends in an overrun.
    while len(found) < n_tx:
        tx, pos = _transaction(b, pos)
        found.append(tx)
    return found


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One record at a time: it may be large, and its rows need no others.
        for i, raw in enumerate(batch["raw"]):
            raw = raw.as_py()
            try:
                txs, reason = read_transactions(raw), None
            except InvalidRecord as bad:
                txs, reason = None, bad.reason
            columns = zip(*(txs or []))
            fields = [pa.array(next(columns, []), kind) for kind in TX_FIELDS.values()]
            rows = pa.ListArray.from_arrays([0, len(txs or [])], pa.StructArray.from_arrays(fields, list(TX_FIELDS)))
            passed = [batch.column(c).slice(i, 1) for c in ("source", "block_hash", "record_sha256")]
            yield pa.RecordBatch.from_arrays(
                [*passed, pa.array([reason is None]), pa.array([reason], pa.string()), rows, pa.array([None if txs else raw], pa.binary())],
                ["source", "block_hash", "record_sha256", "valid", "reason", "txs", "bad_raw"])


def decode_witness_records(raw_blocks: DataFrame) -> DataFrame:
    """One row per ``source, raw`` record: whether it is ``valid``, else the ``reason`` and its bytes, and its ``txs``."""
    header = F.when(F.length("raw") >= HEADER_END, display_hash(double_sha256(slice_bytes("raw", 8, 80))))
    return (raw_blocks.select("source", header.alias("block_hash"), F.unhex(F.sha2("raw", 256)).alias("record_sha256"), "raw")
            .mapInArrow(_decode, "source string, block_hash binary, record_sha256 binary, valid boolean, reason string, "
                                 f"txs {TXS}, bad_raw binary"))


def witness_transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction of distinct decoded blocks, with both its ids, its weight and its witness items."""
    return (blocks.select("block_hash", F.posexplode("txs").alias("tx_index", "tx")).select("block_hash", "tx_index", "tx.*")
            .withColumns({c: hex_str(c) for c in ("block_hash", "txid", "wtxid")}))
