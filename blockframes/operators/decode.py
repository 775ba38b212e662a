"""Decoding of framed block records into nested rows.

A record is ``magic:4, block_length:4``, an 80-byte header, then a varint
transaction count and the transactions. Header fields sit at fixed offsets and
are read with Spark expressions (:func:`header_columns`). The body is
variable-length: every offset depends on the sizes before it, so it is walked
once per record by :func:`_walk_body` inside ``mapInArrow``. Parallelism is
across records; one record is never split, and a record is bounded by its
own (at most 4 GiB, in practice a few MB) size.

Validity, in the order the reasons are tested:

* ``short``: fewer than 89 bytes, so not even a transaction count fits;
* ``no_transactions``: the count is 0;
* ``zero_inputs``: a transaction declares no inputs (a witness marker
  ``00 01`` after the version reads this way);
* ``overrun``: a field, count or script would end past the last byte.

Magic, ``block_length`` and bytes after the last transaction are not checked;
``parsed_length`` records where the last transaction ended, and
``computed_merkle_root`` the root recomputed from the transaction ids.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockframes.functions.codec import (
    display_hash, double_sha256, hex_str, le_uint, slice_bytes)

HEADER_END = 88
MIN_RECORD = HEADER_END + 1
#: Records decoded at once by one core.
BATCH_BYTES = 2 << 20

INPUT_TYPE = T.StructType([
    T.StructField("prev_txid", T.BinaryType()),
    T.StructField("prev_index", T.LongType()),
    T.StructField("script", T.BinaryType()),
    T.StructField("sequence", T.LongType()),
])
OUTPUT_TYPE = T.StructType([
    T.StructField("value", T.LongType()),
    T.StructField("script", T.BinaryType()),
])
TX_TYPE = T.StructType([
    T.StructField("txid", T.BinaryType()),
    T.StructField("tx_version", T.LongType()),
    T.StructField("tx_size", T.IntegerType()),
    T.StructField("lock_time", T.LongType()),
    T.StructField("inputs", T.ArrayType(INPUT_TYPE)),
    T.StructField("outputs", T.ArrayType(OUTPUT_TYPE)),
])
BODY_FIELDS = [
    T.StructField("record_size", T.LongType()),
    T.StructField("record_sha256", T.BinaryType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("parsed_length", T.LongType()),
    T.StructField("n_tx", T.IntegerType()),
    T.StructField("computed_merkle_root", T.BinaryType()),
    T.StructField("txs", T.ArrayType(TX_TYPE)),
    T.StructField("bad_raw", T.BinaryType()),
]

_unpack = struct.unpack_from
_sha256 = hashlib.sha256


class InvalidRecord(Exception):
    """A record that is not a block, and why."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def overrun() -> InvalidRecord:
    """A new exception each time: one that is raised again keeps the frames of all earlier times, and with them their records."""
    return InvalidRecord("overrun")


def read_varint(b: bytes, pos: int, end: int) -> tuple[int, int]:
    """The variable-length integer at ``pos`` and the position behind it."""
    if pos >= end:
        raise overrun()
    first = b[pos]
    if first < 0xFD:
        return first, pos + 1
    width = 2 if first == 0xFD else 4 if first == 0xFE else 8
    stop = pos + 1 + width
    if stop > end:
        raise overrun()
    return int.from_bytes(b[pos + 1:stop], "little"), stop


def _merkle_root(txids: list[bytes], start: int) -> bytes:
    """Root, in display order, of the display-order txids from ``start`` on.

    Leaves are digests in block order; each level hashes ``left || right``
    twice with SHA-256, an odd last node pairing with itself; one leaf is the
    root. The txids are already in hand from the same pass over the block.
    """
    level = [t[::-1] for t in txids[start:]]
    while len(level) > 1:
        if len(level) % 2:
            level.append(level[-1])
        level = [_sha256(_sha256(level[i] + level[i + 1]).digest()).digest()
                 for i in range(0, len(level), 2)]
    return level[0][::-1]


class _Columns:
    """Flat, columnar buffers for one output batch, with list offsets."""

    def __init__(self) -> None:
        self.rec = {f.name: [] for f in BODY_FIELDS if f.name != "txs"}
        self.tx_off = [0]
        self.tx = {k: [] for k in ("txid", "tx_version", "tx_size", "lock_time")}
        self.in_off = [0]
        self.inp = {k: [] for k in ("prev_txid", "prev_index", "script", "sequence")}
        self.out_off = [0]
        self.out = {k: [] for k in ("value", "script")}
        self.bytes = 0

    def add_record(self, raw: bytes, keep_scripts: bool, keep_digest: bool) -> None:
        size = len(raw)
        rec = self.rec
        rec["record_size"].append(size)
        rec["record_sha256"].append(_sha256(raw).digest() if keep_digest else None)
        marks = (len(self.tx["txid"]), len(self.inp["prev_txid"]), len(self.out["value"]))
        try:
            n_tx, end_pos = self._walk_body(raw, keep_scripts)
        except InvalidRecord as bad:
            # Drop the partial transactions of an invalid record.
            for buf in self.tx.values():
                del buf[marks[0]:]
            for buf in self.inp.values():
                del buf[marks[1]:]
            for buf in self.out.values():
                del buf[marks[2]:]
            del self.in_off[marks[0] + 1:]
            del self.out_off[marks[0] + 1:]
            rec["valid"].append(False)
            rec["reason"].append(bad.reason)
            rec["parsed_length"].append(None)
            rec["n_tx"].append(None)
            rec["computed_merkle_root"].append(None)
            rec["bad_raw"].append(raw)
        else:
            rec["valid"].append(True)
            rec["reason"].append(None)
            rec["parsed_length"].append(end_pos)
            rec["n_tx"].append(n_tx)
            rec["computed_merkle_root"].append(_merkle_root(self.tx["txid"], marks[0]))
            rec["bad_raw"].append(None)
        self.tx_off.append(len(self.tx["txid"]))
        self.bytes += size

    def _walk_body(self, b: bytes, keep_scripts: bool) -> tuple[int, int]:
        end = len(b)
        if end < MIN_RECORD:
            raise InvalidRecord("short")
        n_tx, pos = read_varint(b, HEADER_END, end)
        if n_tx == 0:
            raise InvalidRecord("no_transactions")
        tx, inp, out = self.tx, self.inp, self.out
        in_off, out_off = self.in_off, self.out_off
        prev_txids, prev_indexes = inp["prev_txid"], inp["prev_index"]
        in_scripts, sequences = inp["script"], inp["sequence"]
        values, out_scripts = out["value"], out["script"]
        done = 0
        # Every transaction takes at least 10 bytes, every input 41 and every
        # output 9, so an impossible count ends in an overrun within the record.
        while done < n_tx:
            start = pos
            if pos + 4 > end:
                raise overrun()
            version = _unpack("<I", b, pos)[0]
            n_in, pos = read_varint(b, pos + 4, end)
            if n_in == 0:
                raise InvalidRecord("zero_inputs")
            k = 0
            while k < n_in:
                if pos + 36 > end:
                    raise overrun()
                prev_txids.append(b[pos:pos + 32][::-1])
                prev_indexes.append(_unpack("<I", b, pos + 32)[0])
                n, pos = read_varint(b, pos + 36, end)
                if pos + n + 4 > end:
                    raise overrun()
                in_scripts.append(b[pos:pos + n] if keep_scripts else None)
                pos += n
                sequences.append(_unpack("<I", b, pos)[0])
                pos += 4
                k += 1
            n_out, pos = read_varint(b, pos, end)
            k = 0
            while k < n_out:
                if pos + 8 > end:
                    raise overrun()
                values.append(_unpack("<q", b, pos)[0])
                n, pos = read_varint(b, pos + 8, end)
                if pos + n > end:
                    raise overrun()
                out_scripts.append(b[pos:pos + n] if keep_scripts else None)
                pos += n
                k += 1
            if pos + 4 > end:
                raise overrun()
            lock_time = _unpack("<I", b, pos)[0]
            pos += 4
            tx["txid"].append(_sha256(_sha256(b[start:pos]).digest()).digest()[::-1])
            tx["tx_version"].append(version)
            tx["tx_size"].append(pos - start)
            tx["lock_time"].append(lock_time)
            in_off.append(len(prev_txids))
            out_off.append(len(values))
            done += 1
        return n_tx, pos

    def to_arrays(self) -> list[pa.Array]:
        i32 = pa.int32()
        inputs = pa.ListArray.from_arrays(
            pa.array(self.in_off, i32),
            pa.StructArray.from_arrays(
                [pa.array(self.inp["prev_txid"], pa.binary()),
                 pa.array(self.inp["prev_index"], pa.int64()),
                 pa.array(self.inp["script"], pa.binary()),
                 pa.array(self.inp["sequence"], pa.int64())],
                names=["prev_txid", "prev_index", "script", "sequence"]))
        outputs = pa.ListArray.from_arrays(
            pa.array(self.out_off, i32),
            pa.StructArray.from_arrays(
                [pa.array(self.out["value"], pa.int64()),
                 pa.array(self.out["script"], pa.binary())],
                names=["value", "script"]))
        txs = pa.ListArray.from_arrays(
            pa.array(self.tx_off, i32),
            pa.StructArray.from_arrays(
                [pa.array(self.tx["txid"], pa.binary()),
                 pa.array(self.tx["tx_version"], pa.int64()),
                 pa.array(self.tx["tx_size"], i32),
                 pa.array(self.tx["lock_time"], pa.int64()),
                 inputs, outputs],
                names=["txid", "tx_version", "tx_size", "lock_time", "inputs", "outputs"]))
        rec = self.rec
        return [
            pa.array(rec["record_size"], pa.int64()),
            pa.array(rec["record_sha256"], pa.binary()),
            pa.array(rec["valid"], pa.bool_()),
            pa.array(rec["reason"], pa.string()),
            pa.array(rec["parsed_length"], pa.int64()),
            pa.array(rec["n_tx"], i32),
            pa.array(rec["computed_merkle_root"], pa.binary()),
            txs,
            pa.array(rec["bad_raw"], pa.binary()),
        ]


def _body_decoder(keep_scripts: bool, keep_digest: bool, max_batch_bytes: int):
    body_names = [f.name for f in BODY_FIELDS]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_col = batch.column("raw")
            keep = [n for n in batch.schema.names if n != "raw"]
            start = 0
            cols = _Columns()
            for i, raw in enumerate(raw_col):
                cols.add_record(raw.as_py(), keep_scripts, keep_digest)
                if cols.bytes >= max_batch_bytes:
                    yield _emit(batch, keep, start, i + 1, cols, body_names)
                    start, cols = i + 1, _Columns()
            if start < batch.num_rows:
                yield _emit(batch, keep, start, batch.num_rows, cols, body_names)

    return decode


def _emit(batch, keep, start, stop, cols, body_names) -> pa.RecordBatch:
    passed = [batch.column(n).slice(start, stop - start) for n in keep]
    return pa.RecordBatch.from_arrays(passed + cols.to_arrays(), names=keep + body_names)


def header_columns(raw: Column | str = "raw") -> list[Column]:
    """The frame and header fields of a record, as Spark expressions.

    Integers are unsigned little-endian; hashes are display-order binaries.
    ``bits`` stays in stored order, as it is shown.
    """
    r = F.col(raw) if isinstance(raw, str) else raw
    return [
        display_hash(double_sha256(slice_bytes(r, 8, 80))).alias("block_hash"),
        slice_bytes(r, 0, 4).alias("magic"),
        le_uint(slice_bytes(r, 4, 4), 4).alias("block_length"),
        le_uint(slice_bytes(r, 8, 4), 4).alias("version"),
        display_hash(slice_bytes(r, 12, 32)).alias("prev_block_hash"),
        display_hash(slice_bytes(r, 44, 32)).alias("merkle_root"),
        le_uint(slice_bytes(r, 76, 4), 4).alias("time"),
        slice_bytes(r, 80, 4).alias("bits"),
        le_uint(slice_bytes(r, 84, 4), 4).alias("nonce"),
    ]


HEADER_FIELDS = [
    T.StructField("block_hash", T.BinaryType()),
    T.StructField("magic", T.BinaryType()),
    T.StructField("block_length", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("prev_block_hash", T.BinaryType()),
    T.StructField("merkle_root", T.BinaryType()),
    T.StructField("time", T.LongType()),
    T.StructField("bits", T.BinaryType()),
    T.StructField("nonce", T.LongType()),
]


def block_headers(raw_blocks: DataFrame) -> DataFrame:
    """One row per record of at least 88 bytes, with its frame and header fields.

    Pure Spark expressions: the filter and projection stay in one codegen stage
    next to the scan, and no Python worker is involved.
    """
    return (raw_blocks.where(F.length("raw") >= HEADER_END)
            .select(*header_columns("raw")))


def block_headers_display(headers: DataFrame) -> DataFrame:
    """Render hashes, magic and bits of :func:`block_headers` as lowercase hex."""
    return headers.select(
        hex_str("block_hash").alias("block_hash"),
        hex_str("magic").alias("magic"),
        "block_length", "version",
        hex_str("prev_block_hash").alias("prev_block_hash"),
        hex_str("merkle_root").alias("merkle_root"),
        "time",
        hex_str("bits").alias("bits"),
        "nonce")


def decode_records(raw_blocks: DataFrame, include_scripts: bool = True,
                   include_digest: bool = True,
                   max_batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Decode every record of ``raw_blocks`` into one nested row.

    ``raw_blocks`` has a binary ``raw`` column; any other columns (such as
    ``source``) are carried through. Header fields are null for records shorter
    than a header. ``txs`` holds the transactions of a valid record in block
    order; ``bad_raw`` keeps the bytes of an invalid one for quarantine.

    Column pruning cannot reach through ``mapInArrow``, so callers that never
    read scripts pass ``include_scripts=False`` and the decoder skips copying
    them; ``include_digest=False`` likewise skips hashing whole records.
    Output batches are cut at ``max_batch_bytes`` of input records, so a run of
    large blocks cannot build an unbounded Arrow batch. The fields of a record take
    about ten times its size in Python, and every core decodes one such batch.
    """
    extra = [c for c in raw_blocks.columns if c != "raw"]
    with_header = raw_blocks.select(
        *extra,
        F.when(F.length("raw") >= HEADER_END, F.struct(*header_columns("raw")))
        .alias("header"),
        "raw")
    carried = [f for f in with_header.schema.fields if f.name != "raw"]
    schema = T.StructType(carried + BODY_FIELDS)
    decoded = with_header.mapInArrow(
        _body_decoder(include_scripts, include_digest, max_batch_bytes), schema)
    return decoded.select(*extra, "header.*", *[f.name for f in BODY_FIELDS])
