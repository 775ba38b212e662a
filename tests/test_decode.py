"""Decoding: golden blocks, every varint branch, and every kind of broken record."""

import gc
import tracemalloc
import weakref

import pyarrow as pa
from pyspark.sql import functions as F

from blockframes.functions.codec import hex_str, int64_le_bytes, le_int64, reverse_bytes
from blockframes.operators import decode, tables
from blockframes.operators.decode import block_headers, block_headers_display, decode_records
from blockframes.operators.merkle import merkle_root
from tests.blockdata import (
    COINBASE_INDEX, ZERO, block_hash, block_record, coinbase, merkle, tx_bytes, txid, varint)

GENESIS = bytes.fromhex("".join("""
f9beb4d9 1d010000 01000000
0000000000000000000000000000000000000000000000000000000000000000
3ba3edfd7a7b12b27ac72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a
29ab5f49 ffff001d 1dac2b7c
01
01000000 01
0000000000000000000000000000000000000000000000000000000000000000 ffffffff
4d 04ffff001d0104455468652054696d65732030332f4a616e2f32303039204368616e63656c6c6f72
206f6e206272696e6b206f66207365636f6e64206261696c6f757420666f722062616e6b73
ffffffff
01 00f2052a01000000
43 4104678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb649f6bc3f4cef
38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5fac
00000000""".split()))

# Frame and header of a 595-transaction block; only its header is available.
BIG_HEADER = bytes.fromhex("".join("""
f9beb4d9 c2cc0300 02000000
0823047289dbcc12e3dfa20e34c4e39dd897a904a9a5cd950200000000000000
c6c463ff755697522e0eb2ca6ea4457641a0e822a103ec3f60edbe609757b85f
cf8e8f52 fb0b0719 c17cdf17""".split()))


def _raw(spark, records):
    return spark.createDataFrame([(r,) for r in records], "raw binary")


def test_genesis_header(spark):
    row = block_headers_display(block_headers(_raw(spark, [GENESIS]))).first()
    assert len(GENESIS) == 293
    assert row.block_hash == "000000000019d6689c085ae165831e934ff763ae46a2a6c172b3f1b60a8ce26f"
    assert row.magic == "f9beb4d9" and row.block_length == 285 and row.version == 1
    assert row.prev_block_hash == "00" * 32
    assert row.merkle_root == "4a5e1e4baab89f3a32518a88c31bc87f618f76673e2cc77ab2127b7afdeda33b"
    assert (row.time, row.bits, row.nonce) == (1231006505, "ffff001d", 2083236893)


def test_big_block_header(spark):
    row = block_headers_display(block_headers(_raw(spark, [BIG_HEADER]))).first()
    assert row.block_hash == "0000000000000001bc7156dd1183c87859b326affa3a5cdd157e809537f0b284"
    assert row.block_length == 249026 and row.version == 2
    assert row.prev_block_hash == "000000000000000295cda5a904a997d89de3c4340ea2dfe312ccdb8972042308"
    assert row.merkle_root == "5fb8579760beed603fec03a122e8a0417645a46ecab20e2e52975675ff63c4c6"
    assert (row.time, row.bits, row.nonce) == (1385139919, "fb0b0719", 400522433)


def test_genesis_body(spark):
    r = decode_records(_raw(spark, [GENESIS])).first()
    assert r.valid and r.n_tx == 1 and r.parsed_length == 293
    tx = r.txs[0]
    assert tx.txid.hex() == "4a5e1e4baab89f3a32518a88c31bc87f618f76673e2cc77ab2127b7afdeda33b"
    assert tx.tx_size == 204 and tx.tx_version == 1
    (i,) = tx.inputs
    assert i.prev_index == 4294967295 and i.sequence == 4294967295 and len(i.script) == 77
    (o,) = tx.outputs
    assert o.value == 5000000000 and len(o.script) == 67


def test_varint_branches_and_values(spark):
    scripts = [b"", b"\x51" * 252, b"\x52" * 253, b"\x53" * 65535, b"\x54" * 65536]
    spend = tx_bytes([("11" * 32, 3, s, 7) for s in scripts],
                     [(19499300000000, b"\x00"), (50000004, b""), (-1, b"\x6a")],
                     version=0x01020304, lock_time=99)
    # A transaction count written with the 8-byte form.
    rec = block_record([coinbase(1), spend], count=varint(2, 9))
    r = decode_records(_raw(spark, [rec])).first()
    assert r.valid and r.n_tx == 2 and r.parsed_length == len(rec)
    tx = r.txs[1]
    assert [len(i.script) for i in tx.inputs] == [len(s) for s in scripts]
    assert [o.value for o in tx.outputs] == [19499300000000, 50000004, -1]
    assert tx.tx_version == 0x01020304 and tx.lock_time == 99
    assert tx.txid.hex() == txid(spend) and tx.tx_size == len(spend)


def test_reasons(spark):
    good = block_record([coinbase(5)])
    witness = (b"\x01\x00\x00\x00" + b"\x00\x01" + b"\x01" + ZERO + b"\xff" * 4 + b"\x00"
               + b"\xff" * 4 + b"\x00" + b"\x00" * 4)
    cases = {
        "short": good[:88],
        "no_transactions": block_record([], count=b"\x00"),
        "zero_inputs": block_record([coinbase(1), witness]),
        "overrun": good[:-3],
        "overrun_count": block_record([coinbase(2)], count=varint(1000)),
        "overrun_script": block_record([tx_bytes([(ZERO, 1, b"\x00" * 10, 0)], [])])[:-12],
    }
    rows = {r.block_hash: r for r in decode_records(_raw(spark, list(cases.values()))).collect()
            if r.block_hash is not None}
    reasons = sorted(r.reason for r in decode_records(_raw(spark, list(cases.values()))).collect())
    assert reasons == sorted(["short", "no_transactions", "zero_inputs", "overrun", "overrun",
                              "overrun"])
    assert all(not r.valid and r.txs == [] and r.bad_raw is not None for r in rows.values())


def test_odd_but_valid(spark):
    txs = [coinbase(9)]
    padded = block_record(txs, padding=b"\x00" * 40)
    wrong_length = block_record(txs, length=7)
    other_magic = block_record(txs, magic=bytes.fromhex("0b110907"))
    rows = decode_records(_raw(spark, [padded, wrong_length, other_magic])).collect()
    assert all(r.valid for r in rows)
    assert rows[0].record_size - rows[0].parsed_length == 40
    assert rows[1].block_length == 7


def test_merkle_tree_shapes(spark):
    for n in (1, 2, 3, 5, 6, 11):
        ids = [txid(coinbase(i)) for i in range(n)]
        df = spark.createDataFrame([([bytes.fromhex(t) for t in ids],)], "ids array<binary>")
        got = df.select(hex_str(merkle_root("ids")).alias("r")).first().r
        assert got == merkle(ids), n


def test_genesis_merkle(spark):
    r = decode_records(_raw(spark, [GENESIS])).select(
        hex_str(merkle_root(F.transform("txs", lambda t: t["txid"]))).alias("m")).first()
    assert r.m == "4a5e1e4baab89f3a32518a88c31bc87f618f76673e2cc77ab2127b7afdeda33b"


def test_little_endian_packing(spark):
    df = spark.createDataFrame([(-1,), (50000004,), (5000000000,), (19499300000000,)], "v bigint")
    got = df.select(hex_str(int64_le_bytes("v", 8)).alias("a"),
                    hex_str(int64_le_bytes("v", 4)).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [
        ("ffffffffffffffff", "ffffffff"), ("84f0fa0200000000", "84f0fa02"),
        ("00f2052a01000000", "00f2052a"), ("0091d908bc110000", "0091d908")]
    six = spark.createDataFrame([(bytes.fromhex("61fb647265770000"),)], "b binary")
    assert six.select(le_int64("b")).first()[0] == 131277594622817


def test_reverse_keeps_bytes(spark):
    df = spark.createDataFrame([(bytes.fromhex("01c3a9ff"),)], "b binary")
    assert df.select(hex_str(reverse_bytes("b", 4))).first()[0] == "ffa9c301"


def test_block_hash_matches_reader(spark):
    rec = block_record([coinbase(3)], prev="ab" * 32, time=1330000000, nonce=12345)
    got = block_headers_display(block_headers(_raw(spark, [rec]))).first().block_hash
    assert got == block_hash(rec)


def test_decoding_holds_few_records_at_once():
    many = [([(f"{k:064x}", n, b"", 0) for n in range(20)], [(n, b"") for n in range(20)]) for k in range(10)]
    raw = block_record([coinbase(1)] + [tx_bytes(*t) for t in many])
    batch = pa.record_batch({"raw": pa.array([raw] * 1000, pa.binary())})
    tracemalloc.start()
    rows = sum(b.num_rows for b in decode._body_decoder(True, True, decode.BATCH_BYTES)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1000 and peak < 4 * batch.nbytes


def test_broken_records_are_not_kept():
    """Their bytes and the batch they were in are free once the batch is out, however many there are."""
    whole = block_record([coinbase(1)])
    columns = decode._Columns()
    columns.add_record(whole[:-3], True, True)
    assert columns.rec["reason"] == ["overrun"]
    left = weakref.ref(columns)
    del columns
    gc.collect()
    assert left() is None


def test_only_repeated_blocks_are_shuffled_with_their_transactions(spark):
    records = [block_record([coinbase(k)], nonce=k) for k in range(60)]
    raw = spark.createDataFrame([("main", r) for r in records + records[:5]] + [("late", r) for r in records[3:8]], "source string, raw binary")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        blocks = tables.distinct_blocks(decode_records(raw))
        found = {r.block_hash.hex(): (r.records, r.sources) for r in blocks.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    main, both = ["main"], ["late", "main"]
    assert found == {block_hash(r): (2, main) if k < 3 else (3, both) if k < 5 else (2, both) if k < 8 else (1, main)
                     for k, r in enumerate(records)}
    # Most blocks take the branch of the union that has no shuffle.
    branches = blocks._jdf.queryExecution().sparkPlan().toString().split("\n+- ")
    assert "BroadcastHashJoin" in branches[0] and "SortMergeJoin" not in branches[0]
