"""Publishing to a folder, rebalancing, SequenceFile and text round trips."""

import hashlib
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from blockframes.plans import jobs
from blockframes.plans.chain import chain_from_raw
from tests.blockdata import block_record, coinbase


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "block_hash string, payload binary")


def _key(h):
    return f"networks/f9beb4d9/blocks/{h}/txins"


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            path = os.path.join(folder, n)
            out[os.path.relpath(path, root)] = (open(path, "rb").read(), os.stat(path).st_mtime_ns)
    return out


def test_publish_round_trip(spark, scratch):
    store = os.path.join(scratch, "store")
    same, changed = b"\x01" * 8, b"\x02" * 8
    # An object the payloads do not name, and two stored ones.
    for key, data in [(_key("u" * 64), b"keep"), (_key("s" * 64), same), (_key("c" * 64), b"\x09" * 8)]:
        os.makedirs(os.path.dirname(os.path.join(store, key)), exist_ok=True)
        with open(os.path.join(store, key), "wb") as f:
            f.write(data)
    before = _files(store)
    payloads = _payloads(spark, [("s" * 64, same), ("c" * 64, changed), ("n" * 64, b"\x03" * 16),
                                 ("n" * 64, b"\x03" * 16), ("k" * 64, b"a"), ("k" * 64, b"b")])
    plan = jobs.run_publish_resume(spark, payloads, None, store)
    actions = {r.object_key: r.action for r in plan.collect()}
    assert actions == {_key("s" * 64): "skipped", _key("c" * 64): "written",
                       _key("n" * 64): "written", _key("k" * 64): "conflict"}
    after = _files(store)
    assert after[_key("u" * 64)] == before[_key("u" * 64)]
    assert after[_key("s" * 64)] == before[_key("s" * 64)]
    assert after[_key("c" * 64)][0] == changed
    assert after[_key("n" * 64)][0] == b"\x03" * 16
    assert _key("k" * 64) not in after
    again = jobs.run_publish_resume(spark, payloads, None, store)
    assert {r.action for r in again.collect()} == {"skipped", "conflict"}
    assert _files(store) == after


def test_rebalance_101_files(spark, scratch):
    records = [bytes([i % 256]) * (1 + i % 7) for i in range(1000)] + [b"dup"] * 5
    raw = spark.createDataFrame([(r,) for r in records], "raw binary").repartition(7)
    out = os.path.join(scratch, "rebalanced")
    back = jobs.run_rebalance(raw, out)
    assert sorted(r.raw for r in back.collect()) == sorted(records)
    counts = [pq.ParquetFile(os.path.join(out, f)).metadata.num_rows
              for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(counts) == 101 and max(counts) - min(counts) <= 1


def test_input_values_job_writes_sequencefile(spark, scratch):
    records = [block_record([coinbase(i)], time=1330000000 + i) for i in range(3)]
    raw = spark.createDataFrame([("t", r) for r in records], "source string, raw binary")
    chain = chain_from_raw(spark, raw)
    result = jobs.run_input_values(spark, chain, os.path.join(scratch, "out"), fmt="sequencefile")
    got = {r.block_hash: r.payload for r in result.payloads.collect()}
    assert len(got) == 3 and set(got.values()) == {b"\xff" * 8}
    assert result.malformed_records == 0


def test_summary_text_lines(spark, scratch):
    records = [block_record([coinbase(i)]) for i in range(2)]
    raw = spark.createDataFrame([("t", r) for r in records], "source string, raw binary")
    chain = chain_from_raw(spark, raw)
    out = os.path.join(scratch, "summaries")
    pairs = {r.block_hash: r.computed_merkle_root for r in jobs.run_summaries(chain.blocks, out).collect()}
    lines = set(spark.read.text(out).select(F.col("value")).rdd.map(lambda r: r[0]).collect())
    assert lines == {f"({h},{m})" for h, m in pairs.items()}
    assert all(hashlib.sha256(b"").hexdigest() != m for m in pairs.values())
