"""Streams that stop and go on, and batches that touch only what they name."""

import os
import random

import pytest
from pyspark.sql import functions as F
from blockframes.plans import streams
from blockframes.session import setting
from blockframes.streaming import archive_stream, confirmations
from tests.blockdata import block_hash, block_record, coinbase, tx_bytes, txid
from tests.bruteforce import Chain, best_chains, decoded_chain


def add_file(spark, folder, name, rows, schema):
    """Put one more part file into the stream's table ``name``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def packed(*values):
    return b"".join(v.to_bytes(8, "little", signed=True) for v in values).hex()


def test_late_outputs_revise_only_the_blocks_that_spend_them(spark, scratch):
    early = coinbase(1, value=700)
    spend = tx_bytes([(txid(early), 0, b"", 0), ("ab" * 32, 0, b"", 0)], [(300, b"")])
    again = tx_bytes([(txid(spend), 0, b"", 0)], [(200, b"")])
    first, second, third = block_record([early]), block_record([coinbase(2), spend]), block_record([coinbase(3), again])
    out = os.path.join(scratch, "out")

    def run(*records):
        add_file(spark, scratch, "archive", [(r,) for r in records], "raw binary")
        archive_stream.stream_input_values(spark, archive_stream.read_archive_stream(spark, scratch, ("archive",)), out)
        found = {r.block_hash: r.payload_hex for r in archive_stream.current_payloads(spark, out).collect()}
        table = archive_stream.read_table(spark, f"{out}/payloads", archive_stream.PAYLOADS)
        last = table.agg(F.max("batch")).first()[0]
        return found, {bytes(r.block_hash).hex() for r in table.where(F.col("batch") == last).collect()}

    a, b, c = map(block_hash, (first, second, third))
    assert run(second, third) == ({b: packed(-1, -1, -1), c: packed(-1, 300)}, {b, c})
    # Its parent transaction arrives: only the second block changes.
    assert run(first, third) == ({a: packed(-1), b: packed(-1, 700, -1), c: packed(-1, 300)}, {a, b})
    assert run(first, second)[0] == {a: packed(-1), b: packed(-1, 700, -1), c: packed(-1, 300)}


def files(store):
    return {os.path.relpath(os.path.join(at, n), store): os.stat(os.path.join(at, n)).st_mtime_ns for at, _, names in os.walk(store) for n in names}


def confirmed(chain):
    """``txid → (confirmations, block)`` by walking every best chain."""
    found = {t["txid"]: (0, None) for r in chain.blocks.values() for t in r["txs"]}
    for path in best_chains(chain).values():
        for depth, h in enumerate(reversed(path), 1):
            for t in chain.blocks[h]["txs"]:
                old = found[t["txid"]]
                found[t["txid"]] = min((old, (depth, h)), key=lambda x: (-x[0], x[1] or ""))
    return found


def tree_of_blocks(seed, n=60):
    """Blocks on random parents among the last few, so that branches compete."""
    draw, records = random.Random(seed), []
    for k in range(n):
        parent = block_hash(draw.choice(records[-4:])) if k % 25 else "ee" * 32
        records.append(block_record([coinbase(k % 40), *[coinbase(1000 + draw.randrange(30))] * (k % 3 == 0)], prev=parent,
                                    time=1_330_000_000 + draw.randrange(5), nonce=k, bits=draw.choice(("ffff001d", "ffff001d", "ff7f001d"))))
    return records


def test_confirmations_after_every_batch(spark, scratch):
    records = tree_of_blocks(4)
    arrived = []
    order = random.Random(9).sample(records, len(records))
    for at, batch in enumerate((records[:20], order[:25], [records[3], b"broken"], order[25:])):
        arrived += batch
        add_file(spark, scratch, "archive", [(r,) for r in batch], "raw binary")
        stream = archive_stream.read_archive_stream(spark, scratch, ("archive",))
        confirmations.stream_confirmations(spark, stream, os.path.join(scratch, "out"))
        found = {r.txid: tuple(r)[1:] for r in confirmations.confirmations(spark, os.path.join(scratch, "out")).collect()}
        assert found == confirmed(decoded_chain(arrived)), at


def test_confirmations_of_the_archives(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    found = {r.txid: tuple(r)[1:] for r in streams.stream_confirmations(spark, folder).collect()}
    assert found == confirmed(Chain(folder)) and 0 in {n for n, _ in found.values()}


def test_waiting_files_are_taken_together_up_to_a_size(spark, scratch):
    for k in range(4):
        add_file(spark, scratch, "archive", [(block_record([coinbase(k)], nonce=k),)], "raw binary")

    def batches(size):
        out = os.path.join(scratch, f"out-{size}")
        archive_stream.stream_utxo(spark, archive_stream.read_archive_stream(spark, scratch, ("archive",), bytes_per_batch=size), out)
        assert archive_stream.current_utxo(spark, out).count() == 4
        return len([name for name in os.listdir(f"{out}/created") if name.startswith("batch=")])

    assert batches(1) == 4 and batches(1 << 20) == 1


def test_state_has_no_more_parts_than_cores_can_use(spark, scratch):
    add_file(spark, scratch, "archive", [(block_record([coinbase(1)]),)], "raw binary")
    cores, out = spark.sparkContext.defaultParallelism, os.path.join(scratch, "out")
    with setting(spark, "spark.sql.shuffle.partitions", str(4 * cores)):
        daily = archive_stream.stream_daily_totals(spark, archive_stream.read_archive_stream(spark, scratch, ("archive",)), out)
    assert [r.n_blocks for r in daily.collect()] == [1]
    assert len([name for name in os.listdir(f"{out}/_checkpoint/state/0") if name.isdigit()]) == 2 * cores


def test_blocks_are_placed_with_adaptive_plans(spark, scratch, monkeypatch):
    used, new_runs = [], confirmations.new_runs
    monkeypatch.setattr(confirmations, "new_runs",
                        lambda blocks: used.append(blocks.sparkSession.conf.get("spark.sql.adaptive.enabled")) or new_runs(blocks))
    add_file(spark, scratch, "archive", [(r,) for r in tree_of_blocks(2, 3)], "raw binary")
    confirmations.stream_confirmations(spark, archive_stream.read_archive_stream(spark, scratch, ("archive",)), os.path.join(scratch, "out"))
    assert used == ["true"]


def test_batches_save_only_changed_state(spark, scratch):
    add_file(spark, scratch, "archive", [(block_record([coinbase(1)]),)], "raw binary")
    out = os.path.join(scratch, "out")
    archive_stream.stream_input_values(spark, archive_stream.read_archive_stream(spark, scratch, ("archive",)), out)
    saved = [name for _, _, names in os.walk(f"{out}/_checkpoint/values/state") for name in names]
    assert any(name.endswith(".changelog") for name in saved)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", None) is None
