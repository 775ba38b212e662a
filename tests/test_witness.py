"""Witness-format transactions, against an encoder that builds both forms of each transaction."""

import os
import random
import struct

import pytest

from blockframes.plans import jobs
from tests.blockdata import Reader, block_hash, block_record, coinbase, dsha, tx_bytes, varint
from tests.bruteforce import load_records


def with_witness(tx: bytes, stacks: list[list[bytes]]) -> bytes:
    """``tx`` in witness format, with one stack of items per input."""
    witness = b"".join(varint(len(s)) + b"".join(varint(len(i)) + i for i in s) for s in stacks)
    return tx[:4] + b"\x00\x01" + tx[4:-4] + witness + tx[-4:]


def expected_row(tx: bytes, whole: bytes, items: int) -> tuple:
    return dsha(tx)[::-1].hex(), dsha(whole)[::-1].hex(), whole != tx, len(whole), len(whole) + 3 * len(tx), items


def decoded(spark, records, folder):
    raw = spark.createDataFrame([("a", r) for r in records], "source string, raw binary").repartition(3)
    found = {(r.block_hash, r.tx_index): tuple(r)[2:] for r in jobs.run_decode_witness(raw, folder).collect()}
    bad = sorted((r.reason, bytes(r.raw)) for r in spark.read.parquet(f"{folder}/quarantine").collect())
    return found, bad


def test_both_ids_and_weights(spark, scratch):
    draw = random.Random(2)
    records, want = [], {}
    for b in range(25):
        whole, rows = [coinbase(b)], [expected_row(coinbase(b), coinbase(b), 0)]
        for _ in range(b % 5):
            inputs = [(draw.randbytes(32), draw.randrange(9), draw.randbytes(draw.randrange(300)), 5) for _ in range(draw.randrange(1, 4))]
            tx = tx_bytes(inputs, [(draw.randrange(10 ** 9), draw.randbytes(draw.randrange(30))) for _ in range(draw.randrange(3))])
            stacks = [[draw.randbytes(draw.choice((0, 1, 72, 260))) for _ in range(draw.randrange(4))] for _ in inputs]
            full = with_witness(tx, stacks) if draw.random() < 0.7 else tx
            whole.append(full)
            rows.append(expected_row(tx, full, sum(map(len, stacks)) if full != tx else 0))
        records.append(block_record(whole, padding=b"\x00" * (b % 3)))
        want |= {(block_hash(records[-1]), i): row for i, row in enumerate(rows)}
    found, bad = decoded(spark, records + records[:4], os.path.join(scratch, "out"))
    assert found == want and not bad


def test_what_still_does_not_decode(spark, scratch):
    tx = tx_bytes([(b"\x01" * 32, 0, b"", 0)], [(5, b"\x51")])
    good = with_witness(tx, [[b"item"]])
    no_inputs = struct.pack("<I", 1) + b"\x00\x01\x00" + b"\x00" * 5
    cases = {"short": b"\x00" * 88, "no_transactions": block_record([], merkle_root="00" * 32),
             "zero_inputs": block_record([no_inputs]), "overrun": block_record([good])[:-5]}
    wide = block_record([tx[:4] + b"\x00\x01" + tx[4:-4] + b"\xff" + b"\xff" * 8 + tx[-4:]])
    found, bad = decoded(spark, [*cases.values(), wide], os.path.join(scratch, "out"))
    assert not found and bad == sorted([*cases.items(), ("overrun", wide)])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archives_hold_more_blocks_than_the_older_layout_shows(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    found = {(r.block_hash, r.tx_index): r for r in jobs.job_decode_witness(spark, folder).collect()}
    plain = {}
    for record in load_records(folder, "block_archive") + load_records(folder, "late_blocks"):
        try:
            plain |= {(block_hash(record), i): t for i, t in enumerate(Reader(record).block()[0])}
        except ValueError:
            continue
    assert all(found[k].txid == found[k].wtxid == t["txid"] and found[k].weight == 4 * t["size"] for k, t in plain.items())
    assert any(r.has_witness for k, r in found.items() if k not in plain)
