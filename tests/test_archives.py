"""Clean and prepared archives, and payload files published from the command line's functions."""

import hashlib
import os

import pytest

from blockframes.plans import jobs
from blockframes.sources.warehouse import read_archives
from tests.blockdata import block_hash, block_record, coinbase, merkle, txid
from tests.bruteforce import Chain


def clean(record, end):
    return record[:4] + (end - 8).to_bytes(4, "little") + record[8:end]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_clean_archive(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    want = {}
    for r in Chain(folder).records:
        if r["txs"]:
            unsound = r["raw"][44:76][::-1].hex() != merkle([t["txid"] for t in r["txs"]])
            want.setdefault(block_hash(r["raw"]), []).append((unsound, clean(r["raw"], r["end"])))
    found = jobs.job_clean_archive(spark, folder).collect()
    assert {r.block_hash: bytes(r.raw) for r in found} == {h: min(x)[1] for h, x in want.items()} and len(found) == len(want)


def test_rival_copies_and_a_second_cleaning(spark, scratch):
    good = block_record([coinbase(1)])
    # The same header over other transactions, as a broken crawl might deliver it.
    rivals = [good[:88] + block_record([coinbase(k)])[88:] for k in (0, 5)]
    padded = block_record([coinbase(2)], padding=b"\x00" * 9, length=3)
    lost = [block_record([coinbase(k)], merkle_root=merkle([txid(coinbase(9))]))[:88] + block_record([coinbase(k)])[88:] for k in (7, 6)]
    rows = [("a", r) for r in (*rivals, good, good, padded, *lost, b"short")]
    first = jobs.run_clean_archive(spark.createDataFrame(rows, "source string, raw binary"), f"{scratch}/1")
    kept = sorted(bytes(r.raw) for r in first.collect())
    assert kept == sorted([good, block_record([coinbase(2)]), min(lost)])
    assert [(r.source, r.reason, bytes(r.raw)) for r in spark.read.parquet(f"{scratch}/1/quarantine").collect()] == [("a", "short", b"short")]
    again = jobs.run_clean_archive(read_archives(spark, [f"{scratch}/1/archive"]), f"{scratch}/2")
    assert sorted(bytes(r.raw) for r in again.collect()) == kept
