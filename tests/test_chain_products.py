"""Snapshots, spenders of outputs and unpacked vectors, against plain Python."""

import hashlib
import os
import struct
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from blockframes.operators import chaintree, snapshot
from blockframes.plans import chain_jobs
from blockframes.plans.chain import open_chain
from tests.bruteforce import Chain, best_chains


def left_unspent(chain):
    """Root → the outputs that are unspent after its best chain, in order."""
    found = {}
    for root, path in best_chains(chain).items():
        unspent = {}
        for h in path:
            for tx in chain.blocks[h]["txs"]:
                for prev, index, _, _ in tx["inputs"]:
                    unspent.pop((prev, index), None)
                unspent |= {(tx["txid"], j): (v, bytes.fromhex(s)) for j, (v, s) in enumerate(tx["outputs"])}
        found[root] = [(*point, *out) for point, out in sorted(unspent.items())]
    return found


@pytest.mark.parametrize("name, size", [("sf0.001", 1000), ("odd", 7)])
def test_snapshot_and_its_return(spark, data_dir, scratch, name, size):
    folder = os.path.join(data_dir, name)
    unspent, want = left_unspent(Chain(folder)), {}
    for root, outputs in unspent.items():
        for k in range(0, len(outputs), size):
            part = outputs[k:k + size]
            content = b"".join(bytes.fromhex(t)[::-1] + struct.pack("<IqI", j, v, len(s)) + s for t, j, v, s in part)
            want[root, k // size] = (part[0][0], len(part), sum(v for _, _, v, _ in part), len(content), hashlib.md5(content).hexdigest())
    if size == 1000:
        assert {tuple(r)[:2]: tuple(r)[2:] for r in chain_jobs.job_utxo_snapshot(spark, folder).collect()} == want
    chain, out = open_chain(spark, folder), os.path.join(scratch, "snapshot")
    best = chaintree.best_chains(chain_jobs.with_work(chain.blocks))
    chunks = snapshot.write_snapshot(snapshot.unspent_at_tips(best, chain.inputs, chain.outputs), out, size)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in chunks.collect()} == want and chunks.count() == len(want)
    loaded = snapshot.load_snapshot(chunks, out)
    assert sorted(map(tuple, loaded.collect())) == sorted((root, *o) for root, outputs in unspent.items() for o in outputs)
    with open(os.path.join(out, "objects", *map(str, min(want))), "ab") as damaged:
        damaged.write(b"x")
    with pytest.raises(PythonException, match="differs from its checksum"):
        loaded.collect()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_spenders_of_outputs(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    chain = Chain(folder)
    confirmed = {t["txid"] for path in best_chains(chain).values() for h in path for t in chain.blocks[h]["txs"]}
    spenders, want = defaultdict(set), {}
    for _, _, j, txid, prev, index in chain.inputs():
        spenders[prev, index].add((txid not in confirmed, txid, j))
    for h, r in chain.blocks.items():
        for i, tx in enumerate(r["txs"]):
            for j in range(len(tx["outputs"])):
                found = spenders.get((tx["txid"], j))
                first = min(found) if found else None
                want[h, i, j] = (len({t for _, t, _ in found}), first[1], first[2], not first[0]) if found else (0, None, None, None)
    rows = chain_jobs.job_output_spenders(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want and len(rows) == len(want)


def unpacked(chain, payloads):
    """``(inputs, left out)`` for ``(block_hash, payload)`` rows."""
    held, rows, left_out = defaultdict(set), {}, {}
    for h, payload in payloads:
        held[h].add(payload)
    for h, found in held.items():
        places = [(i, j, t["txid"]) for i, t in enumerate(chain.blocks[h]["txs"]) for j in range(len(t["inputs"]))] if h in chain.blocks else []
        payload = min(found, key=str)
        if h not in chain.blocks:
            left_out[h] = "unknown block"
        elif len(found) > 1:
            left_out[h] = "differing payloads"
        elif payload is None or len(payload) != 8 * len(places):
            left_out[h] = "wrong length"
        else:
            for (i, j, txid), (v,) in zip(places, struct.iter_unpack("<q", payload)):
                rows[h, i, j] = (txid, None if v == -1 else v)
    return rows, left_out
