"""Replays and reorganisations of best chains, and Merkle proofs, against plain Python that goes block by block."""

import os
import random

import pytest

from blockframes.operators import merkle, replay
from blockframes.plans import chain_jobs
from blockframes.plans.chain import chain_from_raw
from tests.blockdata import COINBASE_INDEX, block_hash, block_record, coinbase, dsha, tx_bytes, txid
from tests.bruteforce import ZERO_HEX, Chain, best_chains, decoded_chain


def replayed(blocks):
    """``(n_inputs, missing, respent, unspent count, unspent value)`` after each of ``(txid, inputs, outputs)`` lists."""
    made, unspent, out = set(), {}, []
    for txs in blocks:
        counts = [0, 0, 0]
        for txid, inputs, outputs in txs:
            for point in inputs:
                if point == (ZERO_HEX, COINBASE_INDEX):
                    continue
                counts[0] += 1
                counts[1] += point not in made
                counts[2] += point in made and point not in unspent
                unspent.pop(point, None)
            for j, value in enumerate(outputs):
                made.add((txid, j))
                unspent[txid, j] = value
        out.append((*counts, len(unspent), sum(unspent.values())))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_of_best_chains(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(replay, "STRETCH", 7)
    folder = os.path.join(data_dir, name)
    chain = Chain(folder)
    want = {}
    for root, path in best_chains(chain).items():
        blocks = [[(t["txid"], [(p, i) for p, i, _, _ in t["inputs"]], [v for v, _ in t["outputs"]])
                   for t in chain.blocks[h]["txs"]] for h in path]
        want |= {h: (root, height, *state) for height, (h, state) in enumerate(zip(path, replayed(blocks)))}
    found = chain_jobs.job_replay_chain(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_replay_of_repeated_and_contested_outpoints(spark):
    draw = random.Random(5)
    ids = [bytes([k]) * 32 for k in range(1, 6)]
    best, inputs, outputs, want = [], [], [], {}
    for root in (b"a", b"b"):
        blocks = []
        for height in range(40):
            name, txs = root + bytes([height]), []
            best.append((name, root, height))
            for i in range(draw.randrange(4)):
                txid = draw.choice(ids)
                spent = [(draw.choice(ids), draw.randrange(2)) for _ in range(draw.randrange(3))]
                values = [txid[0] * 10 + j for j in range(draw.randrange(3))]
                txs.append((txid, spent, values))
                inputs += [(name, i, j, *point) for j, point in enumerate(spent)]
                outputs += [(name, i, txid, j, v) for j, v in enumerate(values)]
            blocks.append(txs)
        want |= {root + bytes([h]): state for h, state in enumerate(replayed(blocks))}
    inputs.append((b"stale", 0, 0, ids[0], 0))
    found = replay.replay(
        spark.createDataFrame(best, "block_hash binary, root_hash binary, height bigint"),
        spark.createDataFrame(inputs, "block_hash binary, tx_index int, input_index int, prev_txid binary, prev_index bigint"),
        spark.createDataFrame(outputs, "block_hash binary, tx_index int, txid binary, output_index int, value bigint"))
    assert {bytes(r.block_hash): tuple(r)[3:] for r in found.collect()} == want


def climb(txid: str, index: int, branch: list[str]) -> str:
    node = bytes.fromhex(txid)[::-1]
    for k, other in enumerate(branch):
        other = bytes.fromhex(other)[::-1]
        node = dsha(other + node if index >> k & 1 else node + other)
    return node[::-1].hex()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_branches_lead_to_the_root(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    chain = Chain(folder)
    declared = {h: r["raw"][44:76][::-1].hex() for h, r in chain.blocks.items()}
    found = chain_jobs.job_merkle_proofs(spark, folder).collect()
    assert {(r.block_hash, r.tx_index): r.txid for r in found} == {
        (h, i): t["txid"] for h, r in chain.blocks.items() for i, t in enumerate(r["txs"])}
    for r in found:
        assert (climb(r.txid, r.tx_index, r.branch) == declared[r.block_hash]) == r.proves
        assert len(r.branch) == (len(chain.blocks[r.block_hash]["txs"]) - 1).bit_length()
    assert any(r.proves for r in found)


@pytest.mark.parametrize("n", [1, 2, 3, 5, 6, 595])
def test_branches_of_any_number_of_transactions(spark, n):
    ids = [dsha(bytes([k % 256, k // 256])) for k in range(n)]
    root = merkle.tree_levels([t[::-1] for t in ids])[-1][0][::-1]
    found = merkle.merkle_proofs(spark.createDataFrame([(b"b", root), (b"c", b"x")], "block_hash binary, merkle_root binary"),
                                 spark.createDataFrame([(b, k, t) for b in (b"b", b"c") for k, t in enumerate(ids)],
                                                       "block_hash binary, tx_index int, txid binary")).collect()
    assert len(found) == 2 * n
    for r in found:
        assert climb(r.txid, r.tx_index, r.branch) == root.hex() and r.proves == (r.block_hash == b"b".hex())
        assert len(r.branch) == (n - 1).bit_length()


def reorganised(before, after):
    """``txid → (change, output value, replacement)`` between two states of a chain."""
    then, now = ({t["txid"] for path in best_chains(c).values() for h in path for t in c.blocks[h]["txs"]} for c in (before, after))
    txs = {t["txid"]: t for r in after.blocks.values() for t in r["txs"]}
    spent = {k: {(p, i) for p, i, _, _ in t["inputs"]} - {(ZERO_HEX, COINBASE_INDEX)} for k, t in txs.items()}
    return {k: ("gained" if k in now else "lost", sum(v for v, _ in txs[k]["outputs"]),
                None if k in now else min((o for o in now if o != k and spent[o] & spent[k]), default=None)) for k in then ^ now}


def test_reorganisation_by_the_later_crawl(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    found = chain_jobs.job_reorg_report(spark, folder).collect()
    want = reorganised(Chain(folder, ("block_archive",)), Chain(folder))
    assert want and {r.txid: tuple(r)[1:] for r in found} == want


def test_a_branch_that_takes_over(spark):
    source = coinbase(1)
    pay = [tx_bytes([(txid(source), 0, b"", 0)], [(v, b"")]) for v in (5, 6, 7)]
    root = block_record([source])
    a, b = (block_record([coinbase(k), tx], prev=block_hash(root), nonce=k) for k, tx in ((2, pay[0]), (3, pay[1])))
    longer = block_record([coinbase(4)], prev=block_hash(b))
    apart = block_record([coinbase(5), pay[2]], prev="ab" * 32)
    rows = [("early", r) for r in (root, a)] + [("late", r) for r in (b, longer, apart, a)]
    chain = chain_from_raw(spark, spark.createDataFrame(rows, "source string, raw binary"))
    found = {bytes(r.txid).hex(): (r.change, r.output_value, r.replaced_by and bytes(r.replaced_by).hex())
             for r in chain_jobs.reorg_report(chain, "early").collect()}
    assert found == reorganised(decoded_chain([root, a]), decoded_chain([r for _, r in rows]))
    assert found[txid(pay[0])] == ("lost", 5, min(txid(pay[1]), txid(pay[2])))
