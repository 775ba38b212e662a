"""Reports over the sample tables, each checked against a brute-force Python result.

The ``odd`` sample carries nulls, repeated rows and repeated keys; ``sf0.001``
is a small regular sample.
"""

import math
import os
from collections import Counter, defaultdict

import pytest

from blockframes.plans import jobs, reports
from tests.bruteforce import ZERO_HEX, Chain

SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, Chain(folder)


def test_malformed_records(spark, sample):
    folder, chain = sample
    got = Counter((r.source, r.reason) for r in reports.malformed_records(spark, folder).collect())
    want = Counter((r["source"], r["reason"]) for r in chain.records if r["reason"])
    assert got == want


def test_input_values(spark, sample):
    folder, chain = sample
    got = {(r.block_hash, r.tx_index, r.input_index): (r.value, r.status)
           for r in reports.input_values(spark, folder).collect()}
    assert got == chain.input_values()


def test_payloads(spark, sample):
    folder, chain = sample
    got = {r.block_hash: (r.n_inputs, r.payload_hex)
           for r in reports.input_payloads(spark, folder).collect()}
    assert got == chain.payloads()
    got32 = {r.block_hash: (r.n_inputs, r.payload_hex)
             for r in reports.block_payloads_32(spark, folder).collect()}
    assert got32 == chain.payloads(width=4)


def test_text_entries(spark, sample):
    folder, chain = sample
    values = chain.input_values()
    per_block = defaultdict(list)
    for (h, i, j), (v, _) in values.items():
        per_block[h].append((i, j, -1 if v is None else v))
    want = {h: "|".join(f"({i},{j},{v})" for i, j, v in sorted(e)) for h, e in per_block.items()}
    got = {r.block_hash: r.entries_text for r in reports.block_vector_text(spark, folder).collect()}
    assert got == want


def test_utxo_and_balances(spark, sample):
    folder, chain = sample
    want = chain.utxo()
    got = {(r.txid, r.output_index): (r.value, r.script, r.first_time)
           for r in reports.utxo_set(spark, folder).collect()}
    assert got == want
    balances = defaultdict(lambda: [0, 0])
    for value, script, _ in want.values():
        balances[script][0] += 1
        balances[script][1] += value
    got_b = {r.script: [r.n_unspent, r.balance] for r in reports.script_balances(spark, folder).collect()}
    assert got_b == dict(balances)


def test_daily_chain_stats(spark, sample):
    import datetime as dt
    folder, chain = sample
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for h, r in chain.blocks.items():
        day = dt.datetime.fromtimestamp(chain.time[h], dt.timezone.utc).date()
        w = want[day]
        w[0] += 1
        w[1] += len(r["txs"])
        w[2] += sum(len(t["inputs"]) for t in r["txs"])
        w[3] += sum(len(t["outputs"]) for t in r["txs"])
        w[4] += sum(v for t in r["txs"] for v, _ in t["outputs"])
        w[5] += r["end"]
    got = {r.day: [r.n_blocks, r.n_transactions, r.n_inputs, r.n_outputs, r.output_value,
                   r.block_bytes] for r in reports.daily_chain_stats(spark, folder).collect()}
    assert got == dict(want)


def test_tx_fees(spark, sample):
    folder, chain = sample
    firsts = {r["txs"][0]["txid"] for r in chain.blocks.values()}
    txs = {}
    for r in chain.blocks.values():
        for t in r["txs"]:
            txs.setdefault(t["txid"], t)
    want = {}
    for tid, t in txs.items():
        if tid in firsts:
            continue
        vals = [chain.outpoints.get((p, i), (None,))[0] for p, i, _, _ in t["inputs"]]
        total_in = None if any(v is None for v in vals) else sum(vals)
        total_out = sum(v for v, _ in t["outputs"])
        want[tid] = (total_in, total_out, None if total_in is None else total_in - total_out)
    got = {r.txid: (r.input_total, r.output_total, r.fee)
           for r in reports.tx_fees(spark, folder).collect()}
    assert got == want


def test_double_spends_and_missing(spark, sample):
    folder, chain = sample
    spenders = defaultdict(set)
    missing = Counter()
    for h, i, j, tid, prev, index in chain.inputs():
        if prev == ZERO_HEX and index == 0xFFFFFFFF:
            continue
        spenders[(prev, index)].add(tid)
        if (prev, index) not in chain.outpoints:
            missing[(prev, index)] += 1
    want = {k: sorted(v) for k, v in spenders.items() if len(v) >= 2}
    got = {(r.prev_txid, r.prev_index): r.spending_txids
           for r in reports.double_spends(spark, folder).collect()}
    assert got == want
    got_m = {(r.prev_txid, r.prev_index): r.n_inputs
             for r in reports.missing_prevouts(spark, folder).collect()}
    assert got_m == dict(missing)


def test_chain_heights(spark, sample):
    folder, chain = sample
    got = {r.block_hash: (r.height, r.root_hash)
           for r in reports.chain_heights(spark, folder).collect()}
    assert got == chain.heights()


def test_summaries(spark, sample):
    folder, chain = sample
    want = {h: m for h, m in chain.merkle_roots().items() if "block_archive" in chain.sources[h]}
    got = {r.block_hash: r.computed_merkle_root for r in jobs.job_summaries(spark, folder).collect()}
    assert got == want


def test_grouped_method(spark, sample):
    folder, chain = sample
    events = defaultdict(list)
    for r in chain.records:
        if r["txs"] is None:
            continue
        h = __import__("tests.blockdata", fromlist=["block_hash"]).block_hash(r["raw"])
        for i, t in enumerate(r["txs"]):
            for j, (v, _) in enumerate(t["outputs"]):
                events[(t["txid"], j)].append((0, h, -1, -1, v))
            for j, (p, k, _, _) in enumerate(t["inputs"]):
                events[(p, k)].append((1, h, i, j, None))
    per_block = defaultdict(list)
    for evs in events.values():
        evs.sort(key=lambda e: e[:4])
        first, rest = evs[0], evs[1:]
        given = -1 if first[4] is None else first[4]
        for tag, h, i, j, _ in rest:
            per_block[h].append((i, j, given))
    want = {}
    for h, e in per_block.items():
        e.sort()
        want[h] = (len(e), b"".join((v & (2 ** 64 - 1)).to_bytes(8, "little") for *_, v in e).hex())
    got = {r.block_hash: (r.n_entries, r.payload_hex)
           for r in jobs.job_input_values_grouped(spark, folder).collect()}
    assert got == want


def _utc_day(seconds):
    import datetime as dt
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).date()


def test_fee_rate_daily(spark, sample):
    folder, chain = sample
    firsts = {r["txs"][0]["txid"] for r in chain.blocks.values()}
    txs, first_time = {}, {}
    for h, r in chain.blocks.items():
        for t in r["txs"]:
            txs.setdefault(t["txid"], t)
            first_time[t["txid"]] = min(first_time.get(t["txid"], chain.time[h]), chain.time[h])
    per_day = defaultdict(list)
    for tid, t in txs.items():
        vals = [chain.outpoints.get((p, i), (None,))[0] for p, i, _, _ in t["inputs"]]
        if tid in firsts or any(v is None for v in vals):
            continue
        fee = sum(vals) - sum(v for v, _ in t["outputs"])
        per_day[_utc_day(first_time[tid])].append((fee, t["size"]))
    got = {r.day: r for r in reports.fee_rate_daily(spark, folder).collect()}
    assert set(got) == set(per_day)
    for day, rows in per_day.items():
        r = got[day]
        fees = sum(f for f, _ in rows)
        size = sum(s for _, s in rows)
        assert (r.n_transactions, r.total_fees, r.total_bytes, r.n_overspending) == (
            len(rows), fees, size, sum(1 for f, _ in rows if f < 0))
        assert r.mean_fee_per_byte == pytest.approx(fees / size)
        rates = sorted(f / s for f, s in rows)
        n = len(rates)
        for p, v in ((0.1, r.fee_per_byte_p10), (0.5, r.fee_per_byte_p50),
                     (0.9, r.fee_per_byte_p90)):
            # Samples this small are summarised exactly: the smallest rate
            # with at least p of the day's rates at or below it.
            assert v == rates[max(math.ceil(p * n), 1) - 1]


def test_script_reuse(spark, sample):
    folder, chain = sample
    first = {}
    for h, r in chain.blocks.items():
        for t in r["txs"]:
            for j in range(len(t["outputs"])):
                key = (t["txid"], j)
                first[key] = min(first.get(key, chain.time[h]), chain.time[h])
    per_script = defaultdict(lambda: [0, set(), set(), 0])
    for (tid, j), (value, script) in chain.outpoints.items():
        s = per_script[script]
        s[0] += 1
        s[1].add(tid)
        s[2].add(_utc_day(first[(tid, j)]))
        s[3] += value
    want = {script: (n, len(t), len(d), min(d), max(d), v, len(t) > 1)
            for script, (n, t, d, v) in per_script.items()}
    got = {r.script: (r.n_outputs, r.n_transactions, r.n_days, r.first_day, r.last_day,
                      r.total_received, r.is_reused)
           for r in reports.script_reuse(spark, folder).collect()}
    assert got == want


def test_coinbase_maturity(spark, sample):
    folder, chain = sample
    best = {r.block_hash: (r.root_hash, r.height)
            for r in reports.best_chain(spark, folder).collect()}
    created = defaultdict(list)
    for h, (root, height) in best.items():
        created[chain.blocks[h]["txs"][0]["txid"]].append((root, height))
    want = set()
    for h, i, j, tid, prev, index in chain.inputs():
        if h not in best or (prev == ZERO_HEX and index == 0xFFFFFFFF):
            continue
        root, height = best[h]
        earlier = [c for r, c in created.get(prev, []) if r == root and c <= height]
        if earlier and height - max(earlier) < 100:
            want.add((h, tid, j, prev, index, max(earlier), height - max(earlier)))
    got = {(r.block_hash, r.txid, r.input_index, r.coinbase_txid, r.prev_index,
            r.created_height, r.depth)
           for r in reports.coinbase_maturity(spark, folder).collect()}
    assert got == want


def test_non_final_transactions(spark, sample):
    folder, chain = sample
    heights = chain.heights()
    want = set()
    for h, r in chain.blocks.items():
        height, time = heights[h][0], chain.time[h]
        for i, t in enumerate(r["txs"]):
            lock = t["lock_time"]
            open_inputs = sum(1 for *_, seq in t["inputs"] if seq != 0xFFFFFFFF)
            if lock == 0 or not open_inputs:
                continue
            if lock >= (height if lock < 500_000_000 else time):
                want.add((h, i, t["txid"], lock, open_inputs))
    got = {(r.block_hash, r.tx_index, r.txid, r.lock_time, r.n_non_final_inputs)
           for r in reports.non_final_transactions(spark, folder).collect()}
    assert got == want


def test_branch_conflicts(spark, sample):
    folder, chain = sample
    best = {r.block_hash for r in reports.best_chain(spark, folder).collect()}
    tree = {h: root for h, (_, root) in chain.heights().items()}
    best_spenders = defaultdict(set)
    for h, i, j, tid, prev, index in chain.inputs():
        if h in best and not (prev == ZERO_HEX and index == 0xFFFFFFFF):
            best_spenders[(tree[h], prev, index)].add(tid)
    per_tx = defaultdict(lambda: [0, 0, 0, set()])
    for h, i, j, tid, prev, index in chain.inputs():
        if h in best or (prev == ZERO_HEX and index == 0xFFFFFFFF):
            continue
        others = best_spenders.get((tree[h], prev, index), set()) - {tid}
        if not others:
            continue
        w = per_tx[(h, tid)]
        w[0] += 1
        if (prev, index) in chain.outpoints:
            w[1] += chain.outpoints[(prev, index)][0]
        else:
            w[2] += 1
        w[3] |= others
    want = {k: (n, v, u, sorted(o)) for k, (n, v, u, o) in per_tx.items()}
    got = {(r.block_hash, r.txid): (r.n_conflicting_inputs, r.value_at_stake, r.n_unvalued,
                                    r.best_chain_txids)
           for r in reports.branch_conflicts(spark, folder).collect()}
    assert got == want


def test_input_values_job(spark, sample):
    folder, chain = sample
    got = {r.block_hash: (r.n_inputs, r.payload_hex)
           for r in jobs.job_input_values(spark, folder).collect()}
    assert got == chain.payloads()


def test_unspent_age_profile(spark, sample):
    folder, chain = sample
    end = max(chain.time.values())
    bounds = [1, 7, 30, 182, 365, 730]
    want = [[0, 0] for _ in range(len(bounds) + 1)]
    for value, _, first in chain.utxo().values():
        age = (end - first) / 86400.0
        band = next((i for i, b in enumerate(bounds) if age < b), len(bounds))
        want[band][0] += 1
        want[band][1] += value
    got = sorted((r.band, r.n_unspent, r.value)
                 for r in reports.unspent_age_profile(spark, folder).collect())
    assert got == [(i, n, v) for i, (n, v) in enumerate(want)]


def test_block_space_daily(spark, sample):
    folder, chain = sample
    per_day = defaultdict(list)
    for h, r in chain.blocks.items():
        per_day[_utc_day(chain.time[h])].append(r["end"] - 8)
    got = {r.day: r for r in reports.block_space_daily(spark, folder).collect()}
    assert set(got) == set(per_day)
    for day, sizes in per_day.items():
        r = got[day]
        assert (r.n_blocks, r.total_bytes, r.max_block_bytes, r.n_near_full, r.n_oversized) == (
            len(sizes), sum(sizes), max(sizes), sum(1 for s in sizes if s >= 950_000),
            sum(1 for s in sizes if s > 1_000_000))
        assert r.mean_block_bytes == pytest.approx(sum(sizes) / len(sizes))
        assert r.mean_fill == pytest.approx(sum(sizes) / len(sizes) / 1_000_000)


def test_fork_points(spark, sample):
    folder, chain = sample
    best = {r.block_hash: r.height for r in reports.best_chain(spark, folder).collect()}
    heights = chain.heights()
    per_fork = defaultdict(lambda: [0, 0, 0, None, None])
    for h in chain.blocks:
        if h in best:
            continue
        node = h
        while node not in best:
            node = chain.prev[node]
        w = per_fork[node]
        w[0] += chain.prev[h] == node
        w[1] += 1
        w[2] = max(w[2], heights[h][0] - best[node])
        t = chain.time[h]
        w[3] = t if w[3] is None else min(w[3], t)
        w[4] = t if w[4] is None else max(w[4], t)
    want = {f: (best[f], *w) for f, w in per_fork.items()}
    got = {r.fork_hash: (r.fork_height, r.n_branches, r.n_stale_blocks, r.longest_branch,
                         r.first_stale_time, r.last_stale_time)
           for r in reports.fork_points(spark, folder).collect()}
    assert got == want


def test_tx_version_adoption(spark, sample):
    folder, chain = sample
    txs, first = {}, {}
    for h, r in chain.blocks.items():
        for t in r["txs"]:
            txs.setdefault(t["txid"], t)
            first[t["txid"]] = min(first.get(t["txid"], chain.time[h]), chain.time[h])
    want = defaultdict(lambda: [0, 0])
    for tid, t in txs.items():
        w = want[(_utc_day(first[tid]).strftime("%Y-%m"), t["version"])]
        w[0] += 1
        w[1] += any(seq < 0xFFFFFFFE for *_, seq in t["inputs"])
    got = {(r.month, r.tx_version): [r.n_transactions, r.n_replaceable]
           for r in reports.tx_version_adoption(spark, folder).collect()}
    assert got == dict(want)


def _carried(script: bytes) -> bytes:
    if len(script) <= 1:
        return b""
    op = script[1]
    if op < 0x4C:
        return script[2:]
    if op == 0x4C and len(script) >= 3:
        return script[3:]
    if op == 0x4D and len(script) >= 4:
        return script[4:]
    return script[1:]


def test_data_carrier_protocols(spark, sample):
    folder, chain = sample
    first = {}
    for h, r in chain.blocks.items():
        for t in r["txs"]:
            for j in range(len(t["outputs"])):
                key = (t["txid"], j)
                first[key] = min(first.get(key, chain.time[h]), chain.time[h])
    want = defaultdict(lambda: [0, 0, 0])
    for key, (value, script_hex) in chain.outpoints.items():
        script = bytes.fromhex(script_hex)
        if not script or script[0] != 0x6A:
            continue
        data = _carried(script)
        w = want[(_utc_day(first[key]).strftime("%Y-%m"), data[:4].hex())]
        w[0] += 1
        w[1] += len(data)
        w[2] += value
    got = {(r.month, r.tag_hex): [r.n_outputs, r.data_bytes, r.total_value]
           for r in reports.data_carrier_protocols(spark, folder).collect()}
    assert got == dict(want)


def test_script_type_adoption(spark, sample):
    folder, chain = sample
    first = {}
    for h, r in chain.blocks.items():
        for t in r["txs"]:
            for j in range(len(t["outputs"])):
                key = (t["txid"], j)
                first[key] = min(first.get(key, chain.time[h]), chain.time[h])
    classes = {r.script: r.script_type
               for r in reports.script_reuse(spark, folder).select("script", "script_type").collect()}
    want = defaultdict(lambda: [0, 0])
    for key, (value, script) in chain.outpoints.items():
        w = want[(_utc_day(first[key]).strftime("%Y-%m"), classes[script])]
        w[0] += 1
        w[1] += value
    per_month = Counter()
    for (month, _), (n, _) in want.items():
        per_month[month] += n
    got = {(r.month, r.script_type): (r.n_outputs, r.total_value, r.output_share)
           for r in reports.script_type_adoption(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, v) in want.items():
        assert got[k][:2] == (n, v)
        assert got[k][2] == pytest.approx(n / per_month[k[0]])
