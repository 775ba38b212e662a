"""Every row of the reports over a sample with repeated rows and keys, against plain Python.

Each function below lists a report's rows, in its column order, from the raw records.
"""

import datetime as dt
import hashlib
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from blockframes.plans import jobs, reports
from tests.blockdata import COINBASE_INDEX, block_hash, merkle
from tests.bruteforce import ZERO_HEX, Chain, best_chains, work


def day(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).date()


class Sample(Chain):
    """The records of a folder with what many reports look up."""

    def __init__(self, folder):
        super().__init__(folder)
        self.folder = folder
        self.valid = [r for r in self.records if r["txs"]]
        self.main = [r for r in self.valid if r["source"] == "block_archive"]
        self.txs, self.holders, self.created = {}, defaultdict(list), {}
        for h, r in self.blocks.items():
            for i, t in enumerate(r["txs"]):
                self.txs[t["txid"]] = t
                self.holders[t["txid"]].append((h, i))
                self.created[t["txid"]] = min(self.created.get(t["txid"], self.time[h]), self.time[h])
        self.firsts = {t for t, held in self.holders.items() if any(i == 0 for _, i in held)}
        self.used = self.spent()

    def rows(self, table):
        return pq.read_table(os.path.join(self.folder, f"{table}.parquet")).to_pylist()

    def totals(self, t):
        """A transaction's input total, None unless every input is valued, and its output total."""
        values = [self.outpoints.get((p, i), (None,))[0] for p, i, _, _ in t["inputs"]]
        return None if None in values else sum(values), sum(v for v, _ in t["outputs"])

    def resolved(self):
        for h, i, j, txid, prev, index in self.inputs():
            if (prev, index) != (ZERO_HEX, COINBASE_INDEX) and (prev, index) in self.outpoints:
                yield h, i, j, txid, prev, index, self.outpoints[prev, index][0]

    def unspent_by_script(self):
        out = defaultdict(lambda: [0, 0])
        for point, (value, script) in self.outpoints.items():
            if point not in self.used:
                out[script][0] += 1
                out[script][1] += value
        return out


def transactions(s):
    return [(block_hash(r["raw"]), i, t["txid"], t["version"], t["size"], len(t["inputs"]), len(t["outputs"]))
            for r in s.main for i, t in enumerate(r["txs"])]


def tx_inputs(s):
    return [(block_hash(r["raw"]), i, t["txid"], j, *x) for r in s.main for i, t in enumerate(r["txs"]) for j, x in enumerate(t["inputs"])]


def tx_outputs(s):
    return [(block_hash(r["raw"]), i, t["txid"], j, *x) for r in s.main for i, t in enumerate(r["txs"]) for j, x in enumerate(t["outputs"])]


def block_validation(s):
    copies = Counter(r["raw"] for r in s.valid)
    kept = {r["raw"]: r for r in s.valid}
    return [(hashlib.sha256(raw).hexdigest(), copies[raw], block_hash(raw), raw[:4].hex(), int.from_bytes(raw[4:8], "little") == r["end"] - 8,
             len(raw) - r["end"], raw[44:76][::-1].hex() == merkle([t["txid"] for t in r["txs"]])) for raw, r in kept.items()]


def duplicate_blocks(s):
    held = defaultdict(list)
    for r in s.records:
        if len(r["raw"]) >= 88:
            held[block_hash(r["raw"])].append(r)
    return [(h, len(x), len({r["raw"] for r in x}), len({r["source"] for r in x}) == 2) for h, x in held.items() if len(x) > 1]


def header_field_profile(s):
    groups = defaultdict(list)
    for h, r in s.blocks.items():
        groups[day(s.time[h]).strftime("%Y-%m"), int.from_bytes(r["raw"][8:12], "little")].append(h)
    return [(*k, len(x), len({s.blocks[h]["raw"][80:84] for h in x}), min(s.time[h] for h in x), max(s.time[h] for h in x),
             sum(s.time[h] < s.time.get(s.prev[h], s.time[h]) for h in x)) for k, x in groups.items()]


def block_intervals(s):
    return [(h, p, s.time[h] - s.time[p]) for h, p in s.prev.items() if p in s.blocks]


def block_difficulty(s):
    out = []
    for h, r in s.blocks.items():
        bits = r["raw"][80:84]
        target = (int.from_bytes(bits[:3], "little") & 0x7FFFFF) * 256 ** (bits[3] - 3)
        out.append((h, bits.hex(), f"{target:064x}", 65535 * 256 ** 26 / target))
    return out


def chain_gaps(s):
    main = {block_hash(r["raw"]) for r in s.main}
    children = defaultdict(list)
    for h in main:
        if s.prev[h] not in main:
            children[s.prev[h]].append(s.time[h])
    return [(p, len(x), min(x)) for p, x in children.items()]


def miner_shares(s):
    paid = defaultdict(list)
    for h, r in s.blocks.items():
        outputs = r["txs"][0]["outputs"]
        paid[max(enumerate(outputs), key=lambda x: (x[1][0], -x[0]))[1][1]].append(s.time[h])
    return [(script, len(x), len(x) / len(s.blocks), min(x), max(x)) for script, x in paid.items()]


def tx_size_histogram(s):
    groups = defaultdict(list)
    for txid, t in s.txs.items():
        groups[1 << t["size"].bit_length() - 1].append((txid in s.firsts, t["size"]))
    return [(k, len(x), sum(a for a, _ in x), sum(b for _, b in x)) for k, x in groups.items()]


def duplicate_txids(s):
    return [(t, len({h for h, _ in x}), sorted({h for h, _ in x}), all(i == 0 for _, i in x)) for t, x in s.holders.items() if len({h for h, _ in x}) > 1]


def on_best_chains(s):
    return {h for path in best_chains(s).values() for h in path}


def stale_blocks(s):
    best, heights, out = on_best_chains(s), s.heights(), []
    for h in s.blocks.keys() - best:
        fork = h
        while fork not in best:
            fork = s.prev[fork]
        out.append((h, heights[h][0], fork, heights[h][0] - heights[fork][0]))
    return out


def chain_tips(s):
    tips, heights, out = {path[-1] for path in best_chains(s).values()}, s.heights(), []
    for h in s.blocks.keys() - set(s.prev.values()):
        path = [h]
        while s.prev[path[-1]] in s.blocks:
            path.append(s.prev[path[-1]])
        out.append((h, heights[h][0], sum(work(s.blocks[b]["raw"][80:84]) for b in path), h in tips))
    return out


def input_status_daily(s):
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for (h, _, _), (value, status) in s.input_values().items():
        g = groups[day(s.time[h])]
        g[("resolved", "coinbase", "missing").index(status)] += 1
        g[3] += value or 0
    return [(d, r, c, m, total, m / (r + m) if r + m else None) for d, (r, c, m, total) in groups.items()]


def spend_delays(s):
    return [(h, i, j, value, s.time[h] - s.created[prev]) for h, i, j, _, prev, _, value in s.resolved()]


def coin_days_destroyed(s):
    groups = {h: [0, 0.0] for h in s.blocks}
    for h, _, _, value, delay in spend_delays(s):
        groups[h][0] += 1
        groups[h][1] += value / 100_000_000 * (delay / 86_400)
    return [(h, *x) for h, x in groups.items()]


def value_overspends(s):
    both = ((t, *s.totals(x)) for t, x in s.txs.items() if t not in s.firsts)
    return [(t, i, o, o - i) for t, i, o in both if i is not None and o > i]


def block_fees(s):
    out = []
    for h, r in s.blocks.items():
        totals = [s.totals(t) for t in r["txs"]]
        known = sum(i - o for i, o in totals[1:] if i is not None)
        out.append((h, len(totals), known, sum(i is None for i, _ in totals[1:]), totals[0][1], totals[0][1] - known))
    return out


def large_transfers(s):
    largest = sorted((-s.totals(t)[1], txid) for txid, t in s.txs.items() if txid not in s.firsts)[:100]
    return [(k, t, -v, len(s.txs[t]["outputs"]), s.created[t]) for k, (v, t) in enumerate(largest, 1)]


def payload_coverage(s):
    covered = {r["block_hash"] for r in s.rows("block_payloads")}
    return [(h, min(s.sources[h]), sum(len(t["inputs"]) for t in r["txs"]), s.time[h]) for h, r in s.blocks.items() if h not in covered]


def payload_drift(s):
    fresh, out = s.payloads(), []
    for h, payload in {(r["block_hash"], r["payload"].hex()) for r in s.rows("block_payloads")}:
        n, now = fresh.get(h, (None, None))
        out.append((h, payload, "unknown_block" if now is None else "current" if now == payload
                    else "length_differs" if len(now) != len(payload) else "values_differ", n))
    return out


def changed_objects(s):
    stored = {r["object_key"]: r["etag"] for r in s.rows("object_inventory") if r["is_latest"] and not r["is_delete_marker"] and r["etag"]}
    named = {(f"networks/f9beb4d9/blocks/{r['block_hash']}/txins", hashlib.md5(r["payload"]).hexdigest(), len(r["payload"]))
             for r in s.rows("block_payloads")}
    return [(k, md5, n, "different" if k in stored else "absent") for k, md5, n in named if stored.get(k) != md5]


def script_type(script):
    b = bytes.fromhex(script)
    if not b:
        return "empty"
    if len(b) == 25 and b[:3] == b"\x76\xa9\x14" and b[23:] == b"\x88\xac":
        return "p2pkh"
    if len(b) == 23 and b[:2] == b"\xa9\x14" and b[22:] == b"\x87":
        return "p2sh"
    if (len(b), b[0]) in ((35, 0x21), (67, 0x41)) and b[-1] == 0xAC:
        return "p2pk"
    if b[-1] == 0xAE and 0x51 <= b[0] <= 0x60:
        return "multisig"
    return "nulldata" if b[0] == 0x6A else "nonstandard"


def script_type_counts(s):
    groups = defaultdict(list)
    for r in s.blocks.values():
        for t in r["txs"]:
            for value, script in t["outputs"]:
                groups[script_type(script)].append(value)
    return [(k, len(x), sum(x)) for k, x in groups.items()]


def data_carrier_outputs(s):
    out = []
    for (txid, j), (value, script) in s.outpoints.items():
        if script.startswith("6a"):
            b = bytes.fromhex(script)[1:]
            skip = 0 if not b else 1 if b[0] < 0x4C else {0x4C: 2, 0x4D: 3}.get(b[0], 0)
            out.append((txid, j, value, b[skip:].hex(), len(b[skip:])))
    return out


def dust_outputs(s):
    return [(*p, v, script, p in s.used) for p, (v, script) in s.outpoints.items() if 1 <= v < 546 and not script.startswith("6a")]


def top_scripts_by_balance(s):
    largest = sorted((-v, script, n) for script, (n, v) in s.unspent_by_script().items())[:100]
    return [(k, script, -v, n) for k, (v, script, n) in enumerate(largest, 1)]


def script_activity(s):
    groups = defaultdict(list)
    for p, (value, script) in s.outpoints.items():
        groups[script].append((value, p in s.used, s.created[p[0]]))
    return [(k, len(x), sum(v for v, _, _ in x), sum(u for _, u, _ in x), sum(v for v, u, _ in x if u), min(t for *_, t in x), max(t for *_, t in x))
            for k, x in groups.items()]


def tx_graph_edges(s):
    groups = defaultdict(list)
    for txid, t in s.txs.items():
        for p, i, _, _ in t["inputs"]:
            if (p, i) in s.outpoints:
                groups[p, txid].append(s.outpoints[p, i][0])
    return [(*k, len(x), sum(x)) for k, x in groups.items()]


def clusters(s):
    """Script → the smallest script of its cluster."""
    above = {}

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for txid, t in s.txs.items():
        if txid not in s.firsts:
            tops = sorted({top(s.outpoints[p, i][1]) for p, i, _, _ in t["inputs"] if (p, i) in s.outpoints})
            above.update(dict.fromkeys(tops, tops[0] if tops else None))
    return {x: top(x) for x in list(above)}


def script_clusters(s):
    found = clusters(s)
    size = Counter(found.values())
    return [(k, c, size[c]) for k, c in found.items()]


def cluster_balances(s):
    found, groups = clusters(s), defaultdict(list)
    for script, x in s.unspent_by_script().items():
        groups[found.get(script, script)].append(x)
    return [(c, len(x), sum(n for n, _ in x), sum(v for _, v in x)) for c, x in groups.items()]


def taint_reach(s):
    paid = Counter(script for r in s.blocks.values() for t in r["txs"] for _, script in t["outputs"])
    points = Counter(script for _, script in s.outpoints.values())
    target = min(points, key=lambda x: (-points[x], x))
    assert target == min(paid, key=lambda x: (-paid[x], x))
    seeds = {t: sum(v for v, script in x["outputs"] if script == target) for t, x in s.txs.items() if any(script == target for _, script in x["outputs"])}
    next_ = defaultdict(set)
    for a, b, _, _ in tx_graph_edges(s):
        next_[a].add(b)
    hops, edge, k = dict.fromkeys(seeds, 0), set(seeds), 0
    while edge:
        k += 1
        edge = {b for a in edge for b in next_[a]} - hops.keys()
        hops |= dict.fromkeys(edge, k)
    return [(t, n, seeds.get(t)) for t, n in hops.items()]


def spend_chain_depth(s):
    out = []
    for h, r in s.blocks.items():
        here, depth = {t["txid"]: t for t in r["txs"]}, {}

        def of(txid):
            if txid not in depth:
                parents = {p for p, i, _, _ in here[txid]["inputs"] if p in here and i < len(here[p]["outputs"])}
                depth[txid] = 1 + max(map(of, parents)) if parents else 0
            return depth[txid]

        out += [(h, i, t["txid"], of(t["txid"])) for i, t in enumerate(r["txs"]) if of(t["txid"])]
    return out


def block_vector_lines(s):
    entries = defaultdict(list)
    for (h, i, j), (value, _) in s.input_values().items():
        entries[h].append((i, j, -1 if value is None else value))
    return [(h, "|".join(f"({i},{j},{v})" for i, j, v in sorted(x))) for h, x in entries.items()]


def merged_late_blocks(s):
    before = Chain(s.folder, ("block_archive",)).payloads()
    return [(h, p, "new" if h not in before else "unchanged" if before[h][1] == p else "updated") for h, (_, p) in s.payloads().items()]


def rebalanced(s):
    return [(r["raw"],) for r in s.records if r["source"] == "block_archive"]


EXPECTED = {f: getattr(reports, f.__name__) for f in (
    transactions, tx_inputs, tx_outputs, block_validation, duplicate_blocks, header_field_profile, block_intervals, block_difficulty, chain_gaps,
    miner_shares, tx_size_histogram, duplicate_txids, stale_blocks, chain_tips, input_status_daily, spend_delays, coin_days_destroyed,
    block_fees, large_transfers, payload_coverage, payload_drift, changed_objects, script_type_counts, data_carrier_outputs,
    dust_outputs, top_scripts_by_balance, script_activity, tx_graph_edges, script_clusters, cluster_balances, taint_reach, spend_chain_depth)}
EXPECTED |= {block_vector_lines: jobs.job_text_reports, merged_late_blocks: jobs.job_merge_late_blocks, rebalanced: jobs.job_rebalance}


@pytest.fixture(scope="module")
def sample(data_dir):
    return Sample(os.path.join(data_dir, "odd"))


def test_overspends(spark, data_dir):
    # Too rare for the sample above.
    sample = Sample(os.path.join(data_dir, "sf0.1"))
    want = comparable(value_overspends(sample))
    assert want and comparable(reports.value_overspends(spark, sample.folder).collect()) == want


def comparable(rows):
    """Rows in one order, floats rounded to 9 digits."""
    def plain(x):
        if isinstance(x, float):
            return 0.0 if abs(x) < 1e-12 else round(x, 8 - math.floor(math.log10(abs(x))))
        return bytes(x) if isinstance(x, bytearray) else int(x) if type(x).__name__ == "Decimal" else x
    return sorted((tuple(map(plain, r)) for r in rows), key=repr)


@pytest.mark.parametrize("expected", EXPECTED, ids=lambda f: f.__name__)
def test_all_rows(spark, sample, expected):
    want = comparable(expected(sample))
    assert want and comparable(EXPECTED[expected](spark, sample.folder).collect()) == want
