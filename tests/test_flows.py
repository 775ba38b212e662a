"""Reports over time, value and owners against plain Python on the odd sample."""

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pytest

from blockframes.plans import flows, reports
from tests.blockdata import COINBASE_INDEX
from tests.bruteforce import ZERO_HEX, Chain


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def sample(data_dir, request):
    folder = os.path.join(data_dir, request.param)
    return folder, Chain(folder)


def day(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).date()


def test_median_time_past(spark, sample):
    folder, chain = sample
    expected = {}
    for block in chain.blocks:
        times, at = [], chain.prev[block]
        while at in chain.blocks and len(times) < 11:
            times.append(chain.time[at])
            at = chain.prev[at]
        median = sorted(times)[len(times) // 2] if times else None
        expected[block] = (len(times), median, chain.time[block] > median if times else None)
    assert {r.block_hash: tuple(r)[1:] for r in flows.median_time_past(spark, folder).collect()} == expected


def test_daily_balances(spark, sample):
    folder, chain = sample
    created, spent = {}, {}
    for block, record in chain.blocks.items():
        for tx in record["txs"]:
            for k in range(len(tx["outputs"])):
                created[tx["txid"], k] = min(created.get((tx["txid"], k), 1 << 40), chain.time[block])
            for prev, index, *_ in tx["inputs"]:
                spent[prev, index] = min(spent.get((prev, index), 1 << 40), chain.time[block])
    moves = defaultdict(lambda: [0, 0])
    for point, (value, script) in chain.outpoints.items():
        moves[script, day(created[point])][0] += value
        if point in spent:
            moves[script, day(spent[point])][1] += value
    expected, held = {}, defaultdict(int)
    for (script, when), (got, gone) in sorted(moves.items()):
        held[script] += got - gone
        expected[script if isinstance(script, str) else script.hex(), when] = (got, gone, held[script])
    found = {(r.script, r.day): tuple(r)[2:] for r in flows.script_balance_daily(spark, folder).collect()}
    assert found == expected


def test_addresses(spark, sample):
    folder, chain = sample
    scripts = {s if isinstance(s, str) else s.hex() for _, s in chain.outpoints.values()}
    payloads = {s: "00" + s[6:46] for s in scripts if len(s) == 50 and s.startswith("76a914") and s.endswith("88ac")}
    payloads |= {s: "05" + s[4:44] for s in scripts if len(s) == 46 and s.startswith("a914") and s.endswith("87")}
    found = {r.script: r.address for r in flows.script_addresses(spark, folder).collect()}
    assert found.keys() == payloads.keys() and found
    for script, address in found.items():
        number = 0
        for letter in address:
            number = 58 * number + flows.BASE58.index(letter)
        data = number.to_bytes(25, "big")
        assert data[:21].hex() == payloads[script]
        assert data[21:] == hashlib.sha256(hashlib.sha256(data[:21]).digest()).digest()[:4]
        assert len(address) - len(address.lstrip("1")) == len(data) - len(data.lstrip(b"\0"))


def test_peel_chains(spark, sample):
    folder, chain = sample
    txs = {tx["txid"]: tx for record in chain.blocks.values() for tx in record["txs"]}
    peels = {t: tx for t, tx in txs.items() if len(tx["inputs"]) == 1 and len(tx["outputs"]) == 2
             and tx["inputs"][0][:2] != (ZERO_HEX, COINBASE_INDEX)}
    large = {t: 0 if tx["outputs"][0][0] >= tx["outputs"][1][0] else 1 for t, tx in peels.items()}
    follower = {}
    for t in sorted(peels, reverse=True):
        prev, index = peels[t]["inputs"][0][:2]
        if prev in peels and index == large[prev]:
            follower[prev] = t
    expected = set()
    for t in peels.keys() - set(follower.values()):
        path = [t]
        while path[-1] in follower:
            path.append(follower[path[-1]])
        if len(path) > 1:
            value = lambda x, k: peels[x]["outputs"][k][0]
            expected.add((t, path[-1], len(path), sum(value(x, 1 - large[x]) for x in path), value(path[-1], large[path[-1]])))
    assert {tuple(r) for r in flows.peel_chains(spark, folder).collect()} == expected


def test_last_balance_is_the_balance(spark, sample):
    folder, _ = sample
    last = {}
    for r in sorted(flows.script_balance_daily(spark, folder).collect(), key=lambda r: r.day):
        last[r.script] = r.balance
    now = {r.script: r.balance for r in reports.script_balances(spark, folder).collect()}
    assert {s: b for s, b in last.items() if b} == {s: b for s, b in now.items() if b}
