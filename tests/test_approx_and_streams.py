"""Approximate reports stay inside their error bounds; streams end where batch jobs do."""

import os
from collections import Counter, defaultdict

import pytest

from blockframes.plans import jobs, reports, streams
from tests.bruteforce import Chain


@pytest.fixture(scope="module")
def sample(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return folder, Chain(folder)


def _outputs(chain):
    import datetime as dt
    for h, r in chain.blocks.items():
        day = dt.datetime.fromtimestamp(chain.time[h], dt.timezone.utc).date()
        for t in r["txs"]:
            for v, s in t["outputs"]:
                yield day, v, s


def test_distinct_scripts_within_five_percent(spark, sample):
    folder, chain = sample
    exact = defaultdict(set)
    counts = Counter()
    for day, _, s in _outputs(chain):
        exact[day].add(s)
        counts[day] += 1
    got = {r.day: (r.approx_scripts, r.n_outputs)
           for r in reports.approx_distinct_scripts_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (approx, n) in got.items():
        assert n == counts[day]
        assert abs(approx - len(exact[day])) <= 0.05 * len(exact[day])


def test_quantile_ranks(spark, sample):
    folder, chain = sample
    by_month = defaultdict(list)
    for day, v, _ in _outputs(chain):
        by_month[day.strftime("%Y-%m")].append(v)
    for r in reports.approx_value_quantiles(spark, folder).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.n_outputs == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_heavy_scripts(spark, sample):
    folder, chain = sample
    counts = Counter(s for _, _, s in _outputs(chain))
    n = sum(counts.values())
    got = {r.script: r.approx_outputs for r in reports.approx_heavy_scripts(spark, folder).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, a in got.items():
        assert abs(a - counts[s]) <= 0.001 * n


def test_block_membership(spark, sample):
    folder, chain = sample
    got = {r.block_hash: r.maybe_present for r in reports.approx_block_membership(spark, folder).collect()}
    members = [k for k in got if k in chain.blocks]
    others = [k for k in got if k not in chain.blocks]
    assert all(got[k] for k in members)
    assert sum(got[k] for k in others) <= 0.01 * max(len(others), 1)


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_streams_match_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert _rows(streams.stream_daily_stats(spark, folder), ["day"]) == \
        _rows(reports.daily_chain_stats(spark, folder), ["day"])
    assert _rows(streams.stream_input_values(spark, folder), ["block_hash"]) == \
        _rows(reports.input_payloads(spark, folder), ["block_hash"])
    assert _rows(streams.stream_utxo_updates(spark, folder), ["txid", "output_index"]) == \
        _rows(reports.utxo_set(spark, folder), ["txid", "output_index"])
    assert _rows(streams.stream_decode_blocks(spark, folder), ["block_hash"]) == \
        _rows(jobs.job_decode_archive(spark, folder), ["block_hash"])


def test_stream_publish_writes_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    state = {r.object_key: r for r in streams.stream_publish(spark, folder).collect()}
    plan = {r.object_key: r for r in jobs.job_publish(spark, folder).collect()}
    for key, r in state.items():
        assert plan[key].action in ("written", "skipped")
        assert r.writes == (1 if plan[key].action == "written" else 0)
        assert r.md5 == plan[key].md5
