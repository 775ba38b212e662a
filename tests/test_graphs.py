"""Block trees and spend-graph algorithms against plain-Python versions."""

import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from blockframes.operators import chaintree
from blockframes.operators.graph import connected_components, pagerank, shortest_hops


def _forest(seed=7, n=300):
    """A random forest of blocks with branches, several roots and a missing parent."""
    rng = random.Random(seed)
    blocks = []
    for i in range(n):
        parent = rng.choice([None] + [b[0] for b in blocks[-5:]]) if i % 60 else None
        if i == 120:
            parent = b"\xee" * 32
        blocks.append(((i + 1).to_bytes(32, "big"), parent or b"\x00" * 32, 1000 + rng.randint(-5, 50) * i,
                       rng.choice([1, 1, 1, 2])))
    return blocks


def _frame(spark, blocks):
    return spark.createDataFrame(blocks, "block_hash binary, prev_block_hash binary, time bigint, w int") \
        .withColumn("work", F.col("w").cast("decimal(38,0)"))


def _expected(blocks):
    by = {b[0]: b for b in blocks}
    info = {}
    for h in by:
        path = [h]
        while by[path[-1]][1] in by:
            path.append(by[path[-1]][1])
        info[h] = (len(path) - 1, path[-1], sum(by[p][3] for p in path), path)
    tips = {}
    for h, (height, root, work, _) in info.items():
        key = (-work, by[h][2], h)
        if root not in tips or key < tips[root][0]:
            tips[root] = (key, h)
    best = set()
    for _, tip in tips.values():
        best.update(info[tip][3])
    return info, {r: t for r, (_, t) in tips.items()}, best


def test_ancestry_and_best_chain(spark):
    blocks = _forest()
    df = _frame(spark, blocks)
    info, tips, best = _expected(blocks)
    state = chaintree.ancestry(df)
    got = {r.block_hash: (r.height, r.root_hash, int(r.chainwork)) for r in state.collect()}
    assert got == {h: (v[0], v[1], v[2]) for h, v in info.items()}
    got_tips = {r.root_hash: r.tip for r in chaintree.best_tips(state, df).collect()}
    assert got_tips == tips
    jumps = chaintree.jump_tables(df)
    on = chaintree.path_to_root(
        spark.createDataFrame([(t,) for t in tips.values()], "node binary"), jumps)
    assert {r.node for r in on.collect()} == best
    off = spark.createDataFrame([(h,) for h in info if h not in best], "node binary")
    marked = spark.createDataFrame([(h,) for h in best], "node binary")
    forks = {r.node: r.fork for r in chaintree.nearest_marked_ancestor(off, jumps, marked).collect()}
    for h, fork in forks.items():
        path = info[h][3]
        assert fork == next(p for p in path if p in best)


def test_cycle_is_reported(spark):
    import pytest
    a, b = b"\x01" * 32, b"\x02" * 32
    df = _frame(spark, [(a, b, 1, 1), (b, a, 2, 1)])
    with pytest.raises(chaintree.CycleError):
        chaintree.ancestry(df)


def test_connected_components(spark):
    rng = random.Random(3)
    nodes = [bytes([i]) for i in range(120)]
    edges = [(rng.choice(nodes[:60]), rng.choice(nodes[:60])) for _ in range(50)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(70, 90)]  # a long path
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node binary"),
                               spark.createDataFrame(edges, "src binary, dst binary"))
    assert {r.node: r.component for r in got.collect()} == want


def test_shortest_hops(spark):
    edges = [(1, 2), (2, 3), (3, 4), (1, 5), (5, 4), (4, 6), (7, 8), (6, 1)]
    got = shortest_hops(spark.createDataFrame([(1,)], "node int"),
                        spark.createDataFrame(edges, "src int, dst int"))
    assert {r.node: r.hops for r in got.collect()} == {1: 0, 2: 1, 5: 1, 3: 2, 4: 2, 6: 3}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(11)
    n = 40
    edges = sorted({(rng.randrange(n), rng.randrange(n)) for _ in range(90)})
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, 0.15 / n) + 0.85 * sum(r[i] for i in range(n) if not out[i]) / n
        for a, targets in out.items():
            for b in targets:
                nxt[b] += 0.85 * r[a] / len(targets)
        r = nxt
    got = pagerank(spark.createDataFrame([(i,) for i in range(n)], "node int"),
                   spark.createDataFrame(edges + edges[:5], "src int, dst int"))
    ranks = {row.node: row.rank for row in got.collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for i in range(n):
        assert abs(ranks[i] - r[i]) <= 1e-6 * r[i]


def test_size_estimates_of_block_trees_stay_short(spark, capsys):
    rows = [(b"%04d" % k, b"%04d" % (k - 1), k, 1) for k in range(1, 1200)]
    blocks = spark.createDataFrame(rows, "block_hash binary, prev_block_hash binary, time bigint, work bigint")
    found = chaintree.best_chains(blocks.withColumn("work", F.col("work").cast("decimal(38,0)")))
    assert found.count() == 1199
    capsys.readouterr()
    found.explain(mode="cost")
    exponents = [int(n) for n in re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)]
    assert max(exponents, default=0) < 2000
