"""Merkle roots recomputed from a block's transaction ids, as array expressions.

Leaves are the transactions' digests (txids in digest order), in block order.
Each level pairs neighbours and hashes ``left || right`` twice with SHA-256; an
odd last node pairs with itself; a single leaf is the root. The fold is an
``aggregate`` over ``ceil(log2(n))`` levels of ``transform`` calls, evaluated
per block on the executors with no Python and no shuffle.

:func:`merkle_proofs` keeps every level of a block's tree and reads from them,
for each transaction, the branch of hashes that leads from it to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframes.functions.codec import double_sha256, reverse_bytes


def _level(acc: Column) -> Column:
    m = F.size(acc)
    pairs = F.sequence(F.lit(0), ((m + 1) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: double_sha256(F.concat(
        F.element_at(acc, i * 2 + 1), F.element_at(acc, F.least(i * 2 + 2, m)))))


def merkle_root(txids: Column | str) -> Column:
    """Root (display order binary) of an array of display-order txids.

    Null for an empty array, which a valid block never has.
    """
    ids = F.col(txids) if isinstance(txids, str) else txids
    leaves = F.transform(ids, lambda t: reverse_bytes(t, 32))
    n = F.size(ids)
    # Levels above the leaves: the bit length of n - 1, 0 for a single leaf.
    levels = F.when(n > 1, F.length(F.bin(n - 1))).otherwise(F.lit(0))
    steps = F.when(levels > 0, F.sequence(F.lit(1), levels)).otherwise(
        F.array().cast("array<int>"))
    root = F.aggregate(steps, leaves, lambda acc, _: _level(acc))
    return F.when(n > 0, reverse_bytes(F.element_at(root, 1), 32))


def block_merkle_root(txs: Column | str = "txs") -> Column:
    """Recomputed root of a decoded block's nested ``txs``."""
    t = F.col(txs) if isinstance(txs, str) else txs
    return merkle_root(F.transform(t, lambda x: x["txid"]))


def tree_levels(leaves: list[bytes]) -> list[list[bytes]]:
    """All levels of a tree of digests, from the leaves to the root alone.

    A last node without a neighbour stands twice in its level, as it is paired.
    """
    levels = [leaves]
    while len(levels[-1]) > 1:
        level = levels[-1]
        if len(level) % 2:
            level.append(level[-1])
        levels.append([hashlib.sha256(hashlib.sha256(level[i] + level[i + 1]).digest()).digest() for i in range(0, len(level), 2)])
    return levels


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["block_hash", "tx_index", "txid", "branch", "proves"]
    for batch in batches:
        for block_hash, root, txids in zip(*(batch[c].to_pylist() for c in ("block_hash", "merkle_root", "txids"))):
            *levels, (top,) = tree_levels([t[::-1] for t in txids])
            # At level k a transaction's node is its position without the last k bits; the neighbour differs in the last one.
            shown = [[node[::-1].hex() for node in level] for level in levels]
            branches = [[level[i >> k ^ 1] for k, level in enumerate(shown)] for i in range(len(txids))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block_hash.hex()] * len(txids)), pa.array(range(len(txids)), pa.int32()), pa.array([t.hex() for t in txids]),
                 pa.array(branches, pa.list_(pa.string())), pa.array([top[::-1] == root] * len(txids))], names)


def merkle_proofs(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """``block_hash, tx_index, txid, branch, proves`` for every transaction of ``blocks``.

    ``branch`` lists the hashes that the transaction's path is paired with, from the leaves up:
    at level ``k`` the hash stands left if bit ``k`` of ``tx_index`` is 1, else right. ``proves``
    tells whether it leads to the root that the block's header declares. A group holds one block's ids.
    """
    ids = (transactions.groupBy("block_hash").agg(F.sort_array(F.collect_list(F.struct("tx_index", "txid"))).alias("txs"))
           .select("block_hash", F.col("txs.txid").alias("txids")))
    return (ids.join(blocks.select("block_hash", "merkle_root"), "block_hash")
            .mapInArrow(_proofs, "block_hash string, tx_index int, txid string, branch array<string>, proves boolean"))
