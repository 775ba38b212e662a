"""Expected report results computed by brute force in plain Python.

Everything here works on lists and dicts built from the raw records with the
test-side reader, so it checks the Spark jobs without sharing their logic.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from tests.blockdata import COINBASE_INDEX, block_hash, decode_all, merkle

ZERO_HEX = "00" * 32


def load_records(folder: str, name: str) -> list[bytes]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).column("raw").to_pylist()


class Chain:
    def __init__(self, folder: str, sources=("block_archive", "late_blocks")):
        self.read({s: load_records(folder, s) for s in sources})

    def read(self, records: dict[str, list[bytes]]):
        self.records = []
        for s, rows in records.items():
            for rec, txs, reason, end in decode_all(rows):
                self.records.append({"source": s, "raw": rec, "txs": txs, "reason": reason,
                                     "end": end})
        self.blocks = {}
        self.sources = defaultdict(set)
        for r in self.records:
            if r["txs"] is None:
                continue
            h = block_hash(r["raw"])
            self.sources[h].add(r["source"])
            self.blocks.setdefault(h, r)
        self.time = {h: int.from_bytes(r["raw"][76:80], "little") for h, r in self.blocks.items()}
        self.prev = {h: r["raw"][12:44][::-1].hex() for h, r in self.blocks.items()}
        self.outpoints = {}
        for h, r in self.blocks.items():
            for tx in r["txs"]:
                for j, (value, script) in enumerate(tx["outputs"]):
                    self.outpoints[(tx["txid"], j)] = (value, script)

    def inputs(self):
        for h, r in self.blocks.items():
            for i, tx in enumerate(r["txs"]):
                for j, (prev, index, script, seq) in enumerate(tx["inputs"]):
                    yield h, i, j, tx["txid"], prev, index

    def input_values(self):
        out = {}
        for h, i, j, _, prev, index in self.inputs():
            if prev == ZERO_HEX and index == COINBASE_INDEX:
                out[(h, i, j)] = (None, "coinbase")
            elif (prev, index) in self.outpoints:
                out[(h, i, j)] = (self.outpoints[(prev, index)][0], "resolved")
            else:
                out[(h, i, j)] = (None, "missing")
        return out

    def payloads(self, width=8):
        per_block = defaultdict(list)
        for (h, i, j), (v, _) in self.input_values().items():
            per_block[h].append((i, j, -1 if v is None else v))
        out = {}
        for h, entries in per_block.items():
            entries.sort()
            packed = b"".join((v & (2 ** (8 * width) - 1)).to_bytes(width, "little")
                              for _, _, v in entries)
            out[h] = (len(entries), packed.hex())
        return out

    def spent(self):
        return {(prev, index) for *_, prev, index in self.inputs()}

    def utxo(self):
        first = {}
        for h, r in self.blocks.items():
            for tx in r["txs"]:
                for j in range(len(tx["outputs"])):
                    key = (tx["txid"], j)
                    first[key] = min(first.get(key, self.time[h]), self.time[h])
        spent = self.spent()
        return {k: (v[0], v[1], first[k]) for k, v in self.outpoints.items() if k not in spent}

    def heights(self):
        out = {}
        for h in self.blocks:
            path = [h]
            while self.prev[path[-1]] in self.blocks:
                path.append(self.prev[path[-1]])
            out[h] = (len(path) - 1, path[-1])
        return out

    def merkle_roots(self):
        return {h: merkle([t["txid"] for t in r["txs"]]) for h, r in self.blocks.items()}


def decoded_chain(records: list[bytes]) -> Chain:
    chain = Chain.__new__(Chain)
    chain.read({"archive": records})
    return chain


def work(bits: bytes) -> int:
    """Blocks of an easier target count for less."""
    size, factor = bits[3], int.from_bytes(bits[:3], "little")
    return 2 ** 256 // (factor * 256 ** (size - 3) + 1)


def best_chains(chain: Chain) -> dict[str, list[str]]:
    """Root → its best chain's blocks in order."""
    best = {}
    for h, r in chain.blocks.items():
        path = [h]
        while chain.prev[path[-1]] in chain.blocks:
            path.append(chain.prev[path[-1]])
        total = sum(work(chain.blocks[b]["raw"][80:84]) for b in path)
        best.setdefault(path[-1], []).append((-total, chain.time[h], h, path[::-1]))
    return {root: min(found)[3] for root, found in best.items()}
