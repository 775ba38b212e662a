"""Test-side block encoder and an independent, plain-Python reader.

The encoder builds framed records byte by byte so tests can make any shape,
valid or broken. The reader is a deliberately simple second implementation of
the layout used to compute expected results by brute force; it shares no code
with the library.
"""

from __future__ import annotations

import hashlib
import struct

MAGIC = bytes.fromhex("f9beb4d9")
ZERO = b"\x00" * 32
COINBASE_INDEX = 0xFFFFFFFF


def dsha(b: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(b).digest()).digest()


def varint(n: int, width: int | None = None) -> bytes:
    if width is None:
        width = 1 if n < 0xFD else 3 if n <= 0xFFFF else 5 if n <= 0xFFFFFFFF else 9
    if width == 1:
        return bytes([n])
    prefix = {3: 0xFD, 5: 0xFE, 9: 0xFF}[width]
    return bytes([prefix]) + n.to_bytes(width - 1, "little")


def tx_bytes(inputs, outputs, version=1, lock_time=0) -> bytes:
    """``inputs``: (prev_txid display hex or bytes in digest order, index, script, sequence)."""
    out = struct.pack("<I", version) + varint(len(inputs))
    for prev, index, script, seq in inputs:
        prev_b = bytes.fromhex(prev)[::-1] if isinstance(prev, str) else prev
        out += prev_b + struct.pack("<I", index) + varint(len(script)) + script + struct.pack("<I", seq)
    out += varint(len(outputs))
    for value, script in outputs:
        out += struct.pack("<q", value) + varint(len(script)) + script
    return out + struct.pack("<I", lock_time)


def txid(tx: bytes) -> str:
    return dsha(tx)[::-1].hex()


def merkle(txids_display: list[str]) -> str:
    if not txids_display:
        return "00" * 32
    level = [bytes.fromhex(t)[::-1] for t in txids_display]
    while len(level) > 1:
        if len(level) % 2:
            level.append(level[-1])
        level = [dsha(level[i] + level[i + 1]) for i in range(0, len(level), 2)]
    return level[0][::-1].hex()


def block_record(txs: list[bytes], prev: str = "00" * 32, time: int = 1325376000,
                 bits: str = "ffff001d", nonce: int = 0, version: int = 2,
                 merkle_root: str | None = None, magic: bytes = MAGIC,
                 length: int | None = None, padding: bytes = b"",
                 count: bytes | None = None) -> bytes:
    root = merkle_root or merkle([txid(t) for t in txs])
    header = (struct.pack("<I", version) + bytes.fromhex(prev)[::-1] + bytes.fromhex(root)[::-1]
              + struct.pack("<I", time) + bytes.fromhex(bits) + struct.pack("<I", nonce))
    body = (count if count is not None else varint(len(txs))) + b"".join(txs)
    n = len(header) + len(body) if length is None else length
    return magic + struct.pack("<I", n) + header + body + padding


def block_hash(record: bytes) -> str:
    return dsha(record[8:88])[::-1].hex()


def coinbase(tag: int, value: int = 5_000_000_000, script: bytes = b"\x51") -> bytes:
    return tx_bytes([(ZERO, COINBASE_INDEX, tag.to_bytes(8, "little"), COINBASE_INDEX)],
                    [(value, script)])


class Reader:
    """Reads one record; raises ValueError(reason) when it is not a valid block."""

    def __init__(self, b: bytes):
        self.b, self.p = b, 0

    def take(self, n: int) -> bytes:
        if self.p + n > len(self.b):
            raise ValueError("overrun")
        out = self.b[self.p:self.p + n]
        self.p += n
        return out

    def var(self) -> int:
        first = self.take(1)[0]
        if first < 0xFD:
            return first
        return int.from_bytes(self.take({0xFD: 2, 0xFE: 4, 0xFF: 8}[first]), "little")

    def block(self):
        if len(self.b) < 89:
            raise ValueError("short")
        self.p = 88
        n = self.var()
        if n == 0:
            raise ValueError("no_transactions")
        txs = []
        for _ in range(n):
            start = self.p
            version = int.from_bytes(self.take(4), "little")
            n_in = self.var()
            if n_in == 0:
                raise ValueError("zero_inputs")
            ins = []
            for _ in range(n_in):
                prev = self.take(32)[::-1].hex()
                index = int.from_bytes(self.take(4), "little")
                script = self.take(self.var()).hex()
                seq = int.from_bytes(self.take(4), "little")
                ins.append((prev, index, script, seq))
            outs = []
            for _ in range(self.var()):
                value = int.from_bytes(self.take(8), "little", signed=True)
                outs.append((value, self.take(self.var()).hex()))
            lock_time = int.from_bytes(self.take(4), "little")
            txs.append({"txid": txid(self.b[start:self.p]), "version": version,
                        "size": self.p - start, "inputs": ins, "outputs": outs,
                        "lock_time": lock_time})
        return txs, self.p


def decode_all(records: list[bytes]):
    """``[(record, txs or None, reason or None, parsed_length)]`` for each record."""
    out = []
    for r in records:
        try:
            txs, end = Reader(r).block()
            out.append((r, txs, None, end))
        except ValueError as bad:
            out.append((r, None, str(bad), None))
    return out
