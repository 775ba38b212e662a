"""Column expressions for the block byte layout.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors. Offsets in arguments are 0-based, as in the record
layout; Spark's ``substring`` is 1-based, which these helpers hide.

Hashes are kept as 32-byte binaries in *display order* (the byte-reversed
digest). Binary compares unsigned and bytewise, so sorting display binaries
sorts their hex strings too, and joins on 32 bytes shuffle half as much as
joins on 64-character strings. ``hex_str`` renders them at the edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_str(c: Column | str) -> Column:
    """Lowercase hex of a binary column (Spark's ``hex`` is uppercase)."""
    return F.lower(F.hex(col_of(c)))


def _reversed_hex(h: Column, n_bytes: int) -> Column:
    """Reverse the byte order of a hex string of exactly ``n_bytes`` bytes."""
    return F.concat(*[F.substring(h, 2 * k + 1, 2) for k in reversed(range(n_bytes))])


def reverse_bytes(c: Column | str, n_bytes: int) -> Column:
    """Byte-reverse a fixed-width binary.

    Spark's ``reverse`` casts binary to string and keeps UTF-8 sequences
    together, so it corrupts arbitrary bytes; this goes through hex instead.
    """
    return F.unhex(_reversed_hex(F.hex(col_of(c)), n_bytes))


def slice_bytes(raw: Column | str, offset: int, length: int) -> Column:
    """``length`` bytes at 0-based ``offset`` (fewer if the value is short)."""
    return F.substring(col_of(raw), offset + 1, length)


def le_uint(c: Column | str, n_bytes: int) -> Column:
    """Unsigned little-endian integer of a binary of 1, 2 or 4 bytes, as bigint."""
    return F.conv(_reversed_hex(F.hex(col_of(c)), n_bytes), 16, 10).cast("bigint")


def le_int64(c: Column | str) -> Column:
    """Signed little-endian 64-bit integer of an 8-byte binary.

    ``conv`` with a negative target base reads the number as two's complement,
    so ``ffffffffffffffff`` gives -1 rather than overflowing under ANSI mode.
    """
    return F.conv(_reversed_hex(F.hex(col_of(c)), 8), 16, -10).cast("bigint")


def int64_le_bytes(v: Column | str, width: int = 8) -> Column:
    """The low ``width`` bytes of a bigint's two's-complement form, little-endian.

    ``hex`` of a negative bigint is its 16-digit two's-complement form; positive
    values are left-padded to 16 digits. The result is a binary of ``width`` bytes.
    """
    h = F.lpad(F.hex(col_of(v)), 16, "0")
    return F.unhex(F.substring(_reversed_hex(h, 8), 1, 2 * width))


def double_sha256(c: Column | str) -> Column:
    """Double SHA-256 digest (binary, digest order) of a binary column."""
    return F.unhex(F.sha2(F.unhex(F.sha2(col_of(c), 256)), 256))


def display_hash(digest: Column | str) -> Column:
    """A 32-byte digest in display order (byte-reversed)."""
    return reverse_bytes(digest, 32)


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col_of(seconds) / 86400).cast("int"))


def epoch_month(seconds: Column | str) -> Column:
    """``yyyy-MM`` of the UTC date of epoch seconds."""
    return F.date_format(epoch_day(seconds), "yyyy-MM")
