"""Locking-script patterns and compact-target arithmetic, as column expressions."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockframes.functions.codec import col_of, le_uint


def _byte(script: Column, offset: int) -> Column:
    return F.substring(script, offset + 1, 1)


def _last_byte(script: Column) -> Column:
    return F.substring(script, -1, 1)


def _is(b: Column, hex_byte: str) -> Column:
    return b == F.unhex(F.lit(hex_byte))


def script_type(script: Column | str) -> Column:
    """Standard class of a locking script, first match wins.

    * ``p2pkh``: 25 bytes ``76 a9 14 <20 bytes> 88 ac``
    * ``p2sh``: 23 bytes ``a9 14 <20 bytes> 87``
    * ``p2pk``: 35 bytes ``21 <33 bytes> ac`` or 67 bytes ``41 <65 bytes> ac``
    * ``multisig``: last byte ``ae``, first byte ``51`` to ``60``
    * ``nulldata``: first byte ``6a``
    * ``empty``: no bytes; anything else is ``nonstandard``
    """
    s = col_of(script)
    n = F.length(s)
    first = _byte(s, 0)
    last = _last_byte(s)
    p2pkh = ((n == 25) & (F.substring(s, 1, 3) == F.unhex(F.lit("76a914")))
             & (F.substring(s, 24, 2) == F.unhex(F.lit("88ac"))))
    p2sh = ((n == 23) & (F.substring(s, 1, 2) == F.unhex(F.lit("a914")))
            & _is(last, "87"))
    p2pk = (((n == 35) & _is(first, "21")) | ((n == 67) & _is(first, "41"))) & _is(last, "ac")
    multisig = (n > 0) & _is(last, "ae") & (first >= F.unhex(F.lit("51"))) & (
        first <= F.unhex(F.lit("60")))
    return (F.when(p2pkh, "p2pkh").when(p2sh, "p2sh").when(p2pk, "p2pk")
            .when(multisig, "multisig").when((n > 0) & _is(first, "6a"), "nulldata")
            .when(n == 0, "empty").otherwise("nonstandard"))


def is_data_carrier(script: Column | str) -> Column:
    s = col_of(script)
    return (F.length(s) > 0) & _is(_byte(s, 0), "6a")


def carried_data(script: Column | str) -> Column:
    """Bytes a data-carrier script embeds after ``6a`` and its push prefix.

    A push prefix is one length byte below ``4c``, or ``4c`` plus one length
    byte, or ``4d`` plus two. With only ``6a`` the data is empty; with any other
    prefix byte the data is the whole rest of the script.
    """
    s = col_of(script)
    n = F.length(s)
    op = F.conv(F.hex(_byte(s, 1)), 16, 10).cast("int")
    start = (F.when(op < 0x4C, 3)
             .when((op == 0x4C) & (n >= 3), 4)
             .when((op == 0x4D) & (n >= 4), 5)
             .otherwise(2))
    return F.when(n <= 1, F.unhex(F.lit(""))).otherwise(
        F.substring(s, start, F.greatest(n - start + 1, F.lit(0))))


BITS_SCHEMA = T.StructType([
    T.StructField("target_hex", T.StringType()),
    T.StructField("difficulty", T.DoubleType()),
    T.StructField("work", T.DecimalType(38, 0)),
])

_REFERENCE_TARGET = 65535 * 256 ** 26
_DECIMAL_LIMIT = 10 ** 38


def _target(b: int) -> int:
    e, m = b >> 24, b & 0x7FFFFF
    return m * 256 ** (e - 3) if e >= 3 else m >> (8 * (3 - e))


@F.pandas_udf(BITS_SCHEMA)
def _compact_target(bits: pd.Series) -> pd.DataFrame:
    rows = []
    for b in bits:
        if pd.isna(b):
            rows.append((None, None, None))
            continue
        t = _target(int(b))
        work = (1 << 256) // (t + 1)
        rows.append((format(t, "064x") if t < (1 << 256) else None,
                     float(Fraction(_REFERENCE_TARGET, t)) if t else None,
                     work if work < _DECIMAL_LIMIT else None))
    return pd.DataFrame(rows, columns=["target_hex", "difficulty", "work"])


def compact_target(bits: Column | str) -> Column:
    """``target_hex, difficulty, work`` of stored-order ``bits`` (4 bytes, LE).

    With ``b`` the little-endian value: exponent ``e = b >> 24``, mantissa
    ``m = b & 0x7fffff``, target ``m * 256^(e-3)``; work is
    ``floor(2^256 / (target + 1))``; difficulty divides the reference target
    ``65535 * 256^26`` by the target. These need 256-bit integers, which Spark
    decimals (38 digits) cannot hold, so a vectorised pandas function computes
    them per Arrow batch; everything around it stays in the JVM.
    """
    return _compact_target(le_uint(col_of(bits), 4))
