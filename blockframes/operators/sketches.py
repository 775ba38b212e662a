"""Compact summaries: heavy hitters and Bloom-filter membership.

Both are built from partial summaries that each task makes from its own rows
and that merge by aggregation, so no task ever sees more than its input split
plus summaries whose size is fixed by a parameter, not by the data.

* :func:`heavy_hitters` keeps a Misra–Gries summary of ``k`` counters per
  task. Summing the counters of all tasks underestimates any item's count by
  at most ``N / (k + 1)`` (the summaries are mergeable: Agarwal, Cormode,
  Huang, Phillips, Wei and Yi, PODS 2012).
* :func:`bloom_filter` sets ``k`` bit positions per key in an ``m``-bit array
  stored as a table of 64-bit words; :func:`might_contain` tests keys against
  it with an equi-join on the word index. It never misses a member; false
  positives occur at rate about ``fpp``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(k: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[bytes, int] = {}
        for batch in batches:
            counts = pc.value_counts(batch.column(0))
            for value, n in zip(counts.field("values").to_pylist(),
                                counts.field("counts").to_pylist()):
                counters[value] = counters.get(value, 0) + n
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: n - cut for v, n in counters.items() if n > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counters), pa.binary()), pa.array(list(counters.values()), pa.int64())],
            names=["item", "count"])

    return summarize


def heavy_hitters(items: DataFrame, column: str, k: int = 2000) -> DataFrame:
    """``item, count``: summed Misra–Gries counters of ``column`` (binary).

    Each count is at most the true count and at least the true count minus
    ``N / (k + 1)``; every item above that bound is present.
    """
    partial = items.select(F.col(column).alias("item")).mapInArrow(
        _misra_gries(k), "item binary, count bigint")
    return partial.groupBy("item").agg(F.sum("count").alias("count"))


def bloom_size(n: int, fpp: float) -> tuple[int, int]:
    """Bits ``m`` and hash count ``k`` for ``n`` keys at false-positive rate ``fpp``."""
    n = max(n, 1)
    m = max(64, math.ceil(-n * math.log(fpp) / math.log(2) ** 2))
    k = max(1, round(m / n * math.log(2)))
    return m, k


def _positions(key, m: int, k: int):
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), key), F.lit(m)) for i in range(k)])


def bloom_filter(keys: DataFrame, column: str, m: int, k: int) -> DataFrame:
    """``word, bits``: the set bits of a Bloom filter over ``column``, 64 per word."""
    pos = keys.select(F.explode(_positions(F.col(column), m, k)).alias("p"))
    return (pos.select((F.col("p") / 64).cast("bigint").alias("word"),
                       F.expr("shiftleft(CAST(1 AS BIGINT), CAST(p % 64 AS INT))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")))


def might_contain(probes: DataFrame, column: str, bloom: DataFrame, m: int, k: int) -> DataFrame:
    """``probes`` with ``maybe_present``: every one of the key's bits is set."""
    pos = probes.select(column, F.explode(_positions(F.col(column), m, k)).alias("p"))
    checked = (pos.select(column, (F.col("p") / 64).cast("bigint").alias("word"),
                          (F.col("p") % 64).cast("int").alias("bit"))
               .join(bloom, "word", "left")
               .select(column, (F.coalesce(F.expr("shiftright(bits, bit) & 1"), F.lit(0)) == 1)
                       .alias("set")))
    return checked.groupBy(column).agg(F.bool_and("set").alias("maybe_present"))
