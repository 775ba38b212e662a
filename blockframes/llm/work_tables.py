"""Sorted groups and key filters that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: 64-bit words of a key filter: 8 MB, whatever the number of keys.
FILTER_WORDS = 1 << 20


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal integer ``key`` in batches that arrive sorted by it, each as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        k = np.asarray(batch[key])
        cuts = np.r_[0, np.flatnonzero(k[1:] != k[:-1]) + 1, len(k)]
        if held and held[0][key][0].as_py() != k[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def probably_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for 64-bit hashes that is true for all ``keys`` (one column) and false for most others.

    It goes before a join, so that rows without a partner are not shuffled. The
    filter has a fixed size and is safe to broadcast. Far more keys than it has
    bits only make it let more rows through, which the join then drops.
    """
    key = F.col(keys.columns[0])
    words = (keys.select(F.pmod(key, F.lit(FILTER_WORDS)).alias("word"),
                         F.expr(f"shiftleft(1L, cast(shiftrightunsigned({keys.columns[0]}, 58) as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    held = np.zeros(FILTER_WORDS, np.int64)
    held[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf("boolean")
    def test(column: pa.Array) -> pa.Array:
        k = np.asarray(column)
        bit = (k.view(np.uint64) >> np.uint64(58)).astype(np.int64)
        return pa.array((shared.value[k % FILTER_WORDS] >> bit) & 1 == 1)

    return test
