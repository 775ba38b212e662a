"""Spreading records evenly over a fixed number of partitions.

A round-robin ``repartition(n)`` starts every input partition at its own
offset, so output counts can differ by up to the number of input partitions.
For counts that differ by at most one, every record gets a global position:
its place within its partition, after all records of the partitions before.
Position modulo ``n`` is the target partition.

Where a record stands is written down with it first. Counting and placing then
see the same partitions, even if the input would come out of its shuffles cut
differently the second time. No record is decoded, changed or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframes.session import settle


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """``df`` in exactly ``n`` partitions whose row counts differ by at most one."""
    # The low 33 bits of the id count the rows of a partition.
    placed = settle(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"))
                    .select("row", F.shiftright("at", 33).alias("part"),
                            F.col("at").bitwiseAND((1 << 33) - 1).alias("place")), "placed-records")
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = settle(counts.select("part", before.alias("before")), "partition-offsets")
    target = F.pmod(F.col("before") + F.col("place"), F.lit(n)).cast("int")
    return (placed.join(offsets, "part").repartitionById(n, target)
            .select("row.*"))
