"""A folder of Parquet tables, one ``<name>.parquet`` per table.

The raw inputs of the engine live side by side in such a folder:
``block_archive`` and ``late_blocks`` (one framed block per ``raw`` binary),
``block_payloads`` (``block_hash``, ``payload``) and ``object_inventory`` (the
listing of the object store payloads are published to).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.sources import sequencefile

ARCHIVES = ("block_archive", "late_blocks")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_blocks(self, *names: str) -> DataFrame:
        """``source, raw`` rows of the named archives (both by default), unioned."""
        return union_sources([self.table(n).select(F.lit(n).alias("source"), "raw")
                              for n in (names or ARCHIVES)])


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` of one or more frames by column name; duplicates are kept."""
    if not frames:
        raise ValueError("at least one source is required")
    return reduce(DataFrame.unionByName, frames)


def read_archives(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Several archive folders read as one ``source, raw`` input.

    ``fmt`` is ``sequencefile`` or any format that Spark loads as a table.

    ``source`` is the path each record came from. Parquet archives are pruned
    to the ``raw`` column at the scan.
    """
    return union_sources([
        (sequencefile.read_raw_blocks(spark, p) if fmt == "sequencefile" else spark.read.format(fmt).load(p))
        .select(F.lit(p).alias("source"), "raw") for p in paths])
