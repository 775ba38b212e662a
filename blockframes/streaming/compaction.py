"""Keeping the tables that streams write in few folders, while others read them.

Such a table has a folder ``batch=<n>`` for each batch, and of the rows of one key the
last batch's counts. :class:`FolderMerger` puts several of these folders into one,
``merged=<first>-<last>-<id>``, with only the rows that count.

A folder exists for readers once it is complete, and no longer once a complete merged one covers its
batches. So a reader finds every key once at any time, and a merge that
stops halfway leaves nothing but a folder that nobody reads.

Merging takes an older folder in only if it covers no more batches than all newer ones together. A row is
thus rewritten a number of times that grows with the logarithm of the batches, and
at most ``most`` + 63 folders are read, since batches are numbered in 64 bits.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: ``batch=<last>`` or ``merged=<first>-<last>-<id>``.
NAME = r"(?:batch=|merged=(\d+)-)(\d+)(?:-[0-9a-f]+)?"


class Part(NamedTuple):
    """A folder and the batches it covers."""

    first: int
    last: int
    path: str


def _folder(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _complete_parts(spark: SparkSession, table: str) -> list[Part]:
    files, root = _folder(spark, table)
    if not files.exists(root):
        return []
    parts = []
    for status in files.listStatus(root):
        name = status.getPath().getName()
        match = re.fullmatch(NAME, name)
        if match and files.exists(_folder(spark, f"{table}/{name}/_SUCCESS")[1]):
            last = int(match[2])
            parts.append(Part(int(match[1] or last), last, f"{table}/{name}"))
    return sorted(parts, key=lambda p: (p.first, -p.last, p.path))


def current_parts(spark: SparkSession, table: str) -> list[Part]:
    """The folders that make up the table now, oldest batches first."""
    parts: list[Part] = []
    for part in _complete_parts(spark, table):
        if not parts or part.last > parts[-1].last:
            parts.append(part)
    return parts


def replaced_parts(spark: SparkSession, table: str) -> list[Part]:
    """Complete folders that merged ones cover: once no reader is left that began before the merge, they may be deleted."""
    current = set(current_parts(spark, table))
    return [part for part in _complete_parts(spark, table) if part not in current]


def latest_rows(spark: SparkSession, parts: list[Part], schema: str, key: str) -> DataFrame:
    """One row per ``key`` of these folders, from the last batch that has it."""
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[part.path for part in parts])
    batch = F.regexp_extract("_metadata.file_path", f"/{NAME}/[^/]+$", 2).cast("bigint")
    others = [c for c in rows.columns if c != key]
    return (rows.withColumn("batch", batch).groupBy(key).agg(F.max_by(F.struct(*others), "batch").alias("row"))
            .select(*[key if c == key else f"row.{c}" for c in rows.columns]))


def to_merge(parts: list[Part], most: int) -> list[Part]:
    """The newest folders that should become one: none while fewer than ``most`` hold a single batch."""
    start = len(parts)
    while start and parts[start - 1].first == parts[start - 1].last:
        start -= 1
    if len(parts) - start < max(most, 2):
        return []
    while start and parts[start - 1].last - parts[start - 1].first <= parts[-1].last - parts[start].first:
        start -= 1
    return parts[start:]


class FolderMerger:
    """Merges the folders of one table during one run of the stream that writes it.

    Folders that a merge replaces stay until the next merge, for readers that began before. Then those written
    in this run are deleted. Folders of earlier runs are never deleted here; :func:`replaced_parts` lists them.
    """

    def __init__(self, spark: SparkSession, table: str, schema: str, key: str, most: int = 8) -> None:
        self.spark, self.table, self.schema, self.key, self.most = spark, table, schema, key, most
        self.made: set[str] = set()
        self.replaced: list[str] = []

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch, and merge if there are enough.

        A batch that the stream repeats after a stop has the same rows again. If its folder is complete, it stays
        as it is, since others may be reading it.
        """
        path = f"{self.table}/batch={batch_id}"
        files, done = _folder(self.spark, f"{path}/_SUCCESS")
        if not files.exists(done):
            batch.write.mode("overwrite").parquet(path)
            self.made.add(path)
        self.merge()

    def merge(self) -> None:
        parts = to_merge(current_parts(self.spark, self.table), self.most)
        if not parts:
            return
        path = f"{self.table}/merged={parts[0].first}-{parts[-1].last}-{uuid.uuid4().hex}"
        latest_rows(self.spark, parts, self.schema, self.key).write.parquet(path)
        self.made.add(path)
        for old in self.replaced:
            files, folder = _folder(self.spark, old)
            files.delete(folder, True)
            self.made.discard(old)
        self.replaced = [part.path for part in parts if part.path in self.made]
