"""Session settings and the shared work folder.

Intermediate tables (the decoded chain, the settled state of a publish run) are
written under the cluster's checkpoint folder, ``spark.checkpoint.dir``, so that
they survive the loss of any executor and cut long lineages. The folder is read
from the session; a machine-local temporary folder is used only in local mode,
since on a cluster other executors could not see it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions at run time, and turns a
# shuffle join into a broadcast only after measuring the smaller side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Blocks can be several MB; cap the bytes of each Arrow batch sent to the
    # decoder rather than only the number of records.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-visible checkpoint folder of this session.

    It is read from the session. Only in local mode, where every executor runs
    on this machine, is a missing one replaced by a new temporary folder; on a
    cluster the answer is then None and jobs that need it say so.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blockframes-"))
        return sc.getCheckpointDir()
    return None


def require_shared_dir(spark: SparkSession) -> str:
    found = shared_dir(spark)
    if found is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return found


def new_work_path(spark: SparkSession, name: str) -> str | None:
    """A fresh, unique path below the shared folder, or None without one."""
    root = shared_dir(spark)
    if root is None:
        return None
    return f"{root.rstrip('/')}/blockframes/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the reloaded frame.

    Iterative jobs call this once per round so that plans do not grow with the
    number of rounds and a lost executor recomputes at most one round.
    """
    require_shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Later steps then read it instead of computing it again, also after an
    executor is lost, and adaptive execution can split its large join keys,
    which it can't do for the result of an aggregation.
    """
    require_shared_dir(df.sparkSession)
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_round(df: DataFrame, number: int) -> DataFrame:
    """:func:`cut_lineage` for loops that join a table with itself; ``number`` counts the rounds.

    Spark takes the size of a join for the product of its sides' sizes, and a checkpoint keeps that
    estimate. It would have twice as many digits after each round, until the driver did nothing but multiply them.
    Every fourth round is therefore written as a table, whose size is known.
    """
    return cut_lineage(df) if number % 4 else settle(df, "round")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the queries started within."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class WorkTables:
    """The intermediate tables of one computation, which removes them when it no longer reads them."""

    def __init__(self) -> None:
        self.written: list[DataFrame] = []

    def settle(self, df: DataFrame, name: str) -> DataFrame:
        self.written.append(settle(df, name))
        return self.written[-1]

    def drop(self, *kept: DataFrame) -> None:
        """Delete all tables written here so far, but for ``kept``."""
        for df in self.written:
            if any(df is k for k in kept):
                continue
            files = df.inputFiles()
            if files:
                jvm, context = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc
                folder = jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
                folder.getFileSystem(context.hadoopConfiguration()).delete(folder, True)
        self.written = [k for k in self.written if any(k is x for x in kept)]
