"""Publishing payloads continuously as they are produced.

What is known of an object is kept in Spark's state store under its key: the
digest of what is stored, the digest of its one payload, and whether payloads for it
disagree. The store's listing enters this state once, with the first batch. After
that a batch looks only at the keys it names, however many objects there are.

Each batch goes through three steps: it decides, it logs what it will write, and it writes.
If the job stops anywhere in between, the batch is repeated from the same state and
decides alike. The log then tells that objects may have been written already, and
those that hold their payload are left alone; so nothing is written twice. A task
that Spark repeats looks in the same way. Objects are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.operators import publish as pub
from blockframes.streaming.archive_stream import _exists, _run, _write_batch, read_table, state_on_disk

if TYPE_CHECKING:
    import pandas as pd
    from pyspark.sql.streaming.state import GroupState

LOG_SCHEMA = "object_key string, md5 string, size bigint, action string"
KEY_STATE = "stored string, payload string, conflict boolean"


def _decide(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What to do with the payloads of one object: ``written``, ``skipped`` or, from the second different one on, ``conflict``."""
    import pandas as pd

    stored, known, conflict = state.get if state.exists else (None, None, False)
    arrived = {}
    for frame in frames:
        for md5, size, payload, etag in zip(frame["md5"], frame["size"], frame["payload"], frame["etag"]):
            if md5 is None:
                stored = max(stored or "", etag or "")
            else:
                arrived[md5] = (int(size), payload)
    if arrived:
        conflict = conflict or len({known or min(arrived), *arrived}) > 1
        known = known or min(arrived)
        size, payload = arrived.get(known, (None, None))
        action = "conflict" if conflict else "skipped" if stored == known else "written"
        if action == "written":
            stored = known
        yield pd.DataFrame({"object_key": [key[0]], "md5": [known], "size": pd.array([size], "Int64"), "action": [action],
                            "payload": [payload if action == "written" else b""]})
    state.update((stored, known, conflict))


def stream_publish(spark: SparkSession, payloads: DataFrame, listing: DataFrame | None,
                   store_root: str, state_dir: str) -> None:
    """Publish a stream of ``block_hash, payload`` rows under ``store_root``.

    ``listing`` is a stream of ``object_key, etag`` that describes the store before the first
    batch; it is read whole then. Without one the store counts as empty. A rerun with the
    same ``state_dir`` goes on where the last one ended.
    """
    rows = pub.object_manifest(payloads).withColumn("etag", F.lit(None).cast("string"))
    if listing is not None:
        rows = rows.unionByName(listing.select("object_key", "etag"), allowMissingColumns=True)
    decided = rows.groupBy("object_key").applyInPandasWithState(
        _decide, LOG_SCHEMA + ", payload binary", KEY_STATE, "append", "NoTimeout")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        repeated = _exists(spark, f"{state_dir}/log/batch={batch_id}/_SUCCESS")
        if not repeated:
            _write_batch(batch.drop("payload"), f"{state_dir}/log", batch_id)
        pub.write_objects(batch.where("action = 'written'"), store_root, look_first=repeated)
        batch.unpersist()

    with state_on_disk(spark):
        query = (decided.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state_dir}/_checkpoint")
                 .trigger(availableNow=True).start())
    _run(query)


def published_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per key with a single payload: ``object_key, md5, size, writes``."""
    log = read_table(spark, f"{state_dir}/log", LOG_SCHEMA)
    return (log.groupBy("object_key")
            .agg(F.max("md5").alias("md5"), F.max("size").alias("size"),
                 F.count(F.when(F.col("action") == "written", 1)).alias("writes"),
                 F.bool_or(F.col("action") == "conflict").alias("conflict"))
            .where("not conflict").drop("conflict"))
