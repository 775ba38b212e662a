"""Jobs and streams give the same rows however tables are laid out, and after stops."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blockframes.operators import spends
from blockframes.operators.rebalance import rebalance
from blockframes.operators.tables import ZERO_HASH_HEX
from blockframes.plans import jobs, models, reports, streams
from blockframes.plans.chain import open_chain
from blockframes.streaming import archive_stream as arch

TABLES = ("block_archive", "late_blocks", "block_payloads", "object_inventory")


@pytest.fixture(scope="module")
def layouts(data_dir, tmp_path_factory):
    """The same tables as single files and as folders of three part files."""
    single, parts = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        rows = pq.read_table(f"{single}/{name}.parquet")
        os.makedirs(f"{parts}/{name}.parquet")
        step = -(-rows.num_rows // 3)
        for k in range(3):
            pq.write_table(rows.slice(k * step, step), f"{parts}/{name}.parquet/part-{k}.parquet")
    return single, parts


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("stream", ["stream_decode_blocks", "stream_daily_stats", "stream_input_values",
                                    "stream_utxo_updates", "stream_publish"])
def test_streams_read_folders_like_files(spark, layouts, stream):
    found = [rows(getattr(streams, stream)(spark, folder)) for folder in layouts]
    assert found[0] and found[0] == found[1]


def test_a_stopped_stream_goes_on_without_loss_or_repeats(spark, layouts, scratch):
    single, parts = layouts
    growing = os.path.join(scratch, "growing")
    shutil.copytree(parts, growing, ignore=shutil.ignore_patterns("part-2.parquet"))
    read = lambda: arch.read_archive_stream(spark, growing, ("block_archive", "late_blocks"))
    out = os.path.join(scratch, "values")
    arch.stream_input_values(spark, read(), out)
    for name in TABLES[:2]:
        shutil.copy(f"{parts}/{name}.parquet/part-2.parquet", f"{growing}/{name}.parquet/part-2.parquet")
    arch.stream_input_values(spark, read(), out)
    assert rows(arch.current_payloads(spark, out)) == rows(streams.stream_input_values(spark, single))


def test_rebalance_keeps_every_record_of_a_join(spark):
    conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false", "spark.sql.shuffle.partitions": "60"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        left = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("raw"))
        joined = left.join(spark.range(20_000), "id")
        spread = rebalance(joined, 101).select("id", "raw", F.spark_partition_id().alias("part"))
        found = spread.groupBy("part").agg(F.count("*").alias("n"), F.count_distinct("id").alias("d")).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(found) == 101 and sum(r.d for r in found) == 20_000
    assert max(r.n for r in found) - min(r.n for r in found) <= 1


def test_upsert_after_a_first_write_that_was_stopped(spark, scratch):
    table = os.path.join(scratch, "payloads")
    os.makedirs(f"{table}/batch=1/_temporary/0")
    fresh = spark.createDataFrame([("a", b"1"), ("b", b"2")], "block_hash string, payload binary")
    assert {r.change for r in jobs.upsert_payloads(spark, fresh, table).collect()} == {"new"}
    assert {r.change for r in jobs.upsert_payloads(spark, fresh, table).collect()} == {"unchanged"}


def test_grouped_values_leave_one_event_of_the_null_outpoint(spark):
    zero, other = bytes.fromhex(ZERO_HASH_HEX), b"\x01" * 32
    events = [(zero, 4294967295, 1, None, bytes([k]), 0, 0) for k in range(5)] + [(zero, 4294967295, 1, None, b"\x00", 0, 0)]
    events += [(other, 0, 0, 70, b"\x09", -1, -1), (other, 0, 1, None, b"\x0a", 1, 0)]
    frame = spark.createDataFrame(events, "outpoint_txid binary, outpoint_index long, tag int, value long, "
                                          "block_hash binary, tx_index int, input_index int")
    found = sorted((bytes(r.block_hash), r.tx_index, r.value) for r in spends.grouped_input_values(frame).collect())
    assert found == [(bytes([k]), 0, -1) for k in range(5)] + [(b"\x0a", 1, 70)]


def test_reports_see_files_that_arrive_later(spark, layouts, scratch):
    folder = os.path.join(scratch, "late")
    shutil.copytree(layouts[1], folder, ignore=shutil.ignore_patterns("part-1.parquet"))
    before = open_chain(spark, folder).blocks.count()
    shutil.copy(f"{layouts[1]}/block_archive.parquet/part-1.parquet", f"{folder}/block_archive.parquet/part-1.parquet")
    assert open_chain(spark, folder).blocks.count() > before


def test_anomaly_scores_have_a_real_scale(spark, data_dir):
    scores = [r.score for r in models.tx_anomaly_scores(spark, os.path.join(data_dir, "odd")).collect()]
    assert scores and max(scores) < 10_000


def test_stored_keys_end_where_their_pattern_ends(spark, scratch):
    key = f"networks/f9beb4d9/blocks/{'a' * 64}/txins"
    spark.createDataFrame([(key, True, False, 1, "x", None), (key + "\n", True, False, 1, "x", None)],
                          "object_key string, is_latest boolean, is_delete_marker boolean, size bigint, etag string, "
                          "last_modified timestamp").write.parquet(f"{scratch}/object_inventory.parquet")
    spark.createDataFrame([], "block_hash string, payload binary").write.parquet(f"{scratch}/block_payloads.parquet")
    assert {r.object_key: r.kind for r in reports.orphan_objects(spark, scratch).collect()} == {key: "txins", key + "\n": "other"}
