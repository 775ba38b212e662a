"""Merging the folders of a streamed table while it is read, written and stopped."""

import os
import random

import pytest

from blockframes.streaming import compaction

SCHEMA = "id binary, value bigint, more string"


def frame(spark, rows):
    return spark.createDataFrame([(k, v, None if v % 3 else "x") for k, v in rows.items()], SCHEMA).coalesce(1)


def read(spark, table):
    found = compaction.latest_rows(spark, compaction.current_parts(spark, table), SCHEMA, "id").collect()
    assert len({bytes(r.id) for r in found}) == len(found)
    assert all(r.more == (None if r.value % 3 else "x") for r in found)
    return {bytes(r.id): r.value for r in found}


def test_readers_find_each_key_once_through_merges_and_stops(spark, scratch, monkeypatch):
    table, draw, want = os.path.join(scratch, "table"), random.Random(3), {}
    assert read(spark, table) == {}
    merger = compaction.FolderMerger(spark, table, SCHEMA, "id", most=3)
    for batch in range(15):
        rows = {draw.choice([b"a", b"b", b"c", b"\xff", b""]): draw.randrange(100) for _ in range(batch % 4)}
        want |= rows
        began = None
        if batch == 8:
            # The merge stops before its folder is complete. A new run then repeats the batch.
            with monkeypatch.context() as m, pytest.raises(InterruptedError):
                m.setattr(compaction, "latest_rows", stopping_halfway(compaction.latest_rows))
                merger.write(frame(spark, rows), batch)
            assert read(spark, table) == want
            began = compaction.latest_rows(spark, compaction.current_parts(spark, table), SCHEMA, "id")
            merger = compaction.FolderMerger(spark, table, SCHEMA, "id", most=3)
        merger.write(frame(spark, rows), batch)
        assert read(spark, table) == want
        if began:
            assert {bytes(r.id): r.value for r in began.collect()} == want
        began = compaction.latest_rows(spark, compaction.current_parts(spark, table), SCHEMA, "id")
        merger.merge()
        assert {bytes(r.id): r.value for r in began.collect()} == want
        assert len(compaction.current_parts(spark, table)) <= 3 + batch.bit_length()
    # Of the folders replaced, those of the last merge remain, and those of the run that stopped.
    assert {int(name[6:]) for name in os.listdir(table) if name.startswith("batch=")} == {*range(3, 9), *range(12, 15)}
    assert {p.last for p in compaction.replaced_parts(spark, table)} == {2, *range(3, 9), *range(12, 15)}


def stopping_halfway(latest_rows):
    class Stopped:
        def __init__(self, rows):
            self.rows, self.write = rows, self

        def parquet(self, path):
            self.rows.write.parquet(path)
            os.remove(os.path.join(path, "_SUCCESS"))
            raise InterruptedError("stopped for the test")

    return lambda *args: Stopped(latest_rows(*args))


@pytest.mark.parametrize("most", [1, 2, 5])
def test_few_folders_and_few_rewrites_for_many_batches(most):
    parts, rewritten, n = [], 0, 5000
    for batch in range(n):
        parts.append(compaction.Part(batch, batch, ""))
        due = compaction.to_merge(parts, most)
        if due:
            assert due == parts[-len(due):]
            rewritten += due[-1].last - due[0].first + 1
            parts[-len(due):] = [compaction.Part(due[0].first, due[-1].last, "")]
        assert len(parts) <= most + n.bit_length()
    assert rewritten <= n * n.bit_length()
    assert parts[0].first == 0 and all(a.last + 1 == b.first for a, b in zip(parts, parts[1:]))
