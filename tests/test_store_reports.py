"""Object-store reports compared with their reference SQL, run in DuckDB."""

import os

import duckdb
import pytest

from blockframes.plans import reports, store_sql

CASES = [
    (reports.object_manifest, store_sql.OBJECT_MANIFEST_SQL),
    (reports.changed_objects, store_sql.CHANGED_OBJECTS_SQL),
    (reports.publish_actions, store_sql.PUBLISH_ACTIONS_SQL),
    (reports.object_version_history, store_sql.OBJECT_VERSION_HISTORY_SQL),
    (reports.orphan_objects, store_sql.ORPHAN_OBJECTS_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("block_payloads", "object_inventory"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("sample", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_matches_sql(spark, data_dir, sample, query, sql):
    folder = os.path.join(data_dir, sample)
    cols, want = _duck(folder, sql)
    got = query(spark, folder).select(*cols).collect()
    assert sorted(tuple(map(_norm, r)) for r in got) == sorted(tuple(map(_norm, r)) for r in want)
