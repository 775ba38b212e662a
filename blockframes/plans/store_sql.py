"""Reference SQL for the object-store reports, over the ``block_payloads`` and
``object_inventory`` tables. Each states in plain SQL what the matching report in
:mod:`blockframes.plans.reports` or :mod:`blockframes.plans.jobs` returns, so the
Spark plans can be checked against an independent engine.
"""

OBJECT_MANIFEST_SQL = """
SELECT 'networks/f9beb4d9/blocks/' || block_hash || '/txins' AS object_key,
       md5(payload) AS md5,
       CAST(octet_length(payload) AS BIGINT) AS size,
       lower(hex(payload)) AS payload_hex
FROM block_payloads
"""

STORED_DIGESTS = """
stored AS (
  SELECT object_key, max(etag) AS etag
  FROM object_inventory
  WHERE is_latest AND NOT is_delete_marker
  GROUP BY object_key)
"""

CHANGED_OBJECTS_SQL = f"""
WITH manifest AS (
  SELECT DISTINCT 'networks/f9beb4d9/blocks/' || block_hash || '/txins' AS object_key,
         md5(payload) AS md5, CAST(octet_length(payload) AS BIGINT) AS size
  FROM block_payloads),
{STORED_DIGESTS}
SELECT m.object_key, m.md5, m.size,
       CASE WHEN s.etag IS NULL THEN 'absent' ELSE 'different' END AS reason
FROM manifest m LEFT JOIN stored s ON m.object_key = s.object_key
WHERE s.etag IS NULL OR s.etag <> m.md5
"""

PUBLISH_ACTIONS_SQL = f"""
WITH manifest AS (
  SELECT DISTINCT 'networks/f9beb4d9/blocks/' || block_hash || '/txins' AS object_key,
         md5(payload) AS md5, CAST(octet_length(payload) AS BIGINT) AS size
  FROM block_payloads),
per_key AS (
  SELECT object_key, count(*) AS n, min(md5) AS md5, min(size) AS size
  FROM manifest GROUP BY object_key),
{STORED_DIGESTS}
SELECT k.object_key,
       CASE WHEN k.n = 1 THEN k.md5 END AS md5,
       CASE WHEN k.n = 1 THEN k.size END AS size,
       CASE WHEN k.n > 1 THEN 'conflict'
            WHEN s.etag = k.md5 THEN 'skipped'
            ELSE 'written' END AS action
FROM per_key k LEFT JOIN stored s ON k.object_key = s.object_key
"""

OBJECT_VERSION_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM object_inventory)
SELECT object_key,
       count(*) AS versions,
       count(*) FILTER (WHERE is_delete_marker) AS delete_markers,
       count(DISTINCT etag) AS distinct_etags,
       min(last_modified) AS first_written,
       max(last_modified) AS last_written,
       bool_or(is_latest AND NOT is_delete_marker) AS present
FROM versions GROUP BY object_key
"""

ORPHAN_OBJECTS_SQL = """
WITH current AS (
  SELECT DISTINCT object_key, size, etag, last_modified FROM object_inventory
  WHERE is_latest AND NOT is_delete_marker),
named AS (
  SELECT DISTINCT 'networks/f9beb4d9/blocks/' || block_hash || '/txins' AS object_key
  FROM block_payloads)
SELECT c.object_key, c.size, c.etag, c.last_modified,
       CASE WHEN regexp_full_match(c.object_key, 'networks/f9beb4d9/blocks/[0-9a-f]{64}/txins')
              THEN 'txins'
            WHEN regexp_full_match(c.object_key, 'networks/[0-9a-f]{8}/blocks/[0-9a-f]{64}/txins')
              THEN 'other_network'
            ELSE 'other' END AS kind
FROM current c
WHERE c.object_key NOT IN (SELECT object_key FROM named)
"""
