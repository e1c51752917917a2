"""Reference SQL (DuckDB dialect) for the manifest jobs, over views named like the tables.

Each constant states in plain SQL what the job of the same name returns; the tests compare
the Spark jobs against them.
"""

_SIZE = ("CASE WHEN regexp_full_match(trim(size_bytes, ' '), "
         "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         "THEN TRY_CAST(TRY_CAST(trim(size_bytes, ' ') AS DECIMAL(38,0)) AS BIGINT) END")


def _instant(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN try_strptime(substr({col}, 1, 10) || 'T' || substr({col}, 12, 8) || "
            f"CASE WHEN length({col}) = 19 OR substr({col}, 20) = 'Z' THEN '+00:00' ELSE substr({col}, 20) END, "
            f"'%Y-%m-%dT%H:%M:%S%z') END")


TYPED_ROWS = f"""
WITH typed AS (
  SELECT entry_id, bundle_id, component_id, version, {_SIZE} AS size_bytes,
         record_type, supersedes_id, recorded_at
  FROM build_manifest),
rows_ AS (SELECT DISTINCT * FROM typed)
"""

NORMALIZE_MANIFEST_SQL = TYPED_ROWS + "SELECT * FROM typed"
DEDUP_MANIFEST_SQL = TYPED_ROWS + "SELECT * FROM rows_"
MANIFEST_SNAPSHOT_SQL = ("SELECT entry_id, bundle_id, component_id, version, size_bytes, record_type, "
                         "supersedes_id, recorded_at FROM build_manifest")

MANIFEST_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties, count(DISTINCT {c}) AS distinct_values, "
    f"CAST(max(length({c})) AS INTEGER) AS max_chars FROM build_manifest"
    for c in ["entry_id", "bundle_id", "component_id", "version", "size_bytes", "record_type",
              "supersedes_id", "recorded_at"])

MANIFEST_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT entry_id, bundle_id, component_id, version, size_bytes, record_type, supersedes_id, recorded_at,
    CASE WHEN record_type IS NULL OR record_type NOT IN ('BUILD', 'WITHDRAWAL') THEN 'UNKNOWN_RECORD_TYPE'
         WHEN bundle_id IS NULL THEN 'NULL_BUNDLE'
         WHEN entry_id IS NULL THEN 'NULL_ENTRY_ID'
         WHEN record_type = 'WITHDRAWAL' AND (supersedes_id IS NULL OR supersedes_id = '') THEN 'EMPTY_TARGET'
         WHEN record_type = 'BUILD' AND ({_SIZE}) IS NULL THEN 'BAD_SIZE' END AS reason
  FROM build_manifest) WHERE reason IS NOT NULL
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT entry_id, bundle_id, component_id, version, size_bytes, record_type, supersedes_id, recorded_at,
       count(*) AS copies
FROM build_manifest GROUP BY ALL HAVING count(*) > 1
"""


DANGLING_WITHDRAWALS_SQL = TYPED_ROWS + """
SELECT entry_id, bundle_id, supersedes_id, recorded_at,
  CASE WHEN supersedes_id IS NULL OR supersedes_id = '' THEN 'EMPTY'
       WHEN supersedes_id IN (SELECT entry_id FROM rows_ WHERE record_type = 'WITHDRAWAL' AND entry_id IS NOT NULL)
         THEN 'TARGETS_WITHDRAWAL'
       ELSE 'UNKNOWN' END AS reason
FROM rows_ w
WHERE record_type = 'WITHDRAWAL'
  AND (supersedes_id IS NULL OR supersedes_id = ''
       OR NOT EXISTS (SELECT 1 FROM rows_ b WHERE b.record_type = 'BUILD' AND b.entry_id = w.supersedes_id))
"""

LATE_WITHDRAWALS_SQL = TYPED_ROWS + f"""
, w AS (SELECT entry_id AS withdrawal_id, supersedes_id AS build_id, {_instant('recorded_at')} AS withdrawal_at
        FROM rows_ WHERE record_type = 'WITHDRAWAL'),
b AS (SELECT entry_id AS build_id, bundle_id AS build_bundle_id, {_instant('recorded_at')} AS build_at
      FROM rows_ WHERE record_type = 'BUILD')
SELECT w.withdrawal_id, b.build_id, b.build_bundle_id, w.withdrawal_at, b.build_at,
       CAST(epoch(b.build_at) - epoch(w.withdrawal_at) AS BIGINT) AS lead_seconds
FROM w JOIN b ON w.build_id = b.build_id
WHERE w.withdrawal_at IS NOT NULL AND b.build_at IS NOT NULL AND w.withdrawal_at < b.build_at
"""


DAILY_MANIFEST_ACTIVITY_SQL = TYPED_ROWS + f"""
SELECT CAST(timezone('UTC', {_instant('recorded_at')}) AS DATE) AS day,
       count(*) FILTER (WHERE record_type = 'BUILD') AS builds,
       count(*) FILTER (WHERE record_type = 'WITHDRAWAL') AS withdrawals,
       count(*) FILTER (WHERE record_type IS NULL OR record_type NOT IN ('BUILD', 'WITHDRAWAL')) AS other
FROM rows_ GROUP BY 1
"""


WITHDRAWAL_CHAINS_SQL = TYPED_ROWS + """
, edges AS (SELECT DISTINCT entry_id AS src, supersedes_id AS dst FROM rows_
            WHERE record_type = 'WITHDRAWAL' AND entry_id IS NOT NULL
              AND supersedes_id IS NOT NULL AND supersedes_id <> ''),
reach AS (
  WITH RECURSIVE r(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM r JOIN edges e ON r.dst = e.src)
  SELECT * FROM r)
SELECT src AS entry_id, CAST(count(DISTINCT dst) FILTER (WHERE dst <> src) AS INTEGER) AS depth, bool_or(src = dst) AS in_cycle,
       bool_or(dst IN (SELECT entry_id FROM rows_ WHERE record_type = 'BUILD' AND entry_id IS NOT NULL)) AS reaches_build
FROM reach GROUP BY src
"""


# Every bundle's totals on every day, each computed from the rows known by then, and kept where they differ from the day before.
BUNDLE_TOTALS_HISTORY_SQL = TYPED_ROWS + f"""
, known AS (SELECT *, coalesce(CAST(timezone('UTC', {_instant('recorded_at')}) AS DATE), DATE '0001-01-01') AS day FROM rows_),
days AS (SELECT DISTINCT day FROM known UNION SELECT DATE '0001-01-01'),
bundles AS (SELECT DISTINCT bundle_id FROM known WHERE record_type = 'BUILD'),
first_withdrawn AS (SELECT supersedes_id, min(day) AS day FROM known
                    WHERE record_type = 'WITHDRAWAL' AND supersedes_id <> '' GROUP BY ALL),
alive AS (SELECT d.day, k.bundle_id, count(*) AS artifact_count, CAST(sum(k.size_bytes) AS BIGINT) AS total_bytes
          FROM known k JOIN days d ON k.day <= d.day LEFT JOIN first_withdrawn w ON w.supersedes_id = k.entry_id
          WHERE k.record_type = 'BUILD' AND (w.day IS NULL OR w.day > d.day)
            AND (k.entry_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM first_withdrawn f WHERE f.day <= d.day))
          GROUP BY ALL),
states AS (SELECT b.bundle_id, d.day, coalesce(a.artifact_count, 0) AS artifact_count, a.total_bytes
           FROM bundles b CROSS JOIN days d
           LEFT JOIN alive a ON a.day = d.day AND a.bundle_id IS NOT DISTINCT FROM b.bundle_id),
steps AS (SELECT *, lag(artifact_count, 1, 0) OVER w AS count_before, lag(total_bytes) OVER w AS bytes_before
          FROM states WINDOW w AS (PARTITION BY bundle_id ORDER BY day))
SELECT bundle_id, nullif(day, DATE '0001-01-01') AS day, artifact_count, total_bytes FROM steps
WHERE artifact_count <> count_before OR total_bytes IS DISTINCT FROM bytes_before
"""

RECALL_PUBLISHED_BUILDS_SQL = TYPED_ROWS + f"""
, timed AS (SELECT *, {_instant('recorded_at')} AS at FROM rows_),
published AS (SELECT r.bundle_id, r.publication_id, l.committed_at AS published_at
              FROM publish_receipts r JOIN gateway_ledger l USING (publication_id))
SELECT b.bundle_id, p.publication_id, b.entry_id, b.component_id, b.version, b.size_bytes, p.published_at,
       (SELECT min(w.at) FROM timed w WHERE w.record_type = 'WITHDRAWAL' AND w.supersedes_id <> '' AND w.supersedes_id = b.entry_id) AS withdrawn_at
FROM timed b JOIN published p ON p.bundle_id = b.bundle_id
WHERE b.record_type = 'BUILD' AND b.at <= p.published_at AND withdrawn_at > p.published_at
"""
