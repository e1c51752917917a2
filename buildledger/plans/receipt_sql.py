"""Reference SQL (DuckDB dialect) for the receipt, key and ledger jobs."""


CURRENT_SIGNING_KEY_SQL = """
SELECT key_id, algorithm, certificate_ref, status FROM signing_keys
WHERE status = 'current' AND key_id <> '' AND algorithm <> ''
"""


KEY_USAGE_SUMMARY_SQL = """
SELECT u.key_id, u.receipts, k.status AS key_status, coalesce(k.status = 'current', false) AS is_current
FROM (SELECT key_id, count(*) AS receipts FROM publish_receipts GROUP BY key_id) u
LEFT JOIN signing_keys k ON k.key_id = u.key_id
"""


RECEIPT_LEDGER_RECONCILE_SQL = """
WITH j AS (
  SELECT coalesce(r.request_token, l.request_token) AS request_token, r.publication_id AS receipt_publication_id,
         l.publication_id AS ledger_publication_id, r.descriptor AS rd, l.descriptor AS ld,
         r.request_token IS NOT NULL AS has_r, l.request_token IS NOT NULL AS has_l
  FROM publish_receipts r FULL OUTER JOIN gateway_ledger l ON r.request_token = l.request_token)
SELECT request_token, 'NO_LEDGER_ROW' AS finding, receipt_publication_id, ledger_publication_id FROM j WHERE NOT has_l
UNION ALL SELECT request_token, 'NO_RECEIPT', receipt_publication_id, ledger_publication_id FROM j
  WHERE NOT has_r AND starts_with(request_token, 'token-')
UNION ALL SELECT request_token, 'ID_MISMATCH', receipt_publication_id, ledger_publication_id FROM j
  WHERE has_r AND has_l AND receipt_publication_id <> ledger_publication_id
UNION ALL SELECT request_token, 'DESCRIPTOR_MISMATCH', receipt_publication_id, ledger_publication_id FROM j
  WHERE has_r AND has_l AND rd <> ld
"""


LEDGER_SIZE_SQL = "SELECT count(*) AS n FROM gateway_ledger"

LEDGER_DAILY_GROWTH_SQL = """
SELECT day, publications, CAST(sum(publications) OVER (ORDER BY day) AS BIGINT) AS cumulative
FROM (SELECT CAST(timezone('UTC', committed_at) AS DATE) AS day, count(*) AS publications
      FROM gateway_ledger GROUP BY 1)
"""

LEDGER_INTEGRITY_SQL = """
SELECT DISTINCT publication_id, problem FROM (
  SELECT publication_id, 'REPEATED_TOKEN' AS problem FROM gateway_ledger
  WHERE request_token IN (SELECT request_token FROM gateway_ledger GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT publication_id, 'BAD_ID' FROM gateway_ledger
  WHERE NOT coalesce(regexp_full_match(publication_id, 'pub_[0-9a-f]{24}'), false)
  UNION ALL SELECT publication_id, 'BAD_STATUS' FROM gateway_ledger WHERE NOT coalesce(status = 'PUBLISHED', false)
  UNION ALL SELECT publication_id, 'DESCRIPTOR_NOT_JSON' FROM gateway_ledger WHERE NOT coalesce(json_valid(descriptor), false))
"""

DESCRIPTOR_FINGERPRINTS_SQL = "SELECT publication_id, sha256(descriptor) AS sha256 FROM gateway_ledger"
