"""Reference SQL (DuckDB dialect) for the request-log jobs."""

VALIDATED_CTES = """
WITH p AS (
  SELECT seq, received_at, sent_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM publish_requests),
f AS (
  SELECT seq, received_at, sent_at, is_obj,
    CASE WHEN is_obj AND json_type(body, '$.request_token') = 'VARCHAR'
         THEN json_extract_string(body, '$.request_token') END AS request_token,
    CASE WHEN is_obj AND json_type(body, '$.signature') = 'VARCHAR'
         THEN json_extract_string(body, '$.signature') END AS signature,
    CASE WHEN is_obj THEN json_type(body, '$.descriptor') END AS dkind
  FROM p),
v AS (
  SELECT seq, received_at, sent_at, request_token,
    CASE WHEN NOT is_obj THEN 'MALFORMED_BODY'
         WHEN request_token IS NULL OR request_token = '' THEN 'MISSING_REQUEST_TOKEN'
         WHEN signature IS NULL OR signature = '' THEN 'MISSING_SIGNATURE'
         WHEN dkind IS NULL OR dkind = 'NULL' THEN 'MISSING_DESCRIPTOR' END AS error
  FROM f),
t AS (SELECT * FROM v WHERE request_token IS NOT NULL AND request_token <> '')
"""

VALIDATE_REQUESTS_SQL = VALIDATED_CTES + "SELECT seq, request_token, error FROM v"

TOKEN_REPLAY_SQL = VALIDATED_CTES + """
SELECT v.seq, l.request_token, l.publication_id, l.status
FROM v JOIN gateway_ledger l ON l.request_token = v.request_token WHERE v.error IS NULL
"""

TOKEN_ATTEMPTS_SQL = VALIDATED_CTES + """
SELECT request_token, count(*) AS attempts, count(*) FILTER (WHERE error IS NULL) AS valid_attempts,
       min(seq) AS first_seq, max(seq) AS last_seq, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       request_token IN (SELECT request_token FROM gateway_ledger) AS in_ledger
FROM t GROUP BY request_token
"""

RETRY_SESSIONS_SQL = VALIDATED_CTES + """
, g AS (
  SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                   OR received_at - lag(received_at) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM t WINDOW w AS (PARTITION BY request_token ORDER BY received_at, seq)),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY request_token ORDER BY received_at, seq
                                   ROWS UNBOUNDED PRECEDING) AS session_no
  FROM g)
SELECT request_token, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS attempts, min(seq) AS first_seq
FROM s GROUP BY request_token, session_no
"""

HOURLY_REQUEST_COUNTS_SQL = VALIDATED_CTES + """
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE error IS NULL) AS valid,
       count(*) FILTER (WHERE error = 'MALFORMED_BODY') AS malformed,
       count(*) FILTER (WHERE error = 'MISSING_REQUEST_TOKEN') AS missing_token,
       count(*) FILTER (WHERE error = 'MISSING_SIGNATURE') AS missing_signature,
       count(*) FILTER (WHERE error = 'MISSING_DESCRIPTOR') AS missing_descriptor
FROM v GROUP BY 1
"""

SIGNER_KEY_ACTIVITY_SQL = VALIDATED_CTES + """
SELECT a.signer_key_id, a.requests, a.valid_requests, a.first_received_at, a.last_received_at,
       k.status AS key_status, coalesce(k.status = 'current', false) AS is_current
FROM (SELECT r.signer_key_id, count(*) AS requests, count(*) FILTER (WHERE v.error IS NULL) AS valid_requests,
             min(r.received_at) AS first_received_at, max(r.received_at) AS last_received_at
      FROM publish_requests r JOIN v ON v.seq = r.seq
      WHERE r.signer_key_id IS NOT NULL GROUP BY r.signer_key_id) a
LEFT JOIN signing_keys k ON k.key_id = a.signer_key_id
"""
