-- Log lines that cannot become events, with the first reason that applies.
WITH parsed AS (
  SELECT received_at, ingest_date, line,
    CASE
      WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(line, '$.event_id') NOT IN ('BIGINT', 'UBIGINT'), true)
        OR coalesce(json_type(line, '$.ts') <> 'VARCHAR', true)
        OR coalesce(json_type(line, '$.event_type') <> 'VARCHAR', true) THEN 'missing_field'
      WHEN (CASE
      WHEN regexp_full_match(json_extract_string(line, '$.ts'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(json_extract_string(line, '$.ts') AS TIMESTAMPTZ)
      WHEN regexp_full_match(json_extract_string(line, '$.ts'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(json_extract_string(line, '$.ts') || '+00:00' AS TIMESTAMPTZ)
    END) IS NULL THEN 'bad_ts'
      WHEN regexp_replace(json_extract_string(line, '$.event_type'), '^\s+|\s+$', '', 'g') = '' THEN 'bad_type'
    END AS reason
  FROM nav_log_lines
)
SELECT received_at, ingest_date, line, reason FROM parsed WHERE reason IS NOT NULL
