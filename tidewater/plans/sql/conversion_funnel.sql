-- Daily view, click, purchase funnel at user-day grain.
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
), accepted AS (
  SELECT received_at, ingest_date, line,
    CAST(json_extract(line, '$.event_id') AS BIGINT) AS event_id,
    CASE
      WHEN regexp_full_match(json_extract_string(line, '$.ts'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(json_extract_string(line, '$.ts') AS TIMESTAMPTZ)
      WHEN regexp_full_match(json_extract_string(line, '$.ts'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(json_extract_string(line, '$.ts') || '+00:00' AS TIMESTAMPTZ)
    END AS ts,
    CASE WHEN json_type(line, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.user_id') AS BIGINT) END AS user_id,
    lower(regexp_replace(json_extract_string(line, '$.event_type'), '^\s+|\s+$', '', 'g')) AS event_type,
    CASE WHEN json_type(line, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.product_id') AS BIGINT) END AS product_id,
    CASE WHEN json_type(line, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.value') AS DOUBLE) END AS value
  FROM parsed WHERE reason IS NULL
), events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, line) AS rn FROM accepted) WHERE rn = 1
), gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM gaps
), sessioned AS (
  SELECT *, min(ts) OVER (PARTITION BY user_id, sn) AS session_start FROM numbered
), staged AS (
  SELECT e.*, s.session_start,
         CASE WHEN s.session_start IS NOT NULL THEN CAST(e.user_id AS VARCHAR) || '-' || CAST(epoch_ms(s.session_start) AS VARCHAR) END AS session_id
  FROM events e LEFT JOIN sessioned s ON e.event_id = s.event_id
), ud AS (
  SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, event_type, ts FROM events WHERE user_id IS NOT NULL
), v AS (SELECT user_id, day, min(ts) AS fv FROM ud WHERE event_type = 'view' GROUP BY ALL
), c AS (SELECT ud.user_id, ud.day, min(ud.ts) AS fc FROM ud JOIN v USING (user_id, day)
         WHERE ud.event_type = 'click' AND ud.ts > v.fv GROUP BY ALL
), p AS (SELECT DISTINCT ud.user_id, ud.day FROM ud JOIN c USING (user_id, day)
         WHERE ud.event_type = 'purchase' AND ud.ts > c.fc
), days AS (SELECT DISTINCT day FROM ud)
SELECT day, users_view, users_click, users_purchase,
       CAST(users_click AS DOUBLE) / NULLIF(users_view, 0) AS click_rate,
       CAST(users_purchase AS DOUBLE) / NULLIF(users_click, 0) AS purchase_rate
FROM (
  SELECT d.day,
         CAST((SELECT count(*) FROM v WHERE v.day = d.day) AS BIGINT) AS users_view,
         CAST((SELECT count(*) FROM c WHERE c.day = d.day) AS BIGINT) AS users_click,
         CAST((SELECT count(*) FROM p WHERE p.day = d.day) AS BIGINT) AS users_purchase
  FROM days d
)
