-- User dimension: navigation profile from staged logs plus purchase totals from the sales fact.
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
), norm AS (
  SELECT sku, product_id, product_name, ingest_date,
         regexp_replace(category, '^\s+|\s+$', '', 'g') AS c0,
         regexp_replace(list_price, '^\s+|\s+$', '', 'g') AS p0
  FROM product_feed
), fixed AS (
  SELECT *, CASE WHEN c0 IS NULL OR c0 = '' THEN NULL ELSE upper(substr(c0, 1, 1)) || lower(substr(c0, 2)) END AS c1
  FROM norm
), versions AS (
  SELECT sku, CAST(count(DISTINCT ingest_date) AS INTEGER) AS versions FROM product_feed GROUP BY sku
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY ingest_date DESC) AS rn FROM fixed) WHERE rn = 1
), stg_products AS (
  SELECT l.sku, l.product_id, l.product_name,
         CASE l.c1 WHEN 'Clothng' THEN 'Clothing' WHEN 'Electonics' THEN 'Electronics' WHEN 'Furnture' THEN 'Furniture'
                   WHEN 'Stationary' THEN 'Stationery' WHEN 'Toyz' THEN 'Toys' WHEN 'Bokks' THEN 'Books'
                   WHEN 'Kitchn' THEN 'Kitchen' WHEN 'Gardn' THEN 'Garden' WHEN 'Sprots' THEN 'Sports'
                   WHEN 'Beuty' THEN 'Beauty' ELSE l.c1 END AS category,
         CASE WHEN regexp_full_match(l.p0, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(l.p0 AS DECIMAL(18,2)) END AS list_price,
         l.ingest_date, v.versions
  FROM latest l JOIN versions v USING (sku)
), ok AS (
  SELECT *, CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END AS transaction_ts
  FROM shop_transactions WHERE transaction_id IS NOT NULL AND quantity IS NOT NULL
), stg_transactions AS (
  SELECT * EXCLUDE (rn), CAST(timezone('UTC', transaction_ts) AS DATE) AS transaction_day FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, ingest_date DESC) AS rn
    FROM ok WHERE transaction_ts IS NOT NULL) WHERE rn = 1
), by_id AS (
  SELECT * FROM (SELECT product_id, sku, category, row_number() OVER (PARTITION BY product_id ORDER BY sku) AS rn
                 FROM stg_products WHERE product_id IS NOT NULL) WHERE rn = 1
), fct_sales AS (
  SELECT t.transaction_id, t.transaction_day, t.user_id, t.product_id, b.sku, b.category, t.quantity, t.price,
         CAST(t.price * t.quantity AS DECIMAL(38,2)) AS line_value,
         t.price > 0 AS is_priced, coalesce(t.quantity > 0, false) AS is_positive, b.sku IS NOT NULL AS known_product
  FROM stg_transactions t LEFT JOIN by_id b ON t.product_id = b.product_id
), nav AS (
  SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen,
         count(DISTINCT session_id) AS sessions, count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS active_days,
         count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) FILTER (WHERE event_type = 'signup') AS signups,
         count(*) FILTER (WHERE event_type = 'error') AS errors
  FROM staged WHERE user_id IS NOT NULL GROUP BY user_id
), buys AS (
  SELECT user_id, count(*) FILTER (WHERE is_positive) AS orders,
         sum(line_value) FILTER (WHERE is_priced AND is_positive) AS spend
  FROM fct_sales WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT coalesce(n.user_id, b.user_id) AS user_id, n.first_seen, n.last_seen,
       CAST(coalesce(n.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(n.active_days, 0) AS BIGINT) AS active_days,
       CAST(coalesce(n.views, 0) AS BIGINT) AS views, CAST(coalesce(n.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(n.purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(n.signups, 0) AS BIGINT) AS signups,
       CAST(coalesce(n.errors, 0) AS BIGINT) AS errors, CAST(coalesce(b.orders, 0) AS BIGINT) AS orders,
       coalesce(CAST(b.spend AS DOUBLE), 0) AS spend
FROM nav n FULL OUTER JOIN buys b ON n.user_id = b.user_id
