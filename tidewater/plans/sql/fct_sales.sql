-- Sales fact at transaction grain with its staged product.
WITH norm AS (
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
)
SELECT * FROM fct_sales
