-- Rows of the original and corrected sales results found on one side only, as multisets.
SELECT 'original_only' AS side, * FROM (
  SELECT * FROM (WITH t AS (
  SELECT transaction_id, product_id, quantity, price,
    CAST(timezone('UTC', CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END) AS DATE) AS transaction_day
  FROM shop_transactions
)
SELECT p.product_name,
       t.transaction_day,
       CASE p.category
         WHEN 'Electonics' THEN 'High' WHEN 'Books' THEN 'Medium'
         WHEN 'Furniture' THEN 'Low' WHEN 'Stationery' THEN 'Low'
         WHEN 'Clothing' THEN 'Low' WHEN 'toys' THEN 'Low' END AS category_importance,
       CAST(SUM(t.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(t.price * t.quantity) AS DOUBLE) AS total_value,
       CAST(SUM(t.price * t.quantity) AS DOUBLE) / NULLIF(CAST(SUM(t.quantity) AS DOUBLE), 0) AS avg_ticket
FROM t LEFT JOIN product_catalog p ON t.product_id = p.product_id
GROUP BY p.product_name, p.category, t.transaction_day, t.transaction_id) EXCEPT ALL SELECT * FROM (WITH t AS (
  SELECT product_id, quantity, price,
    CAST(timezone('UTC', CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END) AS DATE) AS transaction_day
  FROM shop_transactions
  WHERE quantity > 0
)
SELECT p.product_name,
       t.transaction_day,
       CASE trim(p.category, ' ')
         WHEN 'Electronics' THEN 'High' WHEN 'Books' THEN 'Medium'
         WHEN 'Furniture' THEN 'Low' WHEN 'Stationery' THEN 'Low'
         WHEN 'Clothing' THEN 'Low' WHEN 'Toys' THEN 'Low' END AS category_importance,
       CAST(SUM(t.quantity) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(CASE WHEN t.price > 0 THEN t.price * t.quantity END), 0) AS DOUBLE) AS total_value,
       CASE WHEN COALESCE(SUM(CASE WHEN t.price > 0 THEN t.quantity END), 0) > 0
            THEN CAST(SUM(CASE WHEN t.price > 0 THEN t.price * t.quantity END) AS DOUBLE)
                 / CAST(SUM(CASE WHEN t.price > 0 THEN t.quantity END) AS DOUBLE)
            ELSE 0 END AS avg_ticket
FROM t LEFT JOIN product_catalog p ON t.product_id = p.product_id
GROUP BY p.product_name, trim(p.category, ' '), t.transaction_day)
)
UNION ALL
SELECT 'corrected_only' AS side, * FROM (
  SELECT * FROM (WITH t AS (
  SELECT product_id, quantity, price,
    CAST(timezone('UTC', CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END) AS DATE) AS transaction_day
  FROM shop_transactions
  WHERE quantity > 0
)
SELECT p.product_name,
       t.transaction_day,
       CASE trim(p.category, ' ')
         WHEN 'Electronics' THEN 'High' WHEN 'Books' THEN 'Medium'
         WHEN 'Furniture' THEN 'Low' WHEN 'Stationery' THEN 'Low'
         WHEN 'Clothing' THEN 'Low' WHEN 'Toys' THEN 'Low' END AS category_importance,
       CAST(SUM(t.quantity) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(CASE WHEN t.price > 0 THEN t.price * t.quantity END), 0) AS DOUBLE) AS total_value,
       CASE WHEN COALESCE(SUM(CASE WHEN t.price > 0 THEN t.quantity END), 0) > 0
            THEN CAST(SUM(CASE WHEN t.price > 0 THEN t.price * t.quantity END) AS DOUBLE)
                 / CAST(SUM(CASE WHEN t.price > 0 THEN t.quantity END) AS DOUBLE)
            ELSE 0 END AS avg_ticket
FROM t LEFT JOIN product_catalog p ON t.product_id = p.product_id
GROUP BY p.product_name, trim(p.category, ' '), t.transaction_day) EXCEPT ALL SELECT * FROM (WITH t AS (
  SELECT transaction_id, product_id, quantity, price,
    CAST(timezone('UTC', CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END) AS DATE) AS transaction_day
  FROM shop_transactions
)
SELECT p.product_name,
       t.transaction_day,
       CASE p.category
         WHEN 'Electonics' THEN 'High' WHEN 'Books' THEN 'Medium'
         WHEN 'Furniture' THEN 'Low' WHEN 'Stationery' THEN 'Low'
         WHEN 'Clothing' THEN 'Low' WHEN 'toys' THEN 'Low' END AS category_importance,
       CAST(SUM(t.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(t.price * t.quantity) AS DOUBLE) AS total_value,
       CAST(SUM(t.price * t.quantity) AS DOUBLE) / NULLIF(CAST(SUM(t.quantity) AS DOUBLE), 0) AS avg_ticket
FROM t LEFT JOIN product_catalog p ON t.product_id = p.product_id
GROUP BY p.product_name, p.category, t.transaction_day, t.transaction_id)
)
