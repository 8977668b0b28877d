-- Corrected daily sales rows and value per tier, before and after category repair.
WITH before AS (WITH t AS (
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
GROUP BY p.product_name, trim(p.category, ' '), t.transaction_day), after AS (WITH t AS (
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
FROM t LEFT JOIN (WITH t AS (SELECT product_id, sku, product_name, trim(category, ' ') AS c, list_price FROM product_catalog)
SELECT product_id, sku, product_name,
       CASE c WHEN 'Clothng' THEN 'Clothing' WHEN 'Electonics' THEN 'Electronics' WHEN 'Furnture' THEN 'Furniture'
              WHEN 'Stationary' THEN 'Stationery' WHEN 'Toyz' THEN 'Toys' WHEN 'Bokks' THEN 'Books'
              WHEN 'Kitchn' THEN 'Kitchen' WHEN 'Gardn' THEN 'Garden' WHEN 'Sprots' THEN 'Sports'
              WHEN 'Beuty' THEN 'Beauty' ELSE c END AS category,
       list_price
FROM t) p ON t.product_id = p.product_id
GROUP BY p.product_name, trim(p.category, ' '), t.transaction_day), tiers AS (
  SELECT category_importance FROM before UNION SELECT category_importance FROM after
)
SELECT t.category_importance,
       CAST((SELECT count(*) FROM before b WHERE b.category_importance IS NOT DISTINCT FROM t.category_importance) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM after a WHERE a.category_importance IS NOT DISTINCT FROM t.category_importance) AS BIGINT) AS rows_after,
       COALESCE((SELECT sum(total_value) FROM before b WHERE b.category_importance IS NOT DISTINCT FROM t.category_importance), 0) AS value_before,
       COALESCE((SELECT sum(total_value) FROM after a WHERE a.category_importance IS NOT DISTINCT FROM t.category_importance), 0) AS value_after
FROM tiers t
