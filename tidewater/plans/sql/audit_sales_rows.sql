-- Findings on the original sales result: one per row and broken rule.
WITH original AS (
WITH t AS (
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
  GROUP BY p.product_name, p.category, t.transaction_day, t.transaction_id
  
)
SELECT product_name, transaction_day, 'null_tier' AS issue FROM original WHERE category_importance IS NULL
UNION ALL SELECT product_name, transaction_day, 'zero_value' FROM original WHERE coalesce(total_value, 0) = 0
UNION ALL SELECT product_name, transaction_day, 'zero_quantity' FROM original WHERE coalesce(total_quantity, 0) = 0
