-- Daily sales whose product id is NULL or unknown to the catalogue.
WITH t AS (
  SELECT product_id, quantity, price, CAST(timezone('UTC', CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END) AS DATE) AS transaction_day
  FROM shop_transactions s
  WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id)
)
SELECT transaction_day,
       CAST(count(*) AS BIGINT) AS sales,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unknown_ids,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_ids,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(price * quantity) FILTER (WHERE price > 0 AND quantity > 0), 0) AS DOUBLE) AS value
FROM t GROUP BY transaction_day
