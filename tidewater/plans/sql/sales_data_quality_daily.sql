-- Defects of the raw sales export per export day.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at, ingest_date) AS rn,
         (CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END) IS NULL AS bad_ts
  FROM shop_transactions
)
SELECT ingest_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS repeat_rows,
       CAST(count(*) FILTER (WHERE transaction_id IS NOT NULL AND quantity IS NOT NULL AND bad_ts) AS BIGINT) AS bad_dates,
       CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_quantity,
       CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_quantity,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_price,
       CAST(count(*) FILTER (WHERE price = 0) AS BIGINT) AS zero_price,
       CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS negative_price,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_catalog)) AS BIGINT) AS orphan_product
FROM r GROUP BY ingest_date
