-- Staged sales: accepted rows, typed sale time, latest version per transaction id.
WITH ok AS (
  SELECT *, CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END AS transaction_ts
  FROM shop_transactions
  WHERE transaction_id IS NOT NULL AND quantity IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, ingest_date DESC) AS rn
  FROM ok WHERE transaction_ts IS NOT NULL
)
SELECT transaction_id, user_id, product_id, transaction_ts,
       CAST(timezone('UTC', transaction_ts) AS DATE) AS transaction_day,
       quantity, price, updated_at, ingest_date
FROM ranked WHERE rn = 1
