-- Sales rows staging cannot use, with the first reason that applies.
SELECT transaction_id, transaction_date, ingest_date,
       CASE WHEN transaction_id IS NULL THEN 'null_id'
            WHEN quantity IS NULL THEN 'null_quantity'
            ELSE 'bad_date' END AS reason
FROM shop_transactions
WHERE transaction_id IS NULL OR quantity IS NULL OR (CASE
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(transaction_date AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(transaction_date || '+00:00' AS TIMESTAMPTZ)
      WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
    END) IS NULL
