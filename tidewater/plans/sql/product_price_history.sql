-- Changes of a SKU's parsed list price between drops that state one.
WITH p AS (
  SELECT sku, ingest_date,
         max(CASE WHEN regexp_full_match(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                  THEN TRY_CAST(regexp_replace(list_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) AS list_price
  FROM product_feed GROUP BY sku, ingest_date
), l AS (
  SELECT *, lag(list_price) OVER (PARTITION BY sku ORDER BY ingest_date) AS previous_price FROM p WHERE list_price IS NOT NULL
)
SELECT sku, ingest_date, previous_price, list_price,
       CAST(list_price - previous_price AS DOUBLE) * 100.0 / NULLIF(CAST(previous_price AS DOUBLE), 0) AS change_pct
FROM l WHERE previous_price IS NOT NULL AND list_price IS NOT NULL AND list_price <> previous_price
