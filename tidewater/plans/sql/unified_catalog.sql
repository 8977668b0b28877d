-- Product master and latest product drops as one catalog.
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
), cleaned AS (
  SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS c0 FROM product_catalog
), capital AS (
  SELECT * EXCLUDE (category), CASE WHEN c0 = '' THEN NULL ELSE upper(substr(c0, 1, 1)) || lower(substr(c0, 2)) END AS c1 FROM cleaned
), master AS (
  SELECT l.sku, l.product_id, l.product_name, l.list_price,
         CASE l.c1 WHEN 'Clothng' THEN 'Clothing' WHEN 'Electonics' THEN 'Electronics' WHEN 'Furnture' THEN 'Furniture'
                   WHEN 'Stationary' THEN 'Stationery' WHEN 'Toyz' THEN 'Toys' WHEN 'Bokks' THEN 'Books'
                   WHEN 'Kitchn' THEN 'Kitchen' WHEN 'Gardn' THEN 'Garden' WHEN 'Sprots' THEN 'Sports'
                   WHEN 'Beuty' THEN 'Beauty' ELSE l.c1 END AS category
  FROM capital l QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_id) = 1
)
SELECT coalesce(f.sku, m.sku) AS sku, CASE WHEN f.sku IS NULL THEN 'master' WHEN m.sku IS NULL THEN 'feed' ELSE 'both' END AS source,
       coalesce(f.product_id, m.product_id) AS product_id, coalesce(f.product_name, m.product_name) AS product_name,
       coalesce(f.category, m.category) AS category, coalesce(f.list_price, m.list_price) AS list_price,
       coalesce(f.product_id <> m.product_id, false) AS product_id_differs,
       coalesce(nfc_normalize(trim(regexp_replace(f.product_name, '[ \t]+', ' ', 'g')))
                <> nfc_normalize(trim(regexp_replace(m.product_name, '[ \t]+', ' ', 'g'))), false) AS product_name_differs,
       coalesce(f.category <> m.category, false) AS category_differs,
       coalesce(f.list_price <> m.list_price, false) AS list_price_differs
FROM stg_products f FULL JOIN master m ON f.sku = m.sku
