-- Product dimension with department and importance tier.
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
), dim_products AS (
  SELECT p.sku, p.product_id, p.product_name, p.category, c.department,
         CASE p.category WHEN 'Electronics' THEN 'High' WHEN 'Books' THEN 'Medium'
              WHEN 'Furniture' THEN 'Low' WHEN 'Stationery' THEN 'Low' WHEN 'Clothing' THEN 'Low'
              WHEN 'Toys' THEN 'Low' END AS category_importance,
         p.list_price
  FROM stg_products p LEFT JOIN category_tree c ON p.category = c.category
)
SELECT * FROM dim_products
