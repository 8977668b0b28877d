-- Products with trimmed categories and known misspellings repaired.
WITH t AS (SELECT product_id, sku, product_name, trim(category, ' ') AS c, list_price FROM product_catalog)
SELECT product_id, sku, product_name,
       CASE c WHEN 'Clothng' THEN 'Clothing' WHEN 'Electonics' THEN 'Electronics' WHEN 'Furnture' THEN 'Furniture'
              WHEN 'Stationary' THEN 'Stationery' WHEN 'Toyz' THEN 'Toys' WHEN 'Bokks' THEN 'Books'
              WHEN 'Kitchn' THEN 'Kitchen' WHEN 'Gardn' THEN 'Garden' WHEN 'Sprots' THEN 'Sports'
              WHEN 'Beuty' THEN 'Beauty' ELSE c END AS category,
       list_price
FROM t
