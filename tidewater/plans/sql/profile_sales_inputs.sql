-- The five known input defects and how many rows have each.
WITH c AS (
  SELECT category, regexp_replace(category, '^\s+|\s+$', '', 'g') AS s FROM product_catalog
), f AS (
  SELECT category, s,
         s IN (SELECT category FROM category_tree) AS exact,
         lower(s) IN (SELECT lower(category) FROM category_tree) AS ci
  FROM c
)
SELECT 'padded_category' AS defect, 'product_catalog' AS table_name, CAST(count(*) FILTER (WHERE category <> s) AS BIGINT) AS rows FROM f
UNION ALL SELECT 'wrong_case_category', 'product_catalog', CAST(count(*) FILTER (WHERE NOT exact AND ci) AS BIGINT) FROM f
UNION ALL SELECT 'misspelt_category', 'product_catalog', CAST(count(*) FILTER (WHERE s <> '' AND NOT exact AND NOT ci) AS BIGINT) FROM f
UNION ALL SELECT 'zero_price', 'shop_transactions', CAST(count(*) FILTER (WHERE price = 0) AS BIGINT) FROM shop_transactions
UNION ALL SELECT 'zero_quantity', 'shop_transactions', CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) FROM shop_transactions
