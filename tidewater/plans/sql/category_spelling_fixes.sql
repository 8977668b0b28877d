-- Unknown product categories with the one known category at the smallest edit distance of at most 2.
WITH named AS (
  SELECT sku, trim(category, ' ' || chr(9)) AS category FROM product_catalog
  UNION ALL SELECT sku, trim(category, ' ' || chr(9)) FROM product_feed
), unknown AS (
  SELECT category, count(DISTINCT sku) AS products FROM named
  WHERE category <> '' AND category NOT IN (SELECT category FROM category_tree) GROUP BY category
), near AS (
  SELECT u.category, t.category AS suggestion, levenshtein(lower(u.category), lower(t.category)) AS distance
  FROM unknown u, category_tree t
), best AS (
  SELECT category, min(suggestion) AS suggestion, CAST(min(distance) AS INTEGER) AS distance
  FROM near n WHERE distance <= 2 AND distance = (SELECT min(distance) FROM near m WHERE m.category = n.category)
  GROUP BY category HAVING count(*) = 1
)
SELECT category, suggestion, distance, products FROM unknown LEFT JOIN best USING (category)
