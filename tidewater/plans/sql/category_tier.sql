-- Tier of each product from its space-trimmed category.
SELECT product_id, category,
       CASE trim(category, ' ')
         WHEN 'Electronics' THEN 'High' WHEN 'Books' THEN 'Medium'
         WHEN 'Furniture' THEN 'Low' WHEN 'Stationery' THEN 'Low'
         WHEN 'Clothing' THEN 'Low' WHEN 'Toys' THEN 'Low' END AS category_importance
FROM product_catalog
