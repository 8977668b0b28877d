-- Products with names and categories stripped of leading and trailing spaces.
SELECT product_id, sku, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category, list_price
FROM product_catalog
