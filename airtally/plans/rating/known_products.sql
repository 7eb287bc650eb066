-- One row per product whose catalog rows all agree.
SELECT *
FROM (SELECT DISTINCT * FROM product_catalog WHERE product_code IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY product_code) = 1
