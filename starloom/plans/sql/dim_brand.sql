-- One row per distinct brand with its SHA-256 key.
SELECT sha256(brand) AS brand_id, brand FROM (SELECT DISTINCT brand FROM product_meta WHERE brand IS NOT NULL)
