-- Legacy review dimensions: one row per source record.
SELECT 'dim_user' AS table_name, reviewerID AS id, reviewerName AS value FROM product_reviews
UNION ALL SELECT 'dim_brand', sha256(brand), brand FROM product_meta
UNION ALL SELECT 'dim_category', sha256(main_cat), main_cat FROM product_meta
UNION ALL SELECT 'dim_fit', sha256(fit), fit FROM product_meta
