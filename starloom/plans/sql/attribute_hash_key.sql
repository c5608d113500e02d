-- SHA-256 keys of brand, category and fit text.
SELECT asin, sha256(brand) AS brand_id, sha256(main_cat) AS category_id, sha256(fit) AS fit_id FROM product_meta
