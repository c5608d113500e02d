-- One row per distinct main category with its SHA-256 key.
SELECT sha256(main_cat) AS category_id, main_cat AS category FROM (SELECT DISTINCT main_cat FROM product_meta WHERE main_cat IS NOT NULL)
