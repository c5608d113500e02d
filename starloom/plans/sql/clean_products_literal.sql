-- Legacy product cleaning: price from the first digits.digits match, rounded; no rank.
SELECT asin,
       CAST(coalesce(try_strptime(date, '%b %d, %Y'), try_strptime(date, '%B %d, %Y'), try_strptime(date, '%m %d, %Y')) AS DATE) AS product_date,
       TRY_CAST(nullif(regexp_extract(price, '(\d+\.\d+)', 1), '') AS DECIMAL(10,0)) AS first_price,
       CAST(NULL AS INTEGER) AS first_rank,
       sha256(brand) AS brand_id, sha256(main_cat) AS category_id, sha256(fit) AS fit_id
FROM product_meta
