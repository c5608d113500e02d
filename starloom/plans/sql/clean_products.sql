-- Product records with parsed date, merged text, first price and rank, and hash keys.
SELECT *,
       CAST(coalesce(try_strptime(date, '%b %d, %Y'), try_strptime(date, '%B %d, %Y'), try_strptime(date, '%m %d, %Y')) AS DATE) AS product_date,
       coalesce(array_to_string(list_filter(description, lambda x: x IS NOT NULL), ' '), '') AS description_merged,
       coalesce(array_to_string(list_filter(feature, lambda x: x IS NOT NULL), ' '), '') AS feature_merged,
       TRY_CAST(replace(nullif(regexp_extract(price, '(\d+(?:,\d{3})*(?:\.\d+)?)', 1), ''), ',', '') AS DECIMAL(12,2)) AS first_price,
       TRY_CAST(replace(nullif(regexp_extract(rank, '(\d+(?:,\d{3})*)', 1), ''), ',', '') AS INTEGER) AS first_rank,
       sha256(brand) AS brand_id, sha256(main_cat) AS category_id, sha256(fit) AS fit_id
FROM product_meta
