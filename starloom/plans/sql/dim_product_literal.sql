-- Legacy product dimension: one row per product record.
WITH c AS (
  SELECT asin, sha256(brand) AS brand_id,
         coalesce(array_to_string(list_filter(description, lambda x: x IS NOT NULL), ' '), '') AS description,
         details,
         coalesce(array_to_string(list_filter(feature, lambda x: x IS NOT NULL), ' '), '') AS feature,
         TRY_CAST(replace(nullif(regexp_extract(price, '(\d+(?:,\d{3})*(?:\.\d+)?)', 1), ''), ',', '') AS DECIMAL(12,2)) AS first_price,
         TRY_CAST(replace(nullif(regexp_extract(rank, '(\d+(?:,\d{3})*)', 1), ''), ',', '') AS INTEGER) AS first_rank,
         sha256(main_cat) AS category_id,
         CAST(coalesce(try_strptime(date, '%b %d, %Y'), try_strptime(date, '%B %d, %Y'), try_strptime(date, '%m %d, %Y')) AS DATE) AS product_date,
         sha256(fit) AS fit_id, title
  FROM product_meta
)
SELECT asin, brand_id, description, details, feature, first_price, first_rank, category_id, product_date,
       CAST(year(product_date) AS INTEGER) AS year, CAST(month(product_date) AS INTEGER) AS month, fit_id, title
FROM c
