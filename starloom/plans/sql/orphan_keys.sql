-- Fact keys without a dimension row: plays of users without an id, and reviews of unknown products.
SELECT 'songplays' AS fact_table, 'user_id' AS column_name, userId AS key_value, count(*) AS row_count
FROM listen_log WHERE page = 'NextSong' AND userId = '' GROUP BY userId
UNION ALL
SELECT 'fact_review', 'asin', asin, count(*)
FROM product_reviews r WHERE asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_meta p WHERE p.asin = r.asin) GROUP BY asin
