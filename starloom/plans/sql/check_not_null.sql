-- Null counts of the required review fact columns.
WITH r AS (SELECT asin, reviewerID, sha256(concat_ws(' ', asin, reviewerID)) AS review_id FROM product_reviews),
f AS (
  SELECT r.review_id, coalesce(r.asin, p.asin) AS asin, r.reviewerID AS user_id
  FROM r FULL OUTER JOIN product_meta p ON r.asin = p.asin
)
SELECT 'review_id' AS column_name, CAST(count(*) - count(review_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM f
UNION ALL SELECT 'asin', CAST(count(*) - count(asin) AS BIGINT), CAST(count(*) AS BIGINT) FROM f
UNION ALL SELECT 'user_id', CAST(count(*) - count(user_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM f
