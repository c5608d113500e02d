-- Review ids that occur in more than one review fact row.
WITH r AS (SELECT asin, sha256(concat_ws(' ', asin, reviewerID)) AS review_id FROM product_reviews),
f AS (SELECT r.review_id FROM r FULL OUTER JOIN product_meta p ON r.asin = p.asin)
SELECT review_id, CAST(count(*) AS BIGINT) AS row_count FROM f
WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
