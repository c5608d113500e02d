-- Review fact: cleaned reviews full-joined to cleaned products on asin.
WITH r AS (
  SELECT sha256(concat_ws(' ', asin, reviewerID)) AS review_id, asin, overall, reviewText AS review_text,
         CASE WHEN regexp_full_match(reviewTime, '[0-9]{2} [0-9]{1,2}, [0-9]{4}')
              THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END AS review_date,
         reviewerID AS user_id, make_timestamp(unixReviewTime * 1000000) AS review_ts, summary, verified,
         CASE WHEN regexp_full_match(replace(vote, ',', ''), '[0-9]+') THEN TRY_CAST(replace(vote, ',', '') AS INTEGER) END AS votes
  FROM product_reviews
),
p AS (SELECT asin, sha256(main_cat) AS category_id, sha256(brand) AS brand_id, sha256(fit) AS fit_id FROM product_meta)
SELECT r.review_id, coalesce(r.asin, p.asin) AS asin, r.overall, r.review_text, r.review_date,
       CAST(year(r.review_date) AS INTEGER) AS year, CAST(month(r.review_date) AS INTEGER) AS month,
       r.user_id, r.review_ts, r.summary, r.verified, r.votes, p.category_id, p.brand_id, p.fit_id
FROM r FULL OUTER JOIN p ON r.asin = p.asin
