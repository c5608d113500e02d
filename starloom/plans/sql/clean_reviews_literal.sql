-- Legacy review cleaning: votes cast directly, so comma-grouped counts give null.
SELECT asin, reviewerID AS user_id, sha256(concat_ws(' ', asin, reviewerID)) AS review_id,
       CASE WHEN regexp_full_match(reviewTime, '[0-9]{2} [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END AS review_date,
       make_timestamp(unixReviewTime * 1000000) AS review_ts,
       CASE WHEN regexp_full_match(vote, '[0-9]+') THEN TRY_CAST(vote AS INTEGER) END AS votes
FROM product_reviews
