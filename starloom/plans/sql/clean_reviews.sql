-- Review records with hashed id, parsed date, UTC timestamp and comma-stripped votes.
SELECT asin, reviewerID AS user_id, reviewerName, reviewText, summary, overall, verified, reviewTime,
       unixReviewTime, vote,
       sha256(concat_ws(' ', asin, reviewerID)) AS review_id,
       CASE WHEN regexp_full_match(reviewTime, '[0-9]{2} [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END AS review_date,
       make_timestamp(unixReviewTime * 1000000) AS review_ts,
       CASE WHEN regexp_full_match(replace(vote, ',', ''), '[0-9]+') THEN TRY_CAST(replace(vote, ',', '') AS INTEGER) END AS votes
FROM product_reviews
