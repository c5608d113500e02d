-- One row per reviewer with the name of the latest review (ties: greatest name).
SELECT DISTINCT ON (reviewerID) reviewerID AS user_id, reviewerName AS user_name
FROM product_reviews WHERE reviewerID IS NOT NULL
ORDER BY reviewerID, unixReviewTime DESC NULLS LAST, reviewerName DESC NULLS LAST
