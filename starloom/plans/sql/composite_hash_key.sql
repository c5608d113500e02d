-- SHA-256 of product and reviewer ids joined by a space.
SELECT asin, reviewerID, sha256(concat_ws(' ', asin, reviewerID)) AS review_id FROM product_reviews
