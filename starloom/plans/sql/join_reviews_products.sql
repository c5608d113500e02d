-- Full outer join of reviews and products on asin.
SELECT coalesce(r.asin, p.asin) AS asin, r.reviewerID, r.overall, r.unixReviewTime, p.title, p.brand, p.main_cat
FROM product_reviews r FULL OUTER JOIN product_meta p ON r.asin = p.asin
