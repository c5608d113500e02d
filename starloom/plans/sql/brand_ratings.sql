-- Yearly review figures of each brand.
WITH brands AS (SELECT DISTINCT asin, brand FROM product_meta WHERE brand IS NOT NULL),
cleaned AS (
  SELECT asin, overall, verified,
         year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{2} [0-9]{1,2}, [0-9]{4}')
                   THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END) AS year,
         CASE WHEN regexp_full_match(replace(vote, ',', ''), '[0-9]+') THEN TRY_CAST(replace(vote, ',', '') AS INTEGER) END AS votes
  FROM product_reviews
)
SELECT brand, year, count(DISTINCT asin) AS products, count(*) AS reviews, count(*) FILTER (verified) AS verified_reviews,
       sum(overall) / count(overall) AS average_overall, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes
FROM cleaned JOIN brands USING (asin)
GROUP BY brand, year
