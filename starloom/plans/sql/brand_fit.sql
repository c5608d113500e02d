-- Votes for each fit label over a brand's distinct fit tables, and the label's share.
WITH f AS (SELECT DISTINCT fit FROM product_meta WHERE fit IS NOT NULL),
s AS (
  SELECT fit, sha256(fit) AS fit_id,
         flatten(list_transform(regexp_extract_all(fit, '(?s)<td[^>]*>(.*?)</td>', 1),
                                lambda c: regexp_extract_all(c, '(?s)<span[^>]*>(.*?)</span>', 1))) AS spans
  FROM f
),
ok AS (
  SELECT * FROM s
  WHERE len(spans) > 0 AND len(spans) % 2 = 0
    AND len(list_filter(range(len(spans) // 2),
          lambda i: NOT regexp_full_match(regexp_replace(spans[2 * i + 2], '^\s+|\s+$', '', 'g'), '[0-9]+'))) = 0
),
pairs AS (
  SELECT fit_id, i, regexp_replace(spans[2 * i + 1], '^\s+|\s+$', '', 'g') AS label,
         TRY_CAST(regexp_replace(spans[2 * i + 2], '^\s+|\s+$', '', 'g') AS INTEGER) AS votes
  FROM ok, unnest(range(len(spans) // 2)) AS t(i)
),
votes AS (
  SELECT DISTINCT ON (fit_id, label) fit_id, label, votes FROM pairs ORDER BY fit_id, label, i DESC
),
tables AS (SELECT DISTINCT brand, sha256(fit) AS fit_id FROM product_meta WHERE brand IS NOT NULL AND fit IS NOT NULL),
sums AS (SELECT brand, label, CAST(sum(votes) AS BIGINT) AS votes FROM tables JOIN votes USING (fit_id) GROUP BY brand, label)
SELECT brand, label, votes, votes / nullif(sum(votes) OVER (PARTITION BY brand), 0) AS share FROM sums
