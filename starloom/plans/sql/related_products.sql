-- Distinct product relations from the also-bought, also-viewed and similar-item lists.
SELECT DISTINCT asin, relation, related_asin FROM (
  SELECT asin, 'also_buy' AS relation, unnest(also_buy) AS related_asin FROM product_meta
  UNION ALL SELECT asin, 'also_view', unnest(also_view) FROM product_meta
  UNION ALL SELECT asin, 'similar_item', unnest(regexp_extract_all(similar_item, '/dp/([A-Za-z0-9]{10})(?:[^A-Za-z0-9]|$)', 1)) FROM product_meta
) WHERE related_asin IS NOT NULL AND asin IS NOT NULL
