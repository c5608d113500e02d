-- Type and non-null count of each product column.
SELECT * FROM (VALUES
  ('asin', 'string'), ('title', 'string'), ('brand', 'string'), ('main_cat', 'string'),
  ('description', 'array<string>'), ('feature', 'array<string>'), ('also_buy', 'array<string>'),
  ('also_view', 'array<string>'), ('price', 'string'), ('rank', 'string'), ('date', 'string'),
  ('details', 'string'), ('fit', 'string'), ('similar_item', 'string')) AS t(column_name, data_type)
JOIN (
  UNPIVOT (SELECT CAST(count(asin) AS BIGINT) AS asin, CAST(count(title) AS BIGINT) AS title, CAST(count(brand) AS BIGINT) AS brand,
                  CAST(count(main_cat) AS BIGINT) AS main_cat, CAST(count(description) AS BIGINT) AS description,
                  CAST(count(feature) AS BIGINT) AS feature, CAST(count(also_buy) AS BIGINT) AS also_buy,
                  CAST(count(also_view) AS BIGINT) AS also_view, CAST(count(price) AS BIGINT) AS price,
                  CAST(count(rank) AS BIGINT) AS rank, CAST(count(date) AS BIGINT) AS date,
                  CAST(count(details) AS BIGINT) AS details, CAST(count(fit) AS BIGINT) AS fit,
                  CAST(count(similar_item) AS BIGINT) AS similar_item FROM product_meta)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null
) USING (column_name)
CROSS JOIN (SELECT CAST(count(*) AS BIGINT) AS total_rows FROM product_meta)
