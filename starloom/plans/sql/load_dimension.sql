-- Users of January files followed by users of February files, appended as a bag.
WITH u AS (
  SELECT TRY_CAST(regexp_extract(file_name, '(\d{4})-(\d{2})-(\d{2})-events', 2) AS INTEGER) AS m,
         userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
)
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM u WHERE m = 1
UNION ALL
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM u WHERE m = 2
