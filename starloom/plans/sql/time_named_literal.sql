-- Calendar parts of every play, not deduplicated.
WITH t AS (SELECT epoch_ms(ts) AS s FROM listen_log WHERE page = 'NextSong')
SELECT CAST(hour(s) AS INTEGER) AS hour, CAST(day(s) AS INTEGER) AS day, CAST(weekofyear(s) AS INTEGER) AS week,
       CAST(month(s) AS INTEGER) AS month, CAST(year(s) AS INTEGER) AS year, dayname(s) AS week_day
FROM t
