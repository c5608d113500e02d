-- Rows per (year, month) partition of the lake time table.
WITH t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS row_count
FROM t GROUP BY 1, 2
