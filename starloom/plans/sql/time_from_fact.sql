-- Time rows per distinct start second of the interval fact; month and weekday as text.
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
fact AS (
  SELECT epoch_ms((p.ts // 1000) * 1000) AS start_time
  FROM plays p LEFT JOIN song_catalog c
    ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)
),
t AS (SELECT DISTINCT start_time FROM fact WHERE start_time IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM t
