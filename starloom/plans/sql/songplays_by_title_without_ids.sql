-- Lake-preset fact without its sparse id: one row per play and same-titled song.
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM plays p JOIN songs s ON p.song = s.title
