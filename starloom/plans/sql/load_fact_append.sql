-- Interval fact of February files plus the interval fact of January files, as a bag.
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'
               AND TRY_CAST(regexp_extract(file_name, '(\d{4})-(\d{2})-(\d{2})-events', 2) AS INTEGER) IN (1, 2))
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(epoch_ms((p.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((p.ts // 1000) * 1000) AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)
