-- Plays left-matched on title, artist and duration rounded half away from zero.
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong')
SELECT p.ts, p.sessionId, p.itemInSession, p.userId, c.song_id, c.artist_id
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)
