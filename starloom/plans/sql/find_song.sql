-- Ids of the songs exactly matching the most played (title, artist, duration).
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
top AS (
  SELECT song, artist, length FROM plays
  WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
  GROUP BY song, artist, length
  ORDER BY count(*) DESC, song, artist, length LIMIT 1
)
SELECT DISTINCT c.song_id, c.artist_id
FROM song_catalog c JOIN top t ON c.title = t.song AND c.artist_name = t.artist AND c.duration = t.length
