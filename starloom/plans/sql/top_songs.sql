-- The 100 most-played titles: upsert-preset fact joined to the first-file song rows.
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
cand AS (
  SELECT DISTINCT ON (title, artist_name, duration) title, artist_name, duration, song_id
  FROM song_catalog
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL AND song_id IS NOT NULL
  ORDER BY title, artist_name, duration, song_id, artist_id NULLS FIRST
),
fact AS (
  SELECT p.userId AS user_id, c.song_id
  FROM plays p LEFT JOIN cand c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
),
songs AS (
  SELECT DISTINCT ON (song_id) song_id, title FROM song_catalog
  WHERE song_id IS NOT NULL ORDER BY song_id, file_path
)
SELECT s.title, CAST(count(f.user_id) AS BIGINT) AS play_count
FROM fact f JOIN songs s ON f.song_id = s.song_id
GROUP BY s.title
ORDER BY play_count DESC, s.title
LIMIT 100
