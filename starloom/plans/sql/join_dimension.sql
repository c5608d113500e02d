-- Upsert-preset fact rows with the title of their song (first-file song rows).
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
cand AS (
  SELECT DISTINCT ON (title, artist_name, duration) title, artist_name, duration, song_id, artist_id
  FROM song_catalog
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL AND song_id IS NOT NULL
  ORDER BY title, artist_name, duration, song_id, artist_id NULLS FIRST
),
m AS (
  SELECT p.*, c.song_id
  FROM plays p LEFT JOIN cand c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
           artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST,
           length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST,
           registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST,
           file_name NULLS FIRST) AS BIGINT) AS songplay_id, song_id
  FROM m
),
songs AS (
  SELECT DISTINCT ON (song_id) song_id, title FROM song_catalog
  WHERE song_id IS NOT NULL ORDER BY song_id, file_path
)
SELECT f.songplay_id, f.song_id, s.title FROM fact f JOIN songs s ON f.song_id = s.song_id
