-- Songs stored from year-0 rows (first file per id), then other ids from their first file.
WITH stored AS (
  SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration FROM song_catalog
  WHERE year = 0 AND song_id IS NOT NULL ORDER BY song_id, file_path
),
batch AS (
  SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration FROM song_catalog
  WHERE song_id IS NOT NULL ORDER BY song_id, file_path
)
SELECT * FROM stored
UNION ALL
SELECT * FROM batch WHERE song_id NOT IN (SELECT song_id FROM stored)
