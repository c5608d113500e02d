-- compare_stars
-- Plays of each music preset by day: all, with a fact row, with a matched song, and the fact rows.
WITH log AS (SELECT row_number() OVER () AS play, * FROM listen_log),
plays AS (SELECT * FROM log WHERE page = 'NextSong'),
trimmed AS (SELECT * FROM log WHERE trim(page) = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
exact AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_catalog
  WHERE song_id IS NOT NULL GROUP BY title, artist_name, duration
),
facts AS (
  SELECT 'upsert' AS star, p.play, p.ts, 1 AS fact_row, c.song_id
  FROM plays p LEFT JOIN exact c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  UNION ALL
  SELECT 'staged', p.play, p.ts, CASE WHEN c.file_path IS NOT NULL THEN 1 END, c.song_id
  FROM trimmed p LEFT JOIN song_catalog c ON p.artist = c.artist_name
  UNION ALL
  SELECT 'lake', p.play, p.ts, CASE WHEN s.title IS NOT NULL THEN 1 END, s.song_id FROM plays p LEFT JOIN songs s ON p.song = s.title
  UNION ALL
  SELECT 'interval', p.play, p.ts, 1, c.song_id
  FROM plays p LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)
)
SELECT star, CAST(epoch_ms(ts) AS DATE) AS play_date, count(DISTINCT play) AS plays,
       count(DISTINCT play) FILTER (fact_row IS NOT NULL) AS plays_kept,
       count(DISTINCT play) FILTER (song_id IS NOT NULL) AS plays_matched, count(fact_row) AS fact_rows
FROM facts GROUP BY ALL
