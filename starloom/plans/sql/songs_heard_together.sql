-- songs_heard_together
-- The ten other songs that share the most sessions with each song.
WITH exact AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_catalog
  WHERE song_id IS NOT NULL GROUP BY title, artist_name, duration
),
heard AS (
  SELECT DISTINCT p.userId, p.sessionId, c.song_id
  FROM listen_log p JOIN exact c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  WHERE p.page = 'NextSong' AND p.userId <> '' AND p.sessionId IS NOT NULL
),
sessions AS (SELECT song_id, count(*) AS n FROM heard GROUP BY song_id),
pairs AS (
  SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_sessions
  FROM heard a JOIN heard b ON a.userId = b.userId AND a.sessionId = b.sessionId AND a.song_id <> b.song_id
  GROUP BY ALL
)
SELECT p.song_id, CAST(row_number() OVER (PARTITION BY p.song_id ORDER BY shared_sessions DESC, s.n, other_song_id) AS INTEGER) AS place,
       other_song_id, shared_sessions
FROM pairs p JOIN sessions s ON s.song_id = p.other_song_id
QUALIFY place <= 10
