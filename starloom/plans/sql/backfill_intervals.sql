-- What the interval load of each day adds, if the days are loaded one after another.
WITH staged AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '^log_data/\d{4}/\d{2}/(\d{4}-\d{2}-\d{2})-events\.json$', 1) AS DATE) AS run_date
  FROM listen_log
),
days AS (
  SELECT run_date, count(*) AS staged_rows FROM staged
  WHERE file_name = strftime(run_date, 'log_data/%Y/%m/%Y-%m-%d-events.json') GROUP BY run_date
),
plays AS (
  SELECT p.run_date,
         md5(CAST(p.sessionId AS VARCHAR) || strftime(epoch_ms((p.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
         epoch_ms((p.ts // 1000) * 1000) AS start_time, p.userId, p.level, c.song_id, c.artist_id, p.sessionId, p.location, p.userAgent
  FROM staged p JOIN days USING (run_date) LEFT JOIN song_catalog c
    ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)
  WHERE p.page = 'NextSong'
),
dated AS (
  SELECT *, min(run_date) OVER (PARTITION BY songplay_id, CASE WHEN songplay_id IS NULL
    THEN row(start_time, userId, level, song_id, artist_id, sessionId, location, userAgent) END) AS first_date
  FROM plays
),
users AS (
  SELECT min(run_date) AS run_date FROM staged JOIN days USING (run_date)
  WHERE page = 'NextSong' AND userId <> '' GROUP BY userId, firstName, lastName, gender, level
),
times AS (SELECT min(run_date) AS run_date FROM dated WHERE run_date = first_date AND start_time IS NOT NULL GROUP BY start_time)
SELECT run_date, staged_rows,
       (SELECT count(*) FROM dated p WHERE p.run_date = d.run_date AND p.first_date = p.run_date) AS plays_added,
       (SELECT count(*) FROM dated p WHERE p.run_date = d.run_date AND p.first_date < p.run_date) AS plays_skipped,
       (SELECT count(*) FROM users u WHERE u.run_date = d.run_date) AS users_added,
       (SELECT count(*) FROM times t WHERE t.run_date <= d.run_date) AS time_rows,
       (SELECT count(*) FROM users u WHERE u.run_date <= d.run_date) > 0
         AND (SELECT count(*) FROM times t WHERE t.run_date <= d.run_date) > 0 AS passed
FROM days d
