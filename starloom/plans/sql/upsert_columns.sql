-- Users merged by key over January then February plays: equal to users_current over all plays.
WITH p AS (
  SELECT *, row_number() OVER w_first AS rf, row_number() OVER w_last AS rl
  FROM listen_log
  WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
  WINDOW w_first AS (PARTITION BY userId ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
           artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST,
           length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST,
           registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, file_name NULLS FIRST),
         w_last AS (PARTITION BY userId ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
           artist DESC NULLS LAST, auth DESC NULLS LAST, firstName DESC NULLS LAST, gender DESC NULLS LAST, lastName DESC NULLS LAST,
           length DESC NULLS LAST, level DESC NULLS LAST, location DESC NULLS LAST, method DESC NULLS LAST, page DESC NULLS LAST,
           registration DESC NULLS LAST, song DESC NULLS LAST, status DESC NULLS LAST, userAgent DESC NULLS LAST, file_name DESC NULLS LAST)
)
SELECT f.userId AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM (SELECT * FROM p WHERE rf = 1) f JOIN (SELECT * FROM p WHERE rl = 1) l USING (userId)
