-- Dense ids from 1 over plays in log order.
SELECT CAST(row_number() OVER (ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
         artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST,
         length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST,
         registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST,
         file_name NULLS FIRST) AS BIGINT) AS songplay_id,
       ts, sessionId, itemInSession
FROM listen_log WHERE page = 'NextSong'
