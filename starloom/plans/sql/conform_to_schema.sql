-- The 18 source log columns assigned by position to the events staging columns and cast.
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS VARCHAR) AS iteminsession,
       lastName AS lastname, CAST(length AS VARCHAR) AS length, level, location, method, page,
       CAST(registration AS VARCHAR) AS registration, sessionId AS session_id, song,
       CAST(status AS VARCHAR) AS status, ts, userAgent AS user_agent,
       CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id
FROM listen_log
