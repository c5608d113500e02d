-- MD5 of the session id text followed by the start second.
SELECT sessionId, ts,
       md5(CAST(sessionId AS VARCHAR) || strftime(epoch_ms((ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM listen_log WHERE page = 'NextSong'
