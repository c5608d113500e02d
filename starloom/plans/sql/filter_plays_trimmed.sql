-- Log rows whose page, trimmed of spaces, is NextSong.
SELECT * FROM listen_log WHERE trim(page) = 'NextSong'
