-- Log rows whose page is exactly NextSong.
SELECT * FROM listen_log WHERE page = 'NextSong'
