-- Distinct song rows of the catalog.
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
