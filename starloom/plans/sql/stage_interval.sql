-- Staging after one truncating run for the latest log day.
WITH d AS (SELECT max(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})-events', 1)) AS day FROM listen_log)
SELECT l.* FROM listen_log l, d
WHERE l.file_name = 'log_data/' || substr(d.day, 1, 4) || '/' || substr(d.day, 6, 2) || '/' || d.day || '-events.json'
