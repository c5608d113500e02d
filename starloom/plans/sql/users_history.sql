-- Periods in which a user's name, gender and level stayed the same.
WITH plays AS (
  SELECT DISTINCT ON (userId, ts) userId, ts, firstName, lastName, gender, level
  FROM listen_log
  WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL
  ORDER BY userId, ts, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, firstName DESC NULLS LAST,
           lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST
),
marked AS (
  SELECT *, lag(ts) OVER w IS NULL OR lag(firstName) OVER w IS DISTINCT FROM firstName
            OR lag(lastName) OVER w IS DISTINCT FROM lastName OR lag(gender) OVER w IS DISTINCT FROM gender
            OR lag(level) OVER w IS DISTINCT FROM level AS starts
  FROM plays WINDOW w AS (PARTITION BY userId ORDER BY ts)
)
SELECT userId AS user_id, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY userId ORDER BY ts)) AS valid_to,
       firstName AS first_name, lastName AS last_name, gender, level
FROM marked WHERE starts
