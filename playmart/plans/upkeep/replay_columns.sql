-- The rules of three attempts: the usual ones, wider texts, and also a nested location.
SELECT c.* REPLACE (
    attempt AS rules,
    if(attempt > 1 AND type = 'text', 65535, width) AS width,
    if(attempt = 3 AND json_key = 'location', '$.location.town', read_at) AS read_at)
FROM feed_columns c, (VALUES (1), (2), (3)) a(attempt)
WHERE feed = 'events'
