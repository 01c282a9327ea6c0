-- The exact counts that the daily sketches estimate.
SELECT coalesce(month, 'all') AS period, count(*) AS plays, count(DISTINCT userid) AS listeners,
       count(DISTINCT [artist, song]) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS tracks
FROM (SELECT *, strftime(moment, '%Y-%m') AS month FROM play_events WHERE moment IS NOT NULL)
GROUP BY ROLLUP (month)
HAVING plays > 0
