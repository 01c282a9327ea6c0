-- All qualifying pairs, of which the job may miss a few.
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS tracks
    FROM (
        SELECT DISTINCT userid, artist, song
        FROM play_events
        WHERE userid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    )
)
SELECT a.userid AS user_a, b.userid AS user_b, count(*) AS shared_tracks,
       count(*) / (a.tracks + b.tracks - count(*)) AS similarity
FROM heard a JOIN heard b USING (artist, song)
WHERE a.userid < b.userid
GROUP BY a.userid, b.userid, a.tracks, b.tracks
HAVING shared_tracks >= 10 AND similarity >= 0.5
