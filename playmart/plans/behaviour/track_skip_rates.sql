WITH gaps AS (
    SELECT p.artist, p.song, p.length, (n.ts::HUGEINT - p.ts) / 1000 AS gap
    FROM play_events p
    ASOF JOIN play_events n ON p.userid = n.userid AND p.sessionid = n.sessionid AND p.ts < n.ts
)
SELECT artist, song, count(*) AS judged_plays, count(*) FILTER (gap < length / 2) AS skips,
       skips / judged_plays AS skip_rate, avg(least(gap / length, 1)) AS mean_completion
FROM gaps
WHERE artist IS NOT NULL AND song IS NOT NULL AND isfinite(length) AND length > 0
GROUP BY artist, song
