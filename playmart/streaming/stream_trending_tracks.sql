WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, moment) - to_hours(back) AS window_start, artist, song,
           count(*) AS plays
    FROM play_events, (VALUES (0), (6), (12), (18)) AS earlier(back)
    WHERE moment IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, artist, song))::INTEGER AS place,
       artist, song, plays
FROM counts
WHERE year(window_start) >= 1
QUALIFY place <= 5
