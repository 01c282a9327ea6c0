WITH weekly AS (
    SELECT date_trunc('week', moment)::DATE AS week_start, song_id, count(*) AS plays
    FROM play_events JOIN (SELECT DISTINCT artist, song, song_id FROM catalog_tracks) USING (artist, song)
    WHERE moment IS NOT NULL AND song_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INTEGER AS place
    FROM weekly
)
SELECT r.week_start, r.place, r.song_id, r.plays, p.place AS previous_place,
       (count(*) OVER (PARTITION BY r.song_id ORDER BY r.week_start))::INTEGER AS weeks_in_chart
FROM ranked r LEFT JOIN ranked p ON p.song_id = r.song_id AND p.week_start = r.week_start - 7
WHERE r.place <= 10
