WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY artist, song) AS k
    FROM (SELECT DISTINCT artist, song, artist_id FROM catalog_tracks WHERE artist_id IS NOT NULL)
), months AS (
    SELECT month_start, count(*) AS month_plays
    FROM play_events SEMI JOIN credits USING (artist, song)
    GROUP BY ALL
)
SELECT month_start, artist_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT userid) AS listeners, sum(1 / k) AS credited_plays,
       credited_plays / month_plays AS share
FROM play_events JOIN credits USING (artist, song) JOIN months USING (month_start)
GROUP BY month_start, artist_id, month_plays
