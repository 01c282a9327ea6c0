SELECT utc_day AS play_date, count(*) AS plays, count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n = 1) AS matched_once, count(*) FILTER (n > 1) AS matched_many,
       sum(greatest(n, 1))::BIGINT AS facts, count(*) FILTER (n > 0) / count(*) AS match_rate
FROM (
    SELECT utc_day, (SELECT count(*) FROM catalog_tracks c WHERE c.artist = p.artist AND c.song = p.song) AS n
    FROM play_events p
)
GROUP BY utc_day
