SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'all' END AS grain,
       year, month, day, count(*) AS facts, count(song_id) AS matched_facts,
       count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS distinct_songs,
       count(DISTINCT artist_id) AS distinct_artists
FROM (
    SELECT *, year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month,
           day(start_time)::INTEGER AS day
    FROM star_songplays
    WHERE start_time IS NOT NULL
)
GROUP BY ROLLUP (year, month, day)
