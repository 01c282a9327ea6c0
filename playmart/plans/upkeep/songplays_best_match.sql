-- Without the generated id.
SELECT start_time, userid AS user_id, level,
       song_id, artist_id, sessionid AS session_id, location, useragent AS user_agent,
       count(DISTINCT song_id) OVER (PARTITION BY play_no) AS candidates
FROM (SELECT row_number() OVER () AS play_no, * FROM play_events)
LEFT JOIN (SELECT * FROM catalog_tracks WHERE song_id IS NOT NULL) USING (artist, song)
QUALIFY 1 = row_number() OVER (
    PARTITION BY play_no
    ORDER BY if(isfinite(length - duration), abs(length - duration), NULL) NULLS LAST,
             song_id, artist_id NULLS LAST
)
