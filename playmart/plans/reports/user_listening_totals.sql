WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS play_no, * FROM play_events
), matches AS (
    SELECT * FROM numbered JOIN catalog_tracks USING (artist, song)
), played AS (
    SELECT userid, count(*) AS plays, sum(length) AS seconds FROM numbered GROUP BY ALL
), matched AS (
    SELECT userid, count(DISTINCT play_no) AS plays, count(DISTINCT song_id) AS songs,
           count(DISTINCT artist_id) AS artists
    FROM matches
    GROUP BY ALL
), favourites AS (
    SELECT userid, artist_id
    FROM matches
    WHERE artist_id IS NOT NULL
    GROUP BY userid, artist_id
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(DISTINCT play_no) DESC, artist_id) = 1
)
SELECT userid AS user_id, coalesce(played.plays, 0) AS plays, coalesce(matched.plays, 0) AS matched_plays,
       coalesce(songs, 0) AS distinct_songs, coalesce(artists, 0) AS distinct_artists,
       coalesce(seconds, 0) AS seconds, artist_id AS top_artist_id
FROM (SELECT DISTINCT userid FROM staged_events WHERE userid IS NOT NULL)
LEFT JOIN played USING (userid) LEFT JOIN matched USING (userid) LEFT JOIN favourites USING (userid)
