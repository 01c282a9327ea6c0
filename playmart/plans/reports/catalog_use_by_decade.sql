WITH decades AS (
    SELECT song_id, if(max(year) > 0, max(year) // 10 * 10, NULL) AS decade FROM star_songs GROUP BY song_id
)
SELECT decade, count(DISTINCT d.song_id) AS song_count, count(DISTINCT f.song_id) AS played_songs,
       count(f.song_id) AS facts, count(DISTINCT user_id) AS listeners,
       played_songs / song_count AS played_share
FROM decades d LEFT JOIN star_songplays f ON d.song_id = f.song_id
GROUP BY decade
