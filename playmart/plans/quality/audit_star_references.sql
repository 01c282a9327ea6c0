WITH used AS (
    SELECT dimension, key, count(*) AS facts
    FROM (
        SELECT unnest(['users', 'songs', 'artists', 'times']) AS dimension,
               unnest([user_id::VARCHAR, song_id, artist_id, start_time::VARCHAR]) AS key
        FROM star_songplays
    )
    GROUP BY ALL
), listed AS (
    SELECT 'users' AS dimension, user_id AS key, count(*) AS entries FROM star_users GROUP BY user_id
    UNION ALL SELECT 'songs', song_id, count(*) FROM star_songs GROUP BY song_id
    UNION ALL SELECT 'artists', artist_id, count(*) FROM star_artists GROUP BY artist_id
    UNION ALL SELECT 'times', start_time::VARCHAR, count(*) FROM star_times GROUP BY start_time
)
SELECT dimension,
       coalesce(sum(facts) FILTER (key IS NULL), 0)::BIGINT AS null_key_facts,
       coalesce(sum(facts) FILTER (key IS NOT NULL AND entries IS NULL), 0)::BIGINT AS orphan_facts,
       count(key) FILTER (entries IS NULL) AS orphan_keys,
       coalesce(sum(facts) FILTER (entries > 1), 0)::BIGINT AS multiplied_facts,
       count(key) FILTER (facts IS NULL) AS unused_keys
FROM (SELECT unnest(['users', 'songs', 'artists', 'times']) AS dimension)
LEFT JOIN (SELECT * FROM used FULL JOIN listed USING (dimension, key)) USING (dimension)
GROUP BY dimension
