SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT whole_row) AS n_variants
FROM (
    SELECT 'users' AS table_name, user_id AS key_value, to_json(r) AS whole_row FROM star_users r
    UNION ALL SELECT 'songs', song_id, to_json(r) FROM star_songs r
    UNION ALL SELECT 'artists', artist_id, to_json(r) FROM star_artists r
)
GROUP BY table_name, key_value
HAVING n_rows > 1
