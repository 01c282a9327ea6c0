WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name
    FROM staged_songs
    WHERE artist_id IS NOT NULL
), reached(artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reached r JOIN names a ON a.artist_id = r.other JOIN names b ON b.name = a.name
)
SELECT r.artist_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT name) AS group_names
FROM reached r JOIN names n ON n.artist_id = r.other
GROUP BY r.artist_id
