WITH stored AS (
    SELECT DISTINCT ON (song_id) *
    FROM star_songs
    ORDER BY year DESC, duration DESC, title DESC, artist_id DESC
), latest AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year,
           try_cast(round(duration::DOUBLE) AS DECIMAL(18, 0)) AS duration
    FROM delivered_songs d
    WHERE strlen(song_id) <= 256 AND strlen(title) <= 256 AND strlen(artist_id) <= 256
      AND year IS NOT NULL AND abs(d.duration::DOUBLE) < 1e18
    ORDER BY delivered_at DESC, file_path DESC
)
SELECT n.*, CASE WHEN o.song_id IS NULL THEN 'inserted' WHEN n = o THEN 'kept' ELSE 'updated' END AS action
FROM latest n LEFT JOIN stored o ON n.song_id = o.song_id
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN latest USING (song_id)
