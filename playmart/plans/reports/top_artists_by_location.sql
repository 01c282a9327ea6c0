WITH heard AS (
    SELECT DISTINCT location, artist_id, user_id
    FROM star_songplays
    WHERE location IS NOT NULL AND artist_id IS NOT NULL AND user_id IS NOT NULL
), audiences AS (
    SELECT location, artist_id, count(*) AS listeners FROM heard GROUP BY ALL
)
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, artist_id))::INTEGER AS place,
       artist_id, artist_name, listeners, listeners / residents AS reach
FROM audiences
JOIN (SELECT location, count(DISTINCT user_id) AS residents FROM heard GROUP BY ALL) USING (location)
LEFT JOIN (SELECT artist_id, min(name) AS artist_name FROM star_artists GROUP BY ALL) USING (artist_id)
QUALIFY place <= 3
