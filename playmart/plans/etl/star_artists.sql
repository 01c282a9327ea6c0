SELECT artist_id, name, location,
       try_cast(round(latitude) AS DECIMAL(18, 0)) AS latitude,
       try_cast(round(longitude) AS DECIMAL(18, 0)) AS longitude
FROM artist_rows
WHERE fits
