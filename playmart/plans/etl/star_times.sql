SELECT DISTINCT start_time,
       hour(start_time)::DECIMAL(18, 0) AS hour, day(start_time)::DECIMAL(18, 0) AS day,
       week(start_time)::DECIMAL(18, 0) AS week, month(start_time)::DECIMAL(18, 0) AS month,
       year(start_time)::DECIMAL(18, 0) AS year, dayofweek(start_time)::DECIMAL(18, 0) AS weekday
FROM star_songplays
WHERE start_time IS NOT NULL
