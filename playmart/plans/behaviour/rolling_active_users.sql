WITH active AS (
    SELECT DISTINCT userid, utc_day, min(utc_day) OVER (PARTITION BY userid) AS first_day
    FROM play_events
    WHERE userid IS NOT NULL AND moment IS NOT NULL
)
SELECT play_date,
       count(DISTINCT userid) FILTER (utc_day = play_date) AS active_1d,
       count(DISTINCT userid) FILTER (utc_day > play_date - 7) AS active_7d,
       count(DISTINCT userid) AS active_28d,
       count(DISTINCT userid) FILTER (first_day = play_date) AS new_users
FROM (SELECT DISTINCT utc_day AS play_date FROM active)
JOIN active ON utc_day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
