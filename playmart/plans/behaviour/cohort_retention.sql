WITH members AS (
    SELECT userid, date_trunc('month', epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_month
    FROM staged_events
    WHERE userid IS NOT NULL AND registration >= 0 AND registration < 253402300800000
    GROUP BY userid
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT userid) AS active_users, active_users / cohort_size AS retention
FROM cohorts JOIN play_events USING (userid)
WHERE month_start >= cohort_month
GROUP BY 1, 2, 3
