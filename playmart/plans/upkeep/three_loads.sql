-- The staged events followed by the waiting log in two deliveries.
SELECT *, 1 AS batch_no FROM staged_events
UNION ALL
SELECT * EXCLUDE (rules, file_path, line_no, delivered_at), if(delivered_at < '2019-01-21', 2, 3)
FROM delivered_events
