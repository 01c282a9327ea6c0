-- with feed_columns = replay_columns
WITH recovered AS (SELECT DISTINCT ON (file_path, line_no) * FROM delivered_events ORDER BY rules)
SELECT file_path, line_no, r.rules AS attempt_no,
       if(attempt_no IS NULL, reason, NULL) AS reason,
       if(attempt_no IS NULL, column_name, NULL) AS column_name,
       r.* EXCLUDE (rules, file_path, line_no, delivered_at)
FROM judged_records j LEFT JOIN recovered r USING (file_path, line_no)
WHERE j.rules = 3 AND verdict <> 'blank'
