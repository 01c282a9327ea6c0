SELECT DISTINCT userid::VARCHAR AS user_id, firstname AS first_name, lastname AS last_name,
       gender, level,
       firstname IS NOT NULL AND lastname IS NOT NULL AND coalesce(strlen(gender), 0) <= 1
       AND greatest(strlen(firstname), strlen(lastname), strlen(level)) <= 256 AS fits
FROM staged_events
WHERE userid IS NOT NULL
