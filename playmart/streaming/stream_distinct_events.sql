SELECT DISTINCT * FROM staged_events
