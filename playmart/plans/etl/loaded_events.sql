SELECT * EXCLUDE (rules, file_path, line_no, delivered_at) FROM delivered_events
