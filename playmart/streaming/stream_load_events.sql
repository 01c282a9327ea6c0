SELECT * EXCLUDE (rules, delivered_at) FROM delivered_events
