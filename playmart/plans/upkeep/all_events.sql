-- The staged events followed by the delivery.
SELECT *, 1 AS batch_no FROM staged_events
UNION ALL
SELECT *, 2 FROM loaded_events
