-- The staged events followed by the delivered ones that are not among them.
SELECT *, 1 AS batch_no FROM staged_events
UNION ALL
SELECT n.*, 2 FROM loaded_events n ANTI JOIN staged_events s ON n IS NOT DISTINCT FROM s
