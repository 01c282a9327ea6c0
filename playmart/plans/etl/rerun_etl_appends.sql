-- A second run doubles both staging tables and appends again: a matched fact becomes five, an
-- unmatched one three, and every other row two.
-- with staged_events = loaded_events
-- with staged_songs = loaded_songs
WITH rerun AS (SELECT coalesce(sum(if(matched, 5, 3)), 0)::BIGINT AS facts FROM songplay_rows WHERE fits)
SELECT 1 AS run_no, table_name, row_count, distinct_keys FROM warehouse_measures
UNION ALL
SELECT 2, table_name,
       if(table_name = 'songplays', facts, 2 * row_count),
       if(table_name = 'songplays', facts, distinct_keys)
FROM warehouse_measures, rerun
