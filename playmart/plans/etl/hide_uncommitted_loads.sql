-- with staged_events = all_events
SELECT t.table_name, moment, count(nulls) AS row_count, count(DISTINCT key) AS distinct_keys,
       coalesce(sum(nulls), 0)::BIGINT AS null_cells, coalesce(sum(bytes), 0)::BIGINT AS text_bytes
FROM (VALUES ('staging_events'), ('songplays')) t(table_name)
CROSS JOIN (VALUES ('before', 1), ('stopped', 1), ('pending', 1), ('committed', 2)) m(moment, shown)
LEFT JOIN measured_rows r ON r.table_name = t.table_name AND batch_no <= shown
GROUP BY ALL
