-- with staged_events = three_loads
SELECT table_name, moment, count(nulls) AS row_count, count(DISTINCT key) AS distinct_keys,
       coalesce(sum(nulls), 0)::BIGINT AS null_cells, coalesce(sum(bytes), 0)::BIGINT AS text_bytes
FROM (
    SELECT DISTINCT t.table_name, moment, same, key, nulls, bytes
    FROM (VALUES ('staging_events'), ('songplays'), ('users'), ('times')) t(table_name)
    CROSS JOIN (VALUES ('before', 0), ('after', 2)) m(moment, retracted)
    LEFT JOIN measured_rows r ON r.table_name = t.table_name AND batch_no <> retracted
)
GROUP BY ALL
