WITH members AS (
    SELECT DISTINCT ON (feed, file_path, line_no, m.key) feed, delivered_at, m.key AS json_key, m.type
    FROM raw_records, json_each(object) m
)
SELECT feed, json_key,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(m.type)
            ELSE 'number' END AS json_type,
       count(*) AS records, ordinal IS NOT NULL AS declared,
       min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM members m LEFT JOIN feed_columns USING (feed, json_key)
GROUP BY ALL
