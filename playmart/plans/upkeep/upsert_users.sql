WITH usable AS (
    SELECT *, row_number() OVER (
        PARTITION BY userid
        ORDER BY ts DESC, iteminsession DESC NULLS LAST, level DESC NULLS LAST, lastname DESC,
                 firstname DESC, gender DESC NULLS LAST
    ) AS age
    FROM all_events
    WHERE userid IS NOT NULL AND firstname IS NOT NULL AND lastname IS NOT NULL AND ts IS NOT NULL
)
SELECT n.userid::VARCHAR AS user_id, n.firstname AS first_name, n.lastname AS last_name, n.gender,
       n.level, n.ts AS last_seen_ts,
       CASE WHEN o.userid IS NULL THEN 'inserted'
            WHEN [n.firstname, n.lastname, n.gender, n.level]
                 IS DISTINCT FROM [o.firstname, o.lastname, o.gender, o.level] THEN 'updated'
            ELSE 'kept' END AS action
FROM usable n
LEFT JOIN (SELECT DISTINCT ON (userid) * FROM usable WHERE batch_no = 1 ORDER BY age) o ON o.userid = n.userid
WHERE n.age = 1
