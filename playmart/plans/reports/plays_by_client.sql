SELECT *, plays / sum(plays) OVER (PARTITION BY month_start) AS share
FROM (
    SELECT month_start,
           coalesce(nullif(regexp_extract(agent, '^[^/ ]*'), ''), 'unknown') AS app,
           coalesce(nullif(trim(regexp_extract(agent, '\(([^;)]*)', 1), ' '), ''), 'unknown') AS platform,
           count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM (SELECT *, replace(useragent, '"', '') AS agent FROM play_events WHERE moment IS NOT NULL)
    GROUP BY ALL
)
