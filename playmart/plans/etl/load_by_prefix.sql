SELECT feed, regexp_replace(file_path, '[^/]*$', '') AS folder,
       count(DISTINCT file_path) AS files,
       count(*) FILTER (verdict = 'loaded') AS loaded,
       count(DISTINCT if(feed = 'events', try_cast(v[13] AS BIGINT)::VARCHAR, v[7]))
           FILTER (verdict = 'loaded') AS distinct_keys
FROM judged_records
WHERE starts_with(file_path, if(feed = 'events', 'log-data/2018', 'song_data/A/A/A'))
GROUP BY feed, folder
