SELECT folder, if(bad IS NULL, 'loaded', 'failed') AS status, if(bad IS NULL, loaded, 0) AS rows_written,
       bad.file_path AS bad_file, bad.line_no AS bad_line_no
FROM (
    SELECT regexp_replace(file_path, '[^/]*$', '') AS folder,
           count(*) FILTER (verdict = 'loaded') AS loaded,
           min({file_path: file_path, line_no: line_no}) FILTER (verdict = 'rejected') AS bad
    FROM judged_records
    WHERE feed = 'events'
    GROUP BY folder
)
