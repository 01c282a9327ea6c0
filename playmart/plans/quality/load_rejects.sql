SELECT feed, file_path, line_no, reason, column_name, content
FROM judged_records
WHERE verdict = 'rejected'
