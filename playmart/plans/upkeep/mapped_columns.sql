-- The event columns as each usable mapping file reads them.
SELECT c.* REPLACE (file_path AS rules, m.read_at AS read_at)
FROM feed_columns c JOIN mapping_paths m USING (ordinal)
WHERE feed = 'events'
