-- The paths of each usable mapping file.
SELECT *, regexp_replace(json_path, '\[''(\w+)''\]', '.\1', 'g') AS read_at
FROM (
    SELECT file_path, generate_subscripts(paths, 1)::INTEGER AS ordinal, unnest(paths) AS json_path
    FROM (
        SELECT file_path,
               CASE WHEN json_valid(content) THEN json_extract_string(content, '$.jsonpaths[*]') END AS paths
        FROM log_jsonpaths
    )
    WHERE len(paths) = 18
      AND len([p FOR p IN paths IF regexp_full_match(p, '\$(\[''\w+''\]|\.\w+)+')]) = 18
)
