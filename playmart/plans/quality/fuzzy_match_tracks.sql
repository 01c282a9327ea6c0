WITH known AS (
    SELECT trim(lower(artist), ' ') AS artist, trim(lower(song), ' ') AS title, song_id
    FROM catalog_tracks
    WHERE song_id IS NOT NULL AND artist <> '' AND song <> ''
), played AS (
    SELECT trim(lower(artist), ' ') AS artist, trim(lower(song), ' ') AS song, count(*) AS plays
    FROM play_events
    WHERE artist <> '' AND song <> ''
    GROUP BY 1, 2
), compared AS (
    -- DuckDB counts edits in bytes, so each pair is first respelled in one-byte letters.
    SELECT *, array_to_string(list_distinct(string_split(song || title, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(song, letters, bytes), translate(title, letters, bytes))::INTEGER AS edits
    FROM played JOIN known USING (artist)
    WHERE abs(length(song) - length(title)) <= 2
)
SELECT artist, song, song_id, edits, plays
FROM compared
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY edits, song_id) = 1 AND edits IN (1, 2)
