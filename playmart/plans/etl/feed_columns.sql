-- The key, type and width of each staging column. Other `rules` can stand beside these.
SELECT *, 1 AS rules, '$.' || json_key AS read_at
FROM (VALUES
    ('events', 1, 'artist', 'text', 256), ('events', 2, 'auth', 'text', 256),
    ('events', 3, 'firstName', 'text', 256), ('events', 4, 'gender', 'text', 1),
    ('events', 5, 'itemInSession', 'int', NULL), ('events', 6, 'lastName', 'text', 256),
    ('events', 7, 'length', 'double', NULL), ('events', 8, 'level', 'text', 256),
    ('events', 9, 'location', 'text', 256), ('events', 10, 'method', 'text', 256),
    ('events', 11, 'page', 'text', 256), ('events', 12, 'registration', 'double', NULL),
    ('events', 13, 'sessionId', 'bigint', NULL), ('events', 14, 'song', 'text', 256),
    ('events', 15, 'status', 'int', NULL), ('events', 16, 'ts', 'bigint', NULL),
    ('events', 17, 'userAgent', 'text', 256), ('events', 18, 'userId', 'bigint', NULL),
    ('songs', 1, 'num_songs', 'int', NULL), ('songs', 2, 'artist_id', 'text', 65535),
    ('songs', 3, 'artist_latitude', 'double', NULL), ('songs', 4, 'artist_longitude', 'double', NULL),
    ('songs', 5, 'artist_location', 'text', 65535), ('songs', 6, 'artist_name', 'text', 65535),
    ('songs', 7, 'song_id', 'text', 65535), ('songs', 8, 'title', 'text', 65535),
    ('songs', 9, 'duration', 'float', NULL), ('songs', 10, 'year', 'int', NULL)
) AS declared(feed, ordinal, json_key, type, width)
