"""Expected output of each pipeline step, as DuckDB SQL over the ``playmart.sql_specs`` relations."""

EVENTS_THROUGH_MAPPING = "SELECT * FROM loaded_events"
SONGS_BY_KEY_NAMES = "SELECT * FROM loaded_songs"
CONVERTED_NUMBERS = """
    SELECT file_path, verdict, num_songs, artist_latitude, artist_longitude, duration, year
    FROM judged_records LEFT JOIN delivered_songs USING (file_path) WHERE feed = 'songs'"""

CATALOG_BY_SQL = "SELECT * FROM staged_songs"
TABLES_AFTER_DROP = """
    SELECT 'staging_events' AS table_name, count(*) AS row_count FROM staged_events"""
TABLES_AFTER_CREATE = f"""
    {TABLES_AFTER_DROP}
    UNION ALL SELECT 'staging_songs', count(*) FROM staged_songs
    UNION ALL SELECT unnest(['songplays', 'users', 'songs', 'artists', 'times']), 0"""
SONGS_AFTER_TWO_INSERTS = "SELECT * FROM star_songs UNION ALL SELECT * FROM star_songs"
STORED_SESSION_SPANS = """
    SELECT sessionid, count(*) AS events, count(*) AS rows_covered
    FROM staged_events GROUP BY sessionid"""
IDS_AFTER_TWO_INSERTS = """
    SELECT 2 * count(*) AS facts, 2 * count(*) AS distinct_ids, 0::BIGINT AS negative_ids
    FROM star_songplays"""

MISSING_REQUIRED_VALUES = """
    SELECT * EXCLUDE (rule, max_bytes) FROM constraint_violations WHERE rule = 'not_null'"""
OVER_WIDE_TEXTS = (
    "SELECT * EXCLUDE (rule) FROM constraint_violations WHERE rule = 'too_long'"
)
REPEATED_USER_KEYS = "SELECT * FROM audit_primary_keys WHERE table_name = 'users'"
ROUNDED_DURATIONS = """
    SELECT song_id, s.duration AS staged_duration,
           try_cast(round(s.duration::DOUBLE) AS DECIMAL(18, 0)) AS duration
    FROM song_rows s WHERE fits"""

PLAYS = "SELECT * FROM staged_events WHERE page = 'NextSong'"
EVENTS_OF_KNOWN_USERS = "SELECT * FROM staged_events WHERE userid IS NOT NULL"
PLAYS_IN_FACT_COLUMNS = """
    SELECT artist, song, length, start_time, userid AS user_id, level, sessionid AS session_id,
           location, useragent AS user_agent
    FROM play_events"""
PLAYS_WITH_CATALOG = """
    SELECT artist, song, start_time, user_id, song_id, artist_id FROM songplay_rows"""
OFFERED_USERS = "SELECT * EXCLUDE (fits) FROM user_rows"
USER_KEYS = "SELECT DISTINCT user_id FROM user_rows"

EVENT_SECONDS = "SELECT ts, ts // 1000 AS seconds FROM staged_events"
EVENT_START_TIMES = "SELECT ts, start_time FROM dated_events"
_PLAYS_BY = "SELECT {}(start_time)::INTEGER AS {}, count(*) AS plays FROM play_events GROUP BY 1"
PLAYS_BY_HOUR = _PLAYS_BY.format("hour", "hour")
PLAYS_BY_DAY = _PLAYS_BY.format("day", "day")
PLAYS_BY_WEEK = _PLAYS_BY.format("week", "week")
PLAYS_BY_MONTH = _PLAYS_BY.format("month", "month")
PLAYS_BY_YEAR = _PLAYS_BY.format("year", "year")
PLAYS_BY_WEEKDAY = _PLAYS_BY.format("dayofweek", "weekday")

SONGS_PER_USER = "SELECT * FROM songs_per_user"
SONGS_PER_SECOND = """
    SELECT t.*, count(DISTINCT song_id) AS songs
    FROM star_times t LEFT JOIN star_songplays USING (start_time) GROUP BY ALL"""
SONGS_PER_ARTIST = "SELECT * FROM songs_per_artist"
FACTS_BY_LOCATION_AND_LEVEL = """
    SELECT location, level, count(*) AS facts, count(DISTINCT song_id) AS songs
    FROM star_songplays GROUP BY ALL"""
DISTINCT_FACT_KEYS = """
    SELECT count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs,
           count(DISTINCT artist_id) AS artists
    FROM star_songplays"""
MOST_PLAYED_TRACKS = """
    SELECT artist, song, count(*) AS plays FROM play_events
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL ORDER BY plays DESC, artist, song LIMIT 10"""
