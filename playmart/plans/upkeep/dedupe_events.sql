SELECT *, count(*) OVER same_event AS copies
FROM staged_events e
WINDOW same_event AS (
    PARTITION BY sessionid, iteminsession, userid, page,
                 if(sessionid IS NULL OR iteminsession IS NULL, e, NULL)
)
QUALIFY 1 = row_number() OVER (
    same_event
    ORDER BY ts, artist, auth, firstname, gender, lastname, length, level, location, method,
             registration, song, status, useragent
)
