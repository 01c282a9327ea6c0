WITH members AS (
    SELECT DISTINCT userid || '/' || sessionid AS basket, artist
    FROM play_events
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND artist IS NOT NULL
), limits AS (
    SELECT count(DISTINCT basket) AS baskets, greatest(5, (baskets + 999) // 1000) AS needed FROM members
), twos AS (
    SELECT basket, [a.artist, m.artist] AS items
    FROM members a JOIN members m USING (basket) WHERE m.artist > a.artist
    QUALIFY count(*) OVER (PARTITION BY a.artist, m.artist) >= (SELECT needed FROM limits)
), threes AS (
    SELECT basket, list_append(s.items, artist) AS items
    FROM twos s JOIN members USING (basket) WHERE artist > s.items[2]
    QUALIFY count(*) OVER (PARTITION BY s.items, artist) >= (SELECT needed FROM limits)
), fours AS (
    SELECT basket, list_append(s.items, artist) AS items
    FROM threes s JOIN members USING (basket) WHERE artist > s.items[3]
    QUALIFY count(*) OVER (PARTITION BY s.items, artist) >= (SELECT needed FROM limits)
)
SELECT items[1] AS artist_1, items[2] AS artist_2, items[3] AS artist_3, items[4] AS artist_4,
       count(*) AS sessions, count(*) / (SELECT baskets FROM limits) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY items
