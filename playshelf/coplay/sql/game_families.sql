WITH RECURSIVE links AS (
    SELECT appid, neighbour FROM shared_players
    WHERE shared >= 3 AND 25 * shared * shared >= players * neighbour_players
), reach AS (
    SELECT DISTINCT appid, appid AS origin FROM read_plays
    UNION SELECT neighbour, origin FROM reach JOIN links USING (appid) WHERE origin < neighbour
)
SELECT appid, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size FROM reach GROUP BY appid
