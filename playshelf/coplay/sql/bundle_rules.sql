WITH games AS (
    SELECT DISTINCT appid, players FROM read_plays
), counted AS (
    SELECT appids AS played, users AS candidates FROM frequent_game_sets
    UNION ALL
    SELECT [appid], players FROM games
), splits AS (
    SELECT [other FOR other IN appids IF other <> appid] AS played, appid, users
    FROM (SELECT appids, unnest(appids) AS appid, users FROM frequent_game_sets)
)
SELECT played, appid, users, users / candidates AS confidence,
    confidence * (SELECT count(DISTINCT user_id) FROM read_plays) / players AS lift
FROM splits
JOIN counted USING (played)
JOIN games USING (appid)
WHERE 2 * users >= candidates
