WITH RECURSIVE everyone AS (
    SELECT count(DISTINCT user_id) AS n FROM read_plays
), held AS (
    SELECT user_id, [appid] AS appids, players AS users, players / n AS by_chance, n FROM read_plays, everyone
    UNION ALL
    SELECT user_id, list_append(appids, appid), count(*) OVER (PARTITION BY appids, appid) AS together,
        by_chance * players / n, n
    FROM held
    JOIN read_plays USING (user_id)
    WHERE appid > appids[-1] AND len(appids) < 4
    QUALIFY together >= 10 AND together * 2000 >= n
)
SELECT DISTINCT appids, users, users / n AS support, users / n / by_chance AS lift FROM held WHERE len(appids) > 1
