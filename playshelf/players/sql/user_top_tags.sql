WITH pairs AS (
    SELECT user_id, appid, max(playtime) AS playtime, sum(max(playtime)) OVER (PARTITION BY user_id) AS total
    FROM inventory_ratings
    GROUP BY user_id, appid
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY sum(playtime) DESC, tag))::INT AS rank, tag,
    sum(playtime)::BIGINT AS minutes, count(*) AS games, sum(playtime) / total AS share
FROM pairs
JOIN app_tags ON steam_appid = appid
GROUP BY user_id, tag, total
QUALIFY rank <= 5
