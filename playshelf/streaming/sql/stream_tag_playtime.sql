WITH pairs AS (
    SELECT appid, max(playtime_forever) AS minutes, max(read_at) AS read_at
    FROM playtime_readings
    WHERE playtime_forever > 0
    GROUP BY user_id, appid
)
SELECT tag, count(*) AS plays, sum(minutes)::BIGINT AS minutes, max(read_at) AS last_read_at
FROM pairs
JOIN app_tags ON steam_appid = appid
GROUP BY tag
