WITH visits AS (
    SELECT DISTINCT user_id, appid, make_timestamp(epoch_us(read_at))::DATE AS day
    FROM playtime_readings
    WHERE appid IS NOT NULL AND playtime_forever > 0
)
SELECT day, appid, count(*) AS players, count(*) FILTER (day = first_day) AS new_players
FROM (SELECT *, min(day) OVER (PARTITION BY user_id, appid) AS first_day FROM visits)
GROUP BY day, appid
