-- Each user and app that was read, with its greatest counter and its first reading.
SELECT user_id, appid, max(playtime_forever) AS minutes, min(read_at) AS first_seen
FROM playtime_readings
WHERE appid IS NOT NULL
GROUP BY user_id, appid
